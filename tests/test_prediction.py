"""The prediction jobs against plain loops over the saved weights, and their laws on unreadable files."""

import math
import os
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitreo.functions.networks import Layer, PhotoPixels, embed
from vitreo.functions.png import decode, encode
from vitreo.operators.image_models import class_probabilities, photo_vectors, saved_features
from vitreo.plans import classifier_jobs as clj
from vitreo.plans import prediction_jobs as pj
from vitreo.sources.tables import read_decoded_images, read_table


def plain_embedding(picture, layers):
    """One value at a time: squares of cells, weighted sums, negative ones to zero, and the mean over the last layer."""
    cells = picture.tolist()
    for layer in layers:
        weights, bias = layer
        channels = len(cells[0][0])
        side = math.isqrt(len(weights[0]) // channels)
        cells = [[[max(0.0, b + sum(w * v for w, v in zip(ws, [v for y in range(side) for x in range(side)
                                                                for v in cells[top * side + y][left * side + x]])))
                   for ws, b in zip(weights, bias)]
                  for left in range(len(cells[0]) // side)] for top in range(len(cells) // side)]
    flat = [cell for row in cells for cell in row]
    return [sum(c[u] for c in flat) / len(flat) for u in range(len(flat[0]))]


def test_embedding_equals_a_plain_loop():
    draw = np.random.default_rng(4)
    pictures = draw.standard_normal((3, 25, 16, 3))  # one row of pixels fills no square
    plain = [(draw.standard_normal((5, 48)), draw.standard_normal(5)), (draw.standard_normal((4, 20)), draw.standard_normal(4)),
             (draw.standard_normal((7, 4)), draw.standard_normal(7))]
    found = embed(pictures, [Layer(w.T.astype(np.float32), b.astype(np.float32)) for w, b in plain])
    assert found == pytest.approx(np.array([plain_embedding(p, plain) for p in pictures]), rel=1e-4, abs=1e-4)
    with pytest.raises(ValueError):
        embed(pictures, [Layer(np.zeros((10, 2), np.float32), np.zeros(2, np.float32))])


def saved(spark, folder, model):
    rows = read_table(spark, folder, "model_units").where(F.col("model") == model).orderBy("layer", "unit").collect()
    return [[([u.weights for u in rows if u.layer == n], [u.bias for u in rows if u.layer == n])]
            for n in sorted({u.layer for u in rows})]


def test_image_batch_prediction_laws(spark, sf001):
    out = pj.image_batch_prediction(spark, sf001).collect()
    files = {r.path: r.content for r in read_table(spark, sf001, "fundus_images").collect()}
    assert sorted(r.path for r in out) == sorted(files)
    names = [r["name"] for r in read_table(spark, sf001, "class_names").orderBy("class_index").collect()]
    features = {r.path: r for r in pj.classify_features(spark, sf001).collect()}
    for r in out:
        if r["error"] is None:
            p = np.array(r["probabilities"])
            assert len(p) == 6 and abs(p.sum() - 1) < 1e-9 and np.allclose(p, features[r.path].probabilities)
            assert r["class_index"] == int(np.argmax(p)) and r["class_name"] == names[r["class_index"]]
        else:
            assert r["class_name"] is None and r["probabilities"] is None and r.path not in features
    assert any(r["error"] for r in out)


def test_pixels_decoded_by_spark_give_the_same_features(spark, sf0001, tmp_path):
    draw = np.random.default_rng(2)
    pictures = {f"{i}.png": draw.integers(0, 256, (24 + i, 30, 3), np.uint8) for i in range(3)}
    for name, picture in pictures.items():
        (tmp_path / name).write_bytes(encode(picture))
    (tmp_path / "broken.jpg").write_bytes(b"no picture")
    model = saved_features(read_table(spark, sf0001, "model_units"), read_table(spark, sf0001, "embedding_scaler"))
    found = {os.path.basename(r.path): r for r in photo_vectors(read_decoded_images(spark, str(tmp_path)), model, batch=2).collect()}
    assert found.pop("broken.jpg").error
    assert set(found) == set(pictures)
    for name, picture in pictures.items():
        assert found[name].error is None and np.allclose(found[name].vector, model([picture])[0], atol=1e-5)


def test_vectors_of_no_known_width_have_no_probabilities(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, None)], "id int, v array<double>")
    layer = Layer(np.array([[1, 0], [0, 1]], np.float32), np.zeros(2, np.float32))
    found = {r[0]: r[1] for r in rows.select("id", class_probabilities("v", [layer])).collect()}
    assert found[1] == pytest.approx([1 / (1 + math.e), math.e / (1 + math.e)]) and found[2] is None and found[3] is None


def test_prediction_stream_scores_only_undiagnosed_uploads(spark, sf0001):
    out = pj.prediction_stream(spark, sf0001, tempfile.mkdtemp()).collect()
    requests = read_table(spark, sf0001, "prediction_requests")
    assert len(out) == requests.select("request_id").distinct().count()
    for r in out:
        if r["needs_model"]:
            assert r["error"] is not None or abs(sum(r["probabilities"]) - 1) < 1e-9
        else:
            assert r["class_name"] is None


def test_scoring_with_a_saved_classifier_leaves_it_as_it_was(spark, sf0001, tmp_path):
    clj.train_classifiers(spark, sf0001, str(tmp_path / "models"), kinds=("logistic_regression",))

    def times():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(tmp_path / "models") for f in names}

    before = times()
    rows = clj.batch_class_scoring(spark, sf0001, str(tmp_path / "models"), str(tmp_path / "out")).collect()
    usable = read_table(spark, sf0001, "image_embeddings").where(
        "size(embedding) = 128 AND forall(embedding, x -> NOT isnan(x) AND abs(x) < double('infinity'))").count()
    assert before == times() and len(rows) == usable
    names = [r["name"] for r in read_table(spark, sf0001, "class_names").orderBy("class_index").collect()]
    for r in rows:
        assert abs(sum(r.probabilities) - 1) < 1e-9 and r.class_name == names[int(np.argmax(r.probabilities))] == names[r.class_index]


def test_raw_pixels_of_large_photos_take_no_longer_than_reading_them():
    photos = [np.random.default_rng(i).integers(0, 256, (1000, 1200, 3), dtype=np.uint8) for i in range(2)]
    start = time.process_time()
    assert PhotoPixels(2082)(photos).shape == (2, 2082)
    assert time.process_time() - start < 3


def test_vectors_are_classified_alike_in_small_batches(spark):
    layers = [Layer(np.array([[1, 0], [0, 1]], np.float32), np.zeros(2, np.float32)),
              Layer(np.array([[1, 0], [0, 1], [2, 2]], np.float32), np.zeros(2, np.float32))]
    rows = spark.createDataFrame([(i, [float(i), 1.0] + [0.5] * (i % 2)) for i in range(7)], "id int, v array<double>").coalesce(1)
    at_once, by_two = ([r[0] for r in rows.select(class_probabilities("v", layers, batch=n)).collect()] for n in (7, 2))
    np.testing.assert_allclose(by_two, at_once)
