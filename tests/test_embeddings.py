"""Embedding jobs against brute-force computations on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from vitreo.operators import embeddings as E

RNG = np.random.default_rng(9)


def frame(spark, vectors, version="v1", labels=None):
    rows = [(f"f{i:04d}_x.png", version, [float(x) for x in v], (labels[i] if labels else None))
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "filename string, model_version string, embedding array<float>, "
                                       "class_label string")


def test_near_duplicates_recall_and_precision(spark):
    base = RNG.random((120, 128))
    near = base[:40] + RNG.normal(0, 0.01, (40, 128))
    vecs = np.vstack([base, near]).astype(np.float32)
    df = frame(spark, vecs)
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = unit @ unit.T
    names = [f"f{i:04d}_x.png" for i in range(len(vecs))]
    truth = {(names[i], names[j]) for i in range(len(vecs)) for j in range(i + 1, len(vecs)) if sims[i, j] >= 0.98}
    got = {(r["filename_a"], r["filename_b"]): r["similarity"] for r in E.near_duplicate_pairs(df).collect()}
    assert set(got) <= truth
    assert len(set(got) & truth) >= 0.9 * len(truth) and len(truth) >= 40
    for (a, b), s in got.items():
        assert abs(s - sims[names.index(a), names.index(b)]) < 1e-6


def test_top_k_matches_brute_force_across_blocks(spark):
    vecs = RNG.random((60, 16))
    q = spark.createDataFrame([(f"q{i}", i % 2, [float(x) for x in vecs[i]]) for i in range(20)],
                              "filename string, cls int, embedding array<double>")
    c = spark.createDataFrame([(f"c{i:02d}", i % 2, [float(x) for x in vecs[i]]) for i in range(20, 60)],
                              "filename string, cls int, embedding array<double>")
    got = {(r["query_filename"], r["rank"]): (r["match_filename"], r["similarity"])
           for r in E.top_k_similar(q, c, k=5, block_rows=7).collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    for i in range(20):
        cands = sorted(((-(unit[i] @ unit[j]), f"c{j:02d}") for j in range(20, 60) if j % 2 == i % 2))[:5]
        for rank, (neg, name) in enumerate(cands, 1):
            assert got[(f"q{i}", rank)][0] == name and abs(got[(f"q{i}", rank)][1] + neg) < 1e-9


def hashed_vectors(spark, n, prefix):
    value = lambda i: F.pow(F.pmod(F.xxhash64("id", F.lit(prefix), i), F.lit(1000)) + 1, F.lit(3)).cast("float")
    return spark.range(n).select(F.lit("v1").alias("model_version"), F.concat(F.lit(prefix), "id").alias("filename"),
                                 F.lit(0).alias("cls"), F.transform(F.sequence(F.lit(1), F.lit(128)), value).alias("embedding"))


def test_top_k_of_a_class_with_thousands_of_images(spark):
    found = E.top_k_similar(hashed_vectors(spark, 50, "q"), hashed_vectors(spark, 9000, "c")).collect()
    assert len(found) == 250 and {r["rank"] for r in found} == {1, 2, 3, 4, 5}


def test_unrelated_embeddings_are_no_candidates(spark):
    rows = hashed_vectors(spark, 3000, "a")
    copies = rows.where("id < 20").withColumn("filename", F.concat(F.lit("copy_"), "filename"))
    assert E.alike_candidates(rows.union(copies)).count() == 20


def test_scaler_law(spark):
    vecs = RNG.random((30, 128)).astype(np.float32)
    vecs[:, 5] = 0.25
    df = frame(spark, vecs)
    scaled = np.array([r["scaled"] for r in E.apply_scaler(df, E.fit_scaler(df)).collect()])
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9)
    sd = scaled.std(axis=0, ddof=1)
    assert np.allclose(np.delete(sd, 5), 1) and (scaled[:, 5] == 0).all()


def test_argmax_and_fit_length(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2, 0.0, 0.0, 0.0],), ([1.0, 2.0, 3.0],), (None,),
                                ([0.0] * 6,), ([float("nan")] + [1.0] * 5,)], "e array<float>")
    p = df.select(E.argmax_index(E.stand_in_probabilities(F.col("e"))).alias("i")).collect()
    assert [r["i"] for r in p] == [0, None, None, None, None]
    fit = df.select(E.fit_length(F.col("e"), 2).alias("a"), E.fit_length(F.col("e"), 5).alias("b")).collect()
    assert fit[1]["a"] == [1.0, 2.0] and fit[1]["b"] == [1.0, 2.0, 3.0, 0.0, 0.0] and fit[2]["a"] is None


def test_kmeans_assigns_nearest_centre(spark):
    centres = RNG.random((6, 128)) * 5
    vecs = np.vstack([c + RNG.normal(0, 0.05, (15, 128)) for c in centres]).astype(np.float32)
    out = E.kmeans_clusters(frame(spark, vecs).select("filename", "embedding"))
    rows = out.collect()
    assert len({r["cluster"] for r in rows}) == 6
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster"], []).append(int(r["filename"][1:5]))
    means = {k: vecs[v].astype(float).mean(axis=0) for k, v in by_cluster.items()}
    for r in rows:
        x = vecs[int(r["filename"][1:5])].astype(float)
        d = {k: np.linalg.norm(x - m) for k, m in means.items()}
        assert r["cluster"] == min(d, key=lambda k: (d[k], k))
        assert abs(r["distance"] - d[r["cluster"]]) < 1e-6
