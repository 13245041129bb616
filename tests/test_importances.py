"""Permutation importance: every value moves once, and losses follow what a model uses. All rows are made up."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from vitreo.operators.importances import exchange_losses, exchanged_values, predicted
from vitreo.plans import classifier_jobs as clj


def made_up_rows(spark, count):
    draw = random.Random(1)
    rows = [(f"{i}_left.png", [draw.random(), float(i), 7.0]) for i in range(count)]
    return spark.createDataFrame([(n, v, int(v[0] > 0.5)) for n, v in rows], "filename string, embedding array<double>, label int")


def test_each_position_is_a_permutation_of_its_own(spark):
    rows = made_up_rows(spark, 90)
    found = exchanged_values(rows.repartition(4), "embedding", "filename").collect()
    assert len(found) == 90
    for at in range(3):
        assert sorted(r.exchanged[at] for r in found) == sorted(r.embedding[at] for r in found)
    assert all(r.exchanged[0] != r.embedding[0] and r.exchanged[1] != r.embedding[1] for r in found)
    by_second = {r.embedding[1]: r.embedding[0] for r in found}
    assert any(by_second[r.exchanged[1]] != r.exchanged[0] for r in found)  # positions move apart
    again = exchanged_values(rows.repartition(2), "embedding", "filename").collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))
    assert [r.exchanged for r in exchanged_values(rows.limit(1), "embedding", "filename").collect()] == [rows.first().embedding]


def test_losses_equal_scoring_row_by_row(spark):
    rows = exchanged_values(made_up_rows(spark, 90), "embedding", "filename").checkpoint()
    data = rows.select("label", array_to_vector("embedding").alias("features"))
    model = PipelineModel([DecisionTreeClassifier(maxDepth=1).fit(data)])
    losses = {r.position: (r.accuracy, r.importance) for r in exchange_losses(rows, model).collect()}
    wrong = sum((r.exchanged[0] > 0.5) != bool(r.label) for r in rows.collect())
    assert losses == {0: (1, pytest.approx(wrong / 90, abs=0.02)), 1: (1, 0), 2: (1, 0)} and wrong > 20


def test_classes_are_scored_side_by_side_with_the_same_predictions(spark):
    rows = made_up_rows(spark, 90).select((F.col("embedding")[0] * 4).cast("int").cast("double").alias("label"),
                                          array_to_vector("embedding").alias("features")).checkpoint()
    model = PipelineModel([OneVsRest(classifier=GBTClassifier(maxIter=2, maxDepth=2, seed=1)).fit(rows)])
    found, usual = predicted(model, rows), model.transform(rows)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, usual.select(found.columns).collect()))
    assert found.select("prediction").distinct().count() == 4
    losses = exchange_losses(rows.select("label", F.lit([0.5, 1.0, 7.0]).alias("embedding"), F.lit([0.1, 1.0, 7.0]).alias("exchanged")), model)
    assert "array_insert" not in losses._jdf.queryExecution().optimizedPlan().toString()  # no list of scores grows from class to class


def test_saved_classifiers_of_every_kind_are_compared(spark, sf0001, tmp_path):
    trained = {r.model_kind: r for r in clj.train_classifiers(spark, sf0001, str(tmp_path)).collect()}
    found = clj.permutation_importances(spark, sf0001, str(tmp_path)).collect()
    assert sorted((r.model_kind, r.position) for r in found) == sorted((k, p) for k in trained for p in range(128))
    for r in found:
        rows = trained[r.model_kind].test_rows
        assert r.accuracy == pytest.approx(trained[r.model_kind].accuracy)
        assert r.importance * rows == pytest.approx(round(r.importance * rows), abs=1e-6)
