"""Image classifiers from embeddings to graded class: eligible rows, patient split, training, scoring.

A patient has several images (two eyes, retakes), so every split is by patient: the
patient id is the text before the first '_' of the file name, and a patient's rows all
fall on one side. Splits and folds come from a seeded hash of the patient id, so they
are stable across runs and need no global shuffle or sort.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, OneVsRest, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitreo.operators.cohort import latest_per_key
from vitreo.operators.embeddings import argmax_index, class_name_at, class_of, usable

PREFERRED_VERSION = "cnn-2025.2"
MODEL_KINDS = ("logistic_regression", "random_forest", "gradient_boosted_trees")


def patient_of(filename: str | Column = "filename") -> Column:
    c = F.col(filename) if isinstance(filename, str) else filename
    return F.substring_index(c, "_", 1)


def class_index(label: Column, classes: list[str]) -> Column:
    index_of = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    return index_of[class_of(label, classes)]


def labelled(col: str, n_classes: int) -> Column:
    """A label column carrying its class count, so every model emits one probability per class."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": col}}
    return F.col(col).cast("double").alias(col, metadata=meta)


def eligible_rows(emb: DataFrame, classes: list[str], width: int = 128) -> DataFrame:
    """Rows with a full finite embedding and a recognised class; one per file, the preferred version first."""
    rows = emb.filter(usable(F.col("embedding"), width)).withColumn(
        "label", class_index(F.col("class_label"), classes)).filter(F.col("label").isNotNull()).withColumn(
        "_pref", (F.col("model_version") == PREFERRED_VERSION).cast("int"))
    best = latest_per_key(rows, ["filename"], ["_pref", "model_version", "label", "embedding"], order="_pref")
    return best.select("filename", "model_version", "label", "embedding",
                       patient_of("filename").alias("patient"))


def patient_hash(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col("patient"), F.lit(seed)), F.lit(1_000_003))


def split_by_patient(rows: DataFrame, test_share: float = 0.2, seed: int = 2024) -> DataFrame:
    """Add ``is_test``: the patients whose seeded hash falls in the lowest ``test_share`` quantile.

    The quantile comes from ``percentile_approx`` over the distinct patients, so the test
    share is close to ``test_share`` at any scale without sorting the patients.
    """
    patients = rows.select("patient").distinct().withColumn("h", patient_hash(seed))
    cut = patients.agg(F.percentile_approx("h", test_share, 100000)).first()[0]
    return rows.withColumn("is_test", patient_hash(seed) <= F.lit(cut if cut is not None else -1))


def fold_by_patient(rows: DataFrame, folds: int = 3, seed: int = 2024) -> DataFrame:
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.col("patient"), F.lit(seed + 1)), F.lit(folds)).cast("int"))


def features(rows: DataFrame, n_classes: int, extra: str | None = None) -> DataFrame:
    """MLlib input: ``features`` vector (embedding, then ``extra`` array if given) and ``label``."""
    vec = F.col("embedding").cast("array<double>")
    if extra:
        vec = F.concat(vec, F.col(extra).cast("array<double>"))
    return rows.withColumn("features", array_to_vector(vec)).withColumn("label", labelled("label", n_classes))


def for_fitting(rows: DataFrame, most: int, least_rows: int = 2_000, most_rows: int = 200_000) -> DataFrame:
    """``rows``, of which there are ``most`` at most, dealt by file to about one task for each core.

    A fit reads its rows hundreds of times, and each task of a tree fit sends on the statistics of all open
    nodes, however few rows it has. So the parts left by a shuffle, whose number the session sets for any table,
    would cost far more than the arithmetic. A task gets ``least_rows`` to ``most_rows``.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(min(cores, 1 + most // least_rows), most // most_rows), "filename")


def estimator(kind: str, seed: int = 7):
    if kind == "logistic_regression":
        return LogisticRegression(family="multinomial", maxIter=100, regParam=0.0)
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=50, maxDepth=10, seed=seed)
    if kind == "gradient_boosted_trees":
        return OneVsRest(classifier=GBTClassifier(maxIter=10, maxDepth=5, seed=seed), parallelism=6)
    raise ValueError(f"unknown model kind {kind}")


def evaluate(predictions: DataFrame) -> tuple[float, float]:
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(predictions)
    f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(predictions)
    return acc, f1


def macro_f1(predictions: DataFrame, n_classes: int) -> float:
    """Mean F1 over the classes present in the test truth (an undefined F1 counts 0)."""
    counts = predictions.agg(*[x for i in range(n_classes) for x in (
        F.count_if(F.col("label") == i).alias(f"s{i}"), F.count_if(F.col("prediction") == i).alias(f"p{i}"),
        F.count_if((F.col("label") == i) & (F.col("prediction") == i)).alias(f"c{i}"))]).first()
    scores = []
    for i in range(n_classes):
        s, p, c = counts[f"s{i}"], counts[f"p{i}"], counts[f"c{i}"]
        if s == 0:
            continue
        scores.append(2 * c / (s + p) if (s + p) else 0.0)
    return sum(scores) / len(scores) if scores else 0.0


def save_with_classes(spark, model, classes: list[str], path: str) -> None:
    """Save a fitted model with its class order (index -> name) beside it."""
    PipelineModel(stages=[model]).write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(classes),)], "classes string").coalesce(1).write.mode("overwrite") \
        .parquet(f"{path}/classes")


def load_with_classes(spark, path: str) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(f"{path}/model")
    classes = json.loads(spark.read.parquet(f"{path}/classes").first()["classes"])
    return model, classes


def score(model: PipelineModel, rows: DataFrame, classes: list[str]) -> DataFrame:
    """Class probabilities (class order), argmax index (first maximum) and class name."""
    out = model.transform(rows.withColumn("features", array_to_vector(F.col("embedding").cast("array<double>"))))
    probs = vector_to_array("probability")
    return out.withColumn("probabilities", probs).withColumn("class_index", argmax_index(F.col("probabilities"))) \
        .withColumn("class_name", class_name_at(F.col("class_index"), classes))


def cv_grid(kind: str):
    """(estimator, param maps, param labels) of the tuning grid of a model kind."""
    if kind == "logistic_regression":
        est = LogisticRegression(family="multinomial", maxIter=100)
        values = [0.0, 0.01, 0.1]
        grid = ParamGridBuilder().addGrid(est.regParam, values).build()
        labels = [f"regularisation={v:g}" for v in values]
    else:
        est = RandomForestClassifier(seed=7)
        grid, labels = [], []
        for trees in (20, 50):
            for depth in (5, 10):
                grid.append({est.numTrees: trees, est.maxDepth: depth})
                labels.append(f"trees={trees},depth={depth}")
    return est, grid, labels


def cross_validate(rows: DataFrame, kind: str, parallelism: int = 4):
    """Cross-validation over the pre-assigned ``fold`` column; returns (cv model, labels, mean accuracies)."""
    est, grid, labels = cv_grid(kind)
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, foldCol="fold", parallelism=parallelism,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"))
    model = cv.fit(rows)
    return model, labels, list(model.avgMetrics)
