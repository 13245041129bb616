"""Classifier jobs from image embeddings to graded class, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.cohort import own_keywords
from vitreo.operators import classifiers as CL
from vitreo.operators import keywords as K
from vitreo.operators.embeddings import usable
from vitreo.operators.importances import exchange_losses, exchanged_values
from vitreo.session import run_dir
from vitreo.sources.tables import class_list, read_table


def _eligible(spark: SparkSession, data_dir: str):
    classes = class_list(spark, data_dir)
    rows = CL.eligible_rows(read_table(spark, data_dir, "image_embeddings"), classes)
    return CL.split_by_patient(rows), classes


def _for_fitting(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return CL.for_fitting(rows, read_table(spark, data_dir, "image_embeddings").count())


def train_classifiers(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      kinds=CL.MODEL_KINDS) -> DataFrame:
    """Train the three classifier kinds on a patient split; report test accuracy and weighted F1.

    Each model is saved with its class order under ``model_dir/<kind>``.
    """
    out = model_dir or run_dir(spark, "classifiers")
    split, classes = _eligible(spark, data_dir)
    data = CL.features(_for_fitting(spark, data_dir, split), len(classes)).select("features", "label", "is_test").cache()
    train, test = data.filter(~F.col("is_test")), data.filter(F.col("is_test"))
    n_train, n_test = train.count(), test.count()
    results = []
    for kind in kinds:
        model = CL.estimator(kind).fit(train)
        CL.save_with_classes(spark, model, classes, f"{out}/{kind}")
        acc, f1 = CL.evaluate(model.transform(test))
        results.append((kind, n_train, n_test, float(acc), float(f1)))
    data.unpersist()
    return spark.createDataFrame(results, "model_kind string, train_rows bigint, test_rows bigint, "
                                          "accuracy double, weighted_f1 double")


def cv_tuning(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Three-fold cross-validation by patient over a small grid per model kind; refit and save the best."""
    out = model_dir or run_dir(spark, "cv_tuning")
    classes = class_list(spark, data_dir)
    rows = CL.fold_by_patient(CL.eligible_rows(read_table(spark, data_dir, "image_embeddings"), classes))
    data = CL.features(_for_fitting(spark, data_dir, rows), len(classes)).select("features", "label", "fold").cache()
    results = []
    for kind in ("logistic_regression", "random_forest"):
        model, labels, metrics = CL.cross_validate(data, kind)
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        CL.save_with_classes(spark, model.bestModel, classes, f"{out}/{kind}")
        results += [(kind, labels[i], float(metrics[i]), i == best) for i in range(len(metrics))]
    data.unpersist()
    return spark.createDataFrame(results, "model_kind string, params string, mean_accuracy double, chosen boolean")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each of the 128 embedding positions in a random forest."""
    split, classes = _eligible(spark, data_dir)
    train = CL.features(_for_fitting(spark, data_dir, split), len(classes)).filter(~F.col("is_test")).select("features", "label")
    model = CL.estimator("random_forest").fit(train)
    imp = model.featureImportances.toArray()
    width = model.numFeatures
    return spark.createDataFrame([(i, float(imp[i]) if i < len(imp) else 0.0) for i in range(width)],
                                 "position int, importance double")


def permutation_importances(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How much each kind of classifier loses when one embedding position is exchanged among the test rows.

    The models are those saved in ``model_dir``; without it, they are trained first.
    """
    models = model_dir or run_dir(spark, "classifiers")
    if not model_dir:
        train_classifiers(spark, data_dir, models)
    split, _ = _eligible(spark, data_dir)
    test = exchanged_values(split.where("is_test").select("filename", "label", "embedding"), "embedding", "filename")
    # Every row is scored once for each position, so a few hundred are work for a task, however small they are.
    test = CL.for_fitting(test, read_table(spark, data_dir, "image_embeddings").count(), 200, 20_000).checkpoint()
    parts = [exchange_losses(test, CL.load_with_classes(spark, f"{models}/{kind}")[0]).select(
        F.lit(kind).alias("model_kind"), "position", "accuracy", "importance") for kind in CL.MODEL_KINDS]
    return reduce(DataFrame.unionByName, parts)


def text_ablation(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Multinomial logistic regression with and without the keyword text vector, on one patient split."""
    split, classes = _eligible(spark, data_dir)
    exams = read_table(spark, data_dir, "exam_records")
    words = K.fit_word_vectors(exams.withColumn("keywords", own_keywords()), size).checkpoint()
    text = K.file_text_vectors(split, exams, words)
    zeros = F.array_repeat(F.lit(0.0), size)
    rows = split.join(text, "filename", "left").withColumn("text_vector", F.coalesce("text_vector", zeros))
    rows = _for_fitting(spark, data_dir, rows).cache()
    results = []
    for variant, extra in (("image_only", None), ("image_text", "text_vector")):
        data = CL.features(rows, len(classes), extra)
        model = CL.estimator("logistic_regression").fit(data.filter(~F.col("is_test")))
        pred = model.transform(data.filter(F.col("is_test")))
        acc, _ = CL.evaluate(pred)
        results.append((variant, pred.count(), float(acc), float(CL.macro_f1(pred, len(classes)))))
    rows.unpersist()
    return spark.createDataFrame(results, "variant string, test_rows bigint, accuracy double, macro_f1 double")


def batch_class_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Score every usable embedding with the logistic classifier saved in ``model_dir``; write the prediction table.

    Without ``model_dir``, a classifier is trained and saved first.
    """
    models = model_dir or run_dir(spark, "classifiers")
    if not model_dir:
        train_classifiers(spark, data_dir, models, kinds=("logistic_regression",))
    model, classes = CL.load_with_classes(spark, f"{models}/logistic_regression")
    emb = read_table(spark, data_dir, "image_embeddings").filter(usable(F.col("embedding")))
    scored = CL.score(model, emb, classes).select("filename", "model_version", "probabilities", "class_index",
                                                  "class_name")
    out = out_dir or run_dir(spark, "class_predictions")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
