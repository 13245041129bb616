"""Permutation importance: how much a trained model depends on each input, whatever its kind."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.operators.ranking import running_total


def exchanged_values(rows: DataFrame, values: str, key: str, seed: int = 2024) -> DataFrame:
    """Adds ``exchanged``: for each position of the array ``values``, the value there in another row.

    Rows stand in a circle, in the order of a seeded hash of ``key``, and each position is turned by its own number of
    places. So every value is used once, and no row collects another's vector: single values travel. With one row, all stay.
    """
    numbered = running_total(rows.withColumn("_one", F.lit(1)), [F.xxhash64(F.lit(seed), key), F.col(key)], "_one", "_place")
    numbered = numbered.drop("_one").checkpoint()
    count = numbered.count()
    width = (numbered.agg(F.max(F.size(values))).first()[0] or 0) if count else 0
    turns = F.lit(np.random.default_rng(seed).integers(1, max(count, 2), max(width, 1)))
    sent = numbered.select("_place", F.posexplode(values).alias("_position", "_value")).select(
        ((F.col("_place") + turns[F.col("_position")]) % max(count, 1)).alias("_place"), "_position", "_value")
    received = sent.groupBy("_place").agg(F.sort_array(F.collect_list(F.struct("_position", "_value"))).alias("_sent"))
    return numbered.join(received, "_place").withColumn("exchanged", F.col("_sent._value")).drop("_place", "_sent")


def predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``prediction``.

    The classes of a one-against-rest model are scored side by side. Its own ``transform`` hands a growing list of scores
    from class to class, which takes several times as long for the same predictions.
    """
    last = model.stages[-1]
    if not isinstance(last, OneVsRestModel):
        return model.transform(rows)
    scored = PipelineModel(model.stages[:-1]).transform(rows)
    for i, one in enumerate(last.models):
        outputs = {one.getParam(p): "" for p in ("predictionCol", "probabilityCol") if one.hasParam(p)}
        scored = one.copy(outputs | {one.featuresCol: last.getFeaturesCol(), one.rawPredictionCol: f"_raw{i}"}).transform(scored)
    scores = F.array(*[vector_to_array(f"_raw{i}")[1] for i in range(len(last.models))])
    return (scored.select(*rows.columns, scores.alias("_scores"))
            .select(*rows.columns, (F.array_position("_scores", F.array_max("_scores")) - 1).cast("double").alias("prediction")))


def exchange_losses(rows: DataFrame, model: PipelineModel, values: str = "embedding", label: str = "label") -> DataFrame:
    """``(position, accuracy, importance)``: the model's accuracy, and what it loses with one position exchanged.

    ``rows`` come from ``exchanged_values``. Each row is scored once as it is and once for each position.
    """
    x = F.col(values).cast("array<double>")
    copies = rows.select(F.col(label).alias("_label"), x.alias("_x"), F.posexplode("exchanged").alias("position", "_value"))
    other = F.transform("_x", lambda v, i: F.when(i == F.col("position"), F.col("_value").cast("double")).otherwise(v))

    def accuracy(scored: DataFrame):
        return F.avg((scored["prediction"] == F.col("_label")).cast("double"))

    plain = predicted(model, rows.select(F.col(label).alias("_label"), array_to_vector(x).alias("features")))
    changed = predicted(model, copies.select("_label", "position", array_to_vector(other).alias("features")))
    whole = F.lit(plain.agg(accuracy(plain)).first()[0])
    return changed.groupBy("position").agg(whole.alias("accuracy"), (whole - accuracy(changed)).alias("importance"))
