"""Per-diagnosis logistic risk models from age and sex, with in-sample AUC.

The only features are age and a sex index, so the exam rows are first aggregated, in one
pass for all eight flags, into binomial counts per (flag, age, sex text): positives,
negatives and dropped rows. The sex index is read off those counts; it is the job's only
scan of the exam table. Each group becomes two weighted rows, and MLlib's logistic regression is fitted
on those with ``weightCol``. The weighted objective (and the weighted standardisation) is
exactly that of the raw rows, while the fitted table's size depends on the number of
distinct ages and sex values, not on the number of exams. The eight fits run as concurrent
Spark jobs. AUC is computed exactly from the same groups: scores are put in order and
cumulative negative counts give the rank statistic (tied scores count one half).

A fitted set of models is two tables: the sex index and one row of parameters per flag.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitreo.operators.cohort import CODES, DX, index_by_rows

PARAMETERS = "label string, intercept double, coef_age double, coef_sex double"


def binomial_groups(typed: DataFrame) -> DataFrame:
    """(label, age, patient_sex, pos, neg, dropped) over every exam row and flag, in one pass.

    pos and neg count the usable rows (age known, flag 0 or 1) with flag 1 and 0; dropped
    counts the others. This is the only scan of the exam table the risk models need.
    """
    counts = typed.groupBy("age", "patient_sex").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("age").isNotNull() & (F.col(dx) == flag)).alias(f"{dx}_{flag}") for dx in DX for flag in (0, 1)])
    sides = ", ".join(f"'{code}', {dx}_1, {dx}_0" for code, dx in zip(CODES, DX))
    return counts.selectExpr("age", "patient_sex", "rows", f"stack({len(DX)}, {sides}) as (label, pos, neg)").select(
        "label", "age", "patient_sex", "pos", "neg", (F.col("rows") - F.col("pos") - F.col("neg")).alias("dropped"))


def sex_index_from_groups(groups: DataFrame) -> DataFrame:
    """``(patient_sex, rows, sex_index)``, read off the grouped counts (every row is in each flag's groups)."""
    rows = F.sum(F.col("pos") + F.col("neg") + F.col("dropped")).alias("rows")
    return index_by_rows(groups.filter(F.col("label") == CODES[0]).groupBy("patient_sex").agg(rows), "patient_sex")


def with_sex_index(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with ``sex_index``; NULL and values missing from the index get the number after the last."""
    unseen = index.agg(F.count("patient_sex")).first()[0]
    known = index.select("patient_sex", "sex_index").filter(F.col("patient_sex").isNotNull())
    return rows.join(known, "patient_sex", "left").withColumn(
        "sex_index", F.coalesce("sex_index", F.lit(unseen)).cast("double"))


def weighted_rows(groups: DataFrame) -> DataFrame:
    """Two rows per group, label 1 weighted by positives and label 0 by negatives (zero weights dropped)."""
    sides = F.array(F.struct(F.lit(1.0).alias("y"), F.col("pos").cast("double").alias("w")),
                    F.struct(F.lit(0.0).alias("y"), F.col("neg").cast("double").alias("w")))
    rows = groups.filter(F.col("age").isNotNull()).select("label", "age", "sex_index", F.explode(sides).alias("s")) \
        .select("label", "age", "sex_index", "s.y", "s.w").filter(F.col("w") > 0)
    return VectorAssembler(inputCols=["age", "sex_index"], outputCol="features").transform(rows)


def fit_label_models(groups: DataFrame, max_iter: int = 10, parallelism: int = 8, task_rows: int = 1_000_000) -> DataFrame:
    """Parameters of one binary logistic regression per flag (intercept, no penalty, standardised features).

    A flag without a usable row has NULL parameters.
    """
    rows = weighted_rows(groups).select("label", "features", "y", "w")
    usable = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    # The optimiser reads these few rows many times, so each task gets ``task_rows`` of them. They are dealt
    # out anew: merged tasks would do all the grouping before this at once, and hold the memory of every one.
    data = rows.repartition(1 + sum(usable.values()) // task_rows).cache()

    def fit(code: str) -> tuple:
        lr = LogisticRegression(maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                                standardization=True, featuresCol="features", labelCol="y", weightCol="w")
        model = lr.fit(data.filter(F.col("label") == code))
        return code, float(model.intercept), *(float(c) for c in model.coefficients)

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = list(pool.map(fit, [code for code in CODES if code in usable]))
    finally:
        data.unpersist()
    empty = [(code, None, None, None) for code in CODES if code not in usable]
    return groups.sparkSession.createDataFrame(fitted + empty, PARAMETERS)


def save_models(models: DataFrame, index: DataFrame, path: str) -> None:
    """Write both tables of a set of models below ``path``; a stored set is never replaced."""
    index.write.parquet(f"{path}/sex_index")
    models.coalesce(1).write.parquet(f"{path}/label_models")


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/label_models"), spark.read.parquet(f"{path}/sex_index")


def raw_score() -> Column:
    return F.col("intercept") + F.col("coef_age") * F.col("age") + F.col("coef_sex") * F.col("sex_index")


def model_report(groups: DataFrame, models: DataFrame) -> DataFrame:
    """label, rows_used, rows_dropped, positives, auc, intercept, coef_age, coef_sex.

    ``groups`` are the indexed binomial groups; everything is computed from them.
    """
    by_score = groups.filter(F.col("age").isNotNull()).join(F.broadcast(models), "label").groupBy(
        "label", raw_score().alias("score")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    earlier = Window.partitionBy("label").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("below", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    auc = ranked.groupBy("label").agg(
        F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n")).select(
        "label", F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc"))
    counts = groups.groupBy("label").agg((F.sum("pos") + F.sum("neg")).alias("rows_used"),
                                         F.sum("dropped").alias("rows_dropped"), F.sum("pos").alias("positives"))
    return counts.join(auc, "label", "left").join(F.broadcast(models), "label", "left").select(
        "label", F.col("rows_used").cast("long"), F.col("rows_dropped").cast("long"),
        F.col("positives").cast("long"), "auc", "intercept", "coef_age", "coef_sex")


def score_rows(typed: DataFrame, index: DataFrame, models: DataFrame) -> DataFrame:
    """Every usable row scored by its flag's model, in one pass: probability of 1 and the 0/1 prediction.

    Both are NULL for a flag whose model had no usable row to learn from.
    """
    rows = with_sex_index(typed.select("id", "filename", "age", "patient_sex", *DX).filter(F.col("age").isNotNull()), index)
    pairs = ", ".join(f"'{code}', {dx}" for code, dx in zip(CODES, DX))
    flags = rows.selectExpr("id", "filename", "age", "patient_sex", "sex_index", f"stack({len(DX)}, {pairs}) as (label, flag)")
    scored = flags.filter(F.col("flag").isin(0, 1)).join(F.broadcast(models), "label").withColumn(
        "probability", 1 / (1 + F.exp(-raw_score())))
    return scored.select("label", "id", "filename", "age", "patient_sex", F.col("flag").cast("int").alias("flag"),
                         "probability", (F.col("probability") > 0.5).cast("double").alias("prediction"))
