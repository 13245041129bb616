"""Statistical tests and correlations over whole tables, from sums that merge across tasks."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.functions.f_test import f_tail


def variance_analysis(rows: DataFrame, value: str, group: str) -> DataFrame:
    """One-way analysis of variance of whole numbers: do the groups' means differ?

    One row: ``(df_between, df_within, f_statistic, p_value)``; the last two are NULL when they would divide by 0. NULL values
    are left out, and a NULL group is a group. Spark's driver sees three sums per group.
    """
    x = F.col(value).cast("decimal(38,0)")
    sums = [(r.n, int(r.s), int(r.q)) for r in rows.where(x.isNotNull()).groupBy(group).agg(
        F.count("*").alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("q")).collect()]
    count, total = (sum(s[i] for s in sums) for i in (0, 1))
    by_group = sum((Fraction(s * s, n) for n, s, _ in sums), Fraction(0))  # exact: the parts nearly cancel in large tables
    between, within = len(sums) - 1, count - len(sums)
    inside = sum(q for *_, q in sums) - by_group
    statistic = p = None
    if between > 0 and within > 0 and inside > 0:
        statistic = float((by_group - Fraction(total * total, count)) / between / (inside / within))
        p = f_tail(statistic, between, within)
    return rows.sparkSession.createDataFrame([(max(between, 0), within, statistic, p)],
                                             "df_between long, df_within long, f_statistic double, p_value double")


def flag_correlations(rows: DataFrame, features: dict[str, int], flags: dict[str, str]) -> DataFrame:
    """Pearson correlation of every value of the array columns ``features`` with every 0/1 column of ``flags``.

    ``features`` gives each array's length and ``flags`` each column's label. The result has ``(feature, label, files, correlation)``, with features
    named ``column_position``. A row counts for a flag of 0 or 1. The correlation is NULL when the feature or the flag
    has fewer than two different values. One aggregate keeps count, mean and variance of all features for each flag value;
    correlations follow from the difference of the two means.
    """
    spark = rows.sparkSession
    names = [f"{column}_{i}" for column, width in features.items() for i in range(width)]
    pairs = F.array(*(F.struct(F.lit(label).alias("label"), F.col(column).alias("flag")) for column, label in flags.items()))
    vector = array_to_vector(F.concat(*(F.col(c).cast("array<double>") for c in features)))
    parts = (rows.select(vector.alias("x"), F.explode(F.filter(pairs, lambda p: p["flag"].isin(0, 1))).alias("p"))
             .groupBy("p.label", "p.flag")
             .agg(F.count("*").alias("n"), Summarizer.metrics("mean", "variance", "min", "max").summary(F.col("x")).alias("s"))
             .select("label", "flag", "n", *(vector_to_array(f"s.{m}").alias(m) for m in ("mean", "variance", "min", "max"))))
    no, yes = (parts.where(F.col("flag") == f).select("label", *(F.col(c).alias(f"{c}{f}") for c in parts.columns[2:])) for f in (0, 1))
    labels = spark.createDataFrame([(label,) for label in flags.values()], "label string")
    wide = labels.join(no, "label", "left").join(yes, "label", "left").select(
        "*", F.posexplode(F.array(*map(F.lit, names))).alias("at", "feature"))
    n0, n1 = F.coalesce("n0", F.lit(0)), F.coalesce("n1", F.lit(0))
    at = {c: F.get(c, F.col("at")) for c in ("mean0", "mean1", "variance0", "variance1", "min0", "min1", "max0", "max1")}
    apart, weight = at["mean1"] - at["mean0"], n0 * n1 / (n0 + n1)
    spread = at["variance0"] * (n0 - 1) + at["variance1"] * (n1 - 1) + apart * apart * weight
    differ = F.least(at["min0"], at["min1"]) < F.greatest(at["max0"], at["max1"])
    return wide.select("feature", "label", (n0 + n1).alias("files"), F.when(
        (n0 > 0) & (n1 > 0) & differ, apart * F.sqrt(weight / spread)).alias("correlation"))
