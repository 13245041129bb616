"""Incremental maintenance of the cohort summaries under corrected and new exam rows.

The current exam table keeps all rows of a patient in one bucket, so every summary is the
sum of per-bucket parts. After a batch is merged, the parts of the buckets it touched are
computed again from the merged rows and replace the stored ones. A batch that failed at any
step can therefore run again: nothing is added to what an earlier attempt left behind.

A part holds rows, and per flag the sum and the count of non-NULL values, so that a published
total is NULL exactly when the group has no non-NULL value.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.operators import cohort as C
from vitreo.operators.upsert import BUCKET, CurrentExamTable

PUBLISHED = ["Total_" + code for code in C.CODES]


def group_parts(typed: DataFrame, summary: str, key: str) -> DataFrame:
    """Rows, flag sums and non-NULL flag counts per bucket and value of ``key``."""
    return typed.groupBy(BUCKET, F.col(key).alias("group_value")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.coalesce(F.sum(dx), F.lit(0)).alias(f"s_{dx[-1]}") for dx in C.DX],
        *[F.count(dx).alias(f"c_{dx[-1]}") for dx in C.DX]).withColumn("summary", F.lit(summary))


def summary_parts(current: DataFrame) -> DataFrame:
    """The parts of the three maintained summaries, at row grain and at patient grain."""
    typed = C.typed_exams(current)
    survivors = C.patients(typed, [BUCKET, "sex", "age_group", *C.DX])
    return (group_parts(typed, "rows_by_band", "age_group")
            .unionByName(group_parts(survivors, "patients_by_sex", "sex"))
            .unionByName(group_parts(survivors, "patients_by_band", "age_group")))


def published(parts: DataFrame) -> dict[str, DataFrame]:
    """The four published tables from the stored parts."""
    measures = [c for c in parts.columns if c not in (BUCKET, "summary", "group_value")]
    sums = parts.groupBy("summary", "group_value").agg(*[F.sum(m).alias(m) for m in measures])
    totals = [F.when(F.col(f"c_{dx[-1]}") > 0, F.col(f"s_{dx[-1]}")).alias(name) for dx, name in zip(C.DX, PUBLISHED)]

    def of(summary: str, key: str, *columns) -> DataFrame:
        return sums.filter(F.col("summary") == summary).select(F.col("group_value").alias(key), *columns)

    return {
        "distinct_patients_by_sex": of("patients_by_sex", "patient_sex", F.col("rows").alias("count")),
        "distinct_diagnosis_by_sex": of("patients_by_sex", "patient_sex", *totals),
        "diagnosis_by_age_group": of("rows_by_band", "age_group", *totals),
        "distinct_diagnosis_by_age_group": of("patients_by_band", "age_group", *totals),
    }


def apply_batch(table: CurrentExamTable, store, batch: DataFrame) -> None:
    """Merge ``batch`` into the current table and publish the summaries of the result.

    The parts are stored beside the table. Running a batch again changes nothing.
    """
    parts = f"{table.path}_summary_parts"
    touched = table.merge(batch)
    if touched:
        (summary_parts(table.read_buckets(touched)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(parts))
    elif not table.exists():
        return
    tables = published(table.spark.read.parquet(parts))
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: store.replace(*item), tables.items()))
