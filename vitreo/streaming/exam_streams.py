"""Streams over exam rows as they load: running diagnosis totals and daily arrival counts.

Both read a folder of Parquet exam files with the explicit exam schema and keep their
progress in a checkpoint, so a stopped query resumes where it left off. Results are
complete-mode aggregates written by ``foreachBatch`` with an overwrite, which makes a
replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.timefmt import utc_date
from vitreo.operators import cohort as C
from vitreo.sources.tables import EXAM_COLUMNS, EXAM_RECORD_SCHEMA

LATE_SECONDS = 7 * 24 * 3600


def exam_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_trigger: int | None = None):
    reader = spark.readStream.schema(EXAM_RECORD_SCHEMA).option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def row_fingerprint(columns: list[str]) -> F.Column:
    """SHA-256 of a row's values, timestamps at full microsecond precision; equal rows, equal print."""
    parts = [F.unix_micros(F.col(c)).alias(c) if c in ("exam_time", "loaded_at") else F.col(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def _overwrite_sink(path: str):
    """Writes each result as one file, after its groups were counted in tasks of their own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(path)
    return write


def run_exam_totals(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the running-totals query: exact repeats counted once, totals per age band."""
    deduped = stream.withColumn("_fp", row_fingerprint(EXAM_COLUMNS)).dropDuplicates(["_fp"])
    typed = C.typed_exams(deduped)
    totals = typed.groupBy("age_group").agg(F.count(F.lit(1)).alias("rows"),
                                            *[F.sum(dx).alias(t) for dx, t in zip(C.DX, C.TOTALS)])
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(_overwrite_sink(out_path))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def run_daily_arrivals(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the arrivals query: rows per UTC exam day and how many loaded over seven days late."""
    late = (F.unix_micros("loaded_at") - F.unix_micros("exam_time")) > F.lit(LATE_SECONDS * 1_000_000)
    daily = stream.groupBy(utc_date("exam_time").alias("exam_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    writer = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(_overwrite_sink(out_path))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()
