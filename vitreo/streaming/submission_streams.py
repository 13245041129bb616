"""Streams over the submission form log: the submission job, and daily submission counts.

Exactly-once output comes from writing every micro-batch into a folder named after its
batch id, in overwrite mode: a batch that is replayed after a failure replaces what it
wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.timefmt import utc_date
from vitreo.operators.intake import code_accepted
from vitreo.sources.submission_log import SubmissionSink
from vitreo.sources.tables import SUBMISSION_SCHEMA


def submission_stream_source(spark: SparkSession, folder: str, glob: str = "*.parquet",
                             files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SUBMISSION_SCHEMA).option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_submission_job(stream: DataFrame, sink: SubmissionSink, checkpoint: str, available_now: bool = True):
    """Gate, store images and append the log for every micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink.write(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def run_daily_stats(stream: DataFrame, out_root: str, code: str, checkpoint: str, available_now: bool = True):
    """Per micro-batch: day counts and the (day, request_id) pairs seen, each under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        day = utc_date("received_at").alias("day")
        batch.groupBy(day).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(code_accepted(code)).alias("accepted"),
            F.count_if(~code_accepted(code)).alias("rejected")
        ).repartition(1).write.mode("overwrite").parquet(f"{out_root}/counts/batch={batch_id}")
        batch.select(day, "request_id").distinct().write.mode("overwrite").parquet(
            f"{out_root}/requests/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def daily_stats(spark: SparkSession, out_root: str) -> DataFrame:
    """Current daily statistics from the per-batch outputs: sums, and distinct request ids per day."""
    counts = spark.read.option("basePath", f"{out_root}/counts").parquet(f"{out_root}/counts/batch=*") \
        .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("rows", "accepted", "rejected")])
    requests = spark.read.option("basePath", f"{out_root}/requests").parquet(f"{out_root}/requests/batch=*") \
        .groupBy("day").agg(F.count_distinct("request_id").alias("distinct_requests"))
    return counts.join(requests, "day", "left").select(
        "day", *[F.col(c).cast("long") for c in ("rows", "accepted", "rejected")],
        F.coalesce("distinct_requests", F.lit(0)).alias("distinct_requests"))
