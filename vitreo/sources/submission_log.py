"""Sinks of the submission job: the image store and the append-only submission log.

Both are written per load batch into a folder named after the batch, in overwrite mode.
A replayed micro-batch therefore replaces its own output instead of adding a copy, which
makes the stream's output exactly-once even though ``foreachBatch`` is at-least-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitreo.operators.intake import LOG_COLUMNS, accepted_uploads, submission_log_rows

LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])
# CSV dialect of the log: one header line per file, quotes doubled, NULL written as \N
# so that NULL and empty text stay apart (a text that begins with \ gets one more); outer spaces are kept as typed.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\\N", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class SubmissionSink:
    def __init__(self, spark: SparkSession, root: str, code: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.code = code

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def image_path(self) -> str:
        return f"{self.root}/images"

    def write(self, submissions: DataFrame, batch_id: int | str | None = None) -> None:
        """Store the accepted uploads and append the accepted rows to the log for one batch."""
        batch = str(batch_id) if batch_id is not None else uuid.uuid4().hex
        accepted_uploads(submissions, self.code).write.mode("overwrite").parquet(
            f"{self.image_path}/batch={batch}")
        # Written in parallel: every part file gets its own header line.
        rows = submission_log_rows(submissions, self.code)
        marked = [F.regexp_replace(F.col(c).cast("string"), r"^\\", r"\\\\").alias(c) for c in rows.columns]
        (rows.select(*marked).write.mode("overwrite")
         .options(**CSV_OPTIONS).csv(f"{self.log_path}/batch={batch}"))

    def read_log(self) -> DataFrame:
        return (self.spark.read.schema(LOG_SCHEMA).options(**CSV_OPTIONS)
                .option("basePath", self.log_path).csv(f"{self.log_path}/batch=*")
                .select(*(F.regexp_replace(c, r"^\\\\", r"\\").alias(c) for c in LOG_COLUMNS)))

    def read_images(self) -> DataFrame:
        return self.spark.read.option("basePath", self.image_path).parquet(f"{self.image_path}/batch=*")
