"""Intake jobs over the form logs and the raw exam export, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.operators import cohort as C
from vitreo.operators import intake as I
from vitreo.session import run_dir
from vitreo.sources.submission_log import SubmissionSink
from vitreo.sources.tables import read_table

# The verification code the submission form expects (passed to the jobs as a parameter).
DEFAULT_CODE = "7340"


def submission_gate(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """Accept or reject every submission by its verification code (exact text match)."""
    return I.gate_submissions(read_table(spark, data_dir, "submissions"), code).select(
        "request_id", "received_at", "accepted")


SUBMISSION_GATE_SQL = """SELECT request_id, received_at, COALESCE(verification_code = '7340', false) AS accepted
FROM submissions"""


def intake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each submission for both eye images and an age."""
    return I.submission_errors(read_table(spark, data_dir, "submissions")).select("request_id", "valid", "errors")


INTAKE_VALIDATION_SQL = """WITH e AS (SELECT request_id, list_filter([
    CASE WHEN left_eye_name IS NULL OR left_eye_name = '' OR left_eye_file IS NULL OR octet_length(left_eye_file) = 0
         THEN 'left_image_missing' END,
    CASE WHEN right_eye_name IS NULL OR right_eye_name = '' OR right_eye_file IS NULL OR octet_length(right_eye_file) = 0
         THEN 'right_image_missing' END,
    CASE WHEN patient_age IS NULL OR patient_age = '' THEN 'age_missing' END], lambda x: x IS NOT NULL) AS errors
  FROM submissions)
SELECT request_id, len(errors) = 0 AS valid, errors FROM e"""


def upload_key_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe storage key of every uploaded eye image, from side, arrival time and file name."""
    return I.upload_keys(read_table(spark, data_dir, "submissions")).select("request_id", "side", "key")


def submission_intake(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE,
                      out_root: str | None = None) -> DataFrame:
    """The submission job: gate by code, store accepted images under safe keys, append the log.

    Returns the appended log rows as read back from the log files.
    """
    sink = SubmissionSink(spark, out_root or run_dir(spark, "submission_intake"), code)
    sink.write(read_table(spark, data_dir, "submissions"))
    return sink.read_log()


def submission_retry_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One submission per request id (the earliest post), with the number of posts."""
    return I.retry_dedupe(read_table(spark, data_dir, "submissions"))


SUBMISSION_RETRY_DEDUPE_SQL = """SELECT request_id, min(received_at) AS received_at,
  arg_min(verification_code, received_at) AS verification_code, CAST(COUNT(*) AS BIGINT) AS posts
FROM submissions GROUP BY request_id"""


def prediction_request_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each prediction upload, build its key, and mark which need a model prediction."""
    return I.prediction_triage(read_table(spark, data_dir, "prediction_requests"))


def prediction_upload_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store prediction uploads under their safe key, the latest upload per key winning."""
    out = out_dir or run_dir(spark, "prediction_uploads")
    I.prediction_uploads(read_table(spark, data_dir, "prediction_requests")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def exam_intake_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw exam rows, writing clean rows and a quarantine with reasons in one pass.

    The output is partitioned by ``valid``: ``valid=true`` is the clean exam table and
    ``valid=false`` the quarantine, so one job writes both.
    """
    out = out_dir or run_dir(spark, "exam_intake")
    checked = I.exam_intake_checks(C.typed_exams(read_table(spark, data_dir, "exam_records")))
    raw_cols = [c for c in read_table(spark, data_dir, "exam_records").columns]
    checked.select(*raw_cols, "reasons", "valid").write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.parquet(out).select("id", "filename", "loaded_at", F.col("valid").cast("boolean"), "reasons")


def intake_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many exam rows and distinct patient ids fail each intake check, plus the clean rows.

    One row per reason ('valid' for rows without a reason): rows and patients (distinct
    non-NULL ids). A row failing several checks counts once under each of its reasons.
    """
    checked = I.exam_intake_checks(C.typed_exams(read_table(spark, data_dir, "exam_records")))
    reasons = F.when(F.size("reasons") == 0, F.array(F.lit("valid"))).otherwise(F.col("reasons"))
    return checked.select("id", F.explode(reasons).alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("patients"))
