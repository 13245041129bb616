"""Streaming jobs run to completion over the tables of a data folder, each a function of ``(spark, data_dir)``.

Each starts its stream with an available-now trigger (process what has arrived, then
stop), waits for it, and returns the table the stream maintains. The same ``run_*``
functions serve a continuously running deployment with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitreo.plans.cohort_reports import typed_exams_sql
from vitreo.session import run_dir
from vitreo.sources.submission_log import SubmissionSink
from vitreo.sources.tables import table_path
from vitreo.streaming import exam_streams as ES
from vitreo.streaming import image_streams as IS
from vitreo.streaming import patient_streams as PS
from vitreo.streaming import submission_streams as SS

DEFAULT_CODE = "7340"


def exam_stream_totals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running diagnosis totals per age band over the exam stream, repeats counted once."""
    root = work or run_dir(spark, "exam_stream_totals")
    q = ES.run_exam_totals(ES.exam_stream(spark, table_path(data_dir, "exam_records")), f"{root}/totals",
                           f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/totals")


def exam_daily_arrivals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Exam rows per UTC exam day and how many arrived more than seven days late."""
    root = work or run_dir(spark, "exam_daily_arrivals")
    q = ES.run_daily_arrivals(ES.exam_stream(spark, table_path(data_dir, "exam_records")), f"{root}/daily",
                              f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/daily")


def patient_totals_by_load_day(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Patient-grain diagnosis totals per age group at the end of each load day, corrections replacing old rows."""
    root = work or run_dir(spark, "patient_totals")
    q = PS.run_patient_totals(ES.exam_stream(spark, table_path(data_dir, "exam_records")), f"{root}/changes",
                              f"{root}/checkpoint")
    q.awaitTermination()
    return PS.patient_totals(spark, f"{root}/changes")


def submission_stream(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE, work: str | None = None) -> DataFrame:
    """The submission job over the submission stream; returns the appended log."""
    root = work or run_dir(spark, "submission_stream")
    sink = SubmissionSink(spark, f"{root}/out", code)
    q = SS.run_submission_job(SS.submission_stream_source(spark, table_path(data_dir, "submissions")), sink,
                              f"{root}/checkpoint")
    q.awaitTermination()
    return sink.read_log()


def submission_daily_stats(spark: SparkSession, data_dir: str, code: str = DEFAULT_CODE,
                           work: str | None = None) -> DataFrame:
    """Submissions per UTC arrival day: received, accepted, rejected and distinct requests."""
    root = work or run_dir(spark, "submission_daily_stats")
    q = SS.run_daily_stats(SS.submission_stream_source(spark, table_path(data_dir, "submissions")),
                           f"{root}/out", code, f"{root}/checkpoint")
    q.awaitTermination()
    return SS.daily_stats(spark, f"{root}/out")


def image_folder_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Decode status and colour histogram of every newly landed image file."""
    root = work or run_dir(spark, "image_folder_stream")
    stream = IS.image_file_stream(spark, table_path(data_dir, "fundus_images"), source_format="parquet", glob="*.parquet")
    q = IS.run_image_features(stream, f"{root}/features", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/features")


EXAM_DAILY_ARRIVALS_SQL = """SELECT CAST(exam_time AT TIME ZONE 'UTC' AS DATE) AS exam_date, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(exam_time) > 604800000000) AS BIGINT) AS late_rows
FROM exam_records GROUP BY 1"""

SUBMISSION_DAILY_STATS_SQL = """SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE verification_code = '7340') AS BIGINT) AS accepted,
  CAST(COUNT(*) FILTER (WHERE verification_code IS DISTINCT FROM '7340') AS BIGINT) AS rejected,
  CAST(COUNT(DISTINCT request_id) AS BIGINT) AS distinct_requests
FROM submissions GROUP BY 1"""

EXAM_STREAM_TOTALS_SQL = f"""WITH {typed_exams_sql("(SELECT DISTINCT * FROM exam_records)")}
SELECT age_group, CAST(COUNT(*) AS BIGINT) AS rows,
  {", ".join(f"CAST(SUM(dx_{f}) AS BIGINT) AS total_{f}" for f in "ndgcahmo")}
FROM typed GROUP BY age_group"""
