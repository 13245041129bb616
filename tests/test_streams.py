"""Streams equal their batch result, also when stopped and restarted midway."""

import os
import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from pngs import write_png
from vitreo.operators import intake as I
from vitreo.sources.submission_log import SubmissionSink
from vitreo.sources.tables import read_table
from vitreo.streaming import exam_streams as ES
from vitreo.streaming import image_streams as IS
from vitreo.streaming import submission_streams as SS


def split_into_files(df, folder, parts, start=0):
    """Write ``parts`` Parquet files (one per slice of rows) into ``folder``, in order."""
    rows = df.collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{start + i:03d}"))


def test_results_are_one_file_made_by_many_tasks(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    ES._overwrite_sink(f"{tmp_path}/out")(spark.range(0, 40, 1, 4).select("id", task("id").alias("task")), 0)
    assert len(list((tmp_path / "out").glob("*.parquet"))) == 1
    found = spark.read.parquet(f"{tmp_path}/out")
    assert found.count() == 40 and found.select("task").distinct().count() == 4


def test_exam_totals_restart_counts_repeats_once(spark, sf0001):
    raw = read_table(spark, sf0001, "exam_records")
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    split_into_files(raw, src, 2)
    run = lambda: ES.run_exam_totals(ES.exam_stream(spark, src, "*.parquet", files_per_trigger=1)
                                     , f"{work}/totals", f"{work}/cp").awaitTermination()
    run()
    split_into_files(raw.limit(40), src, 1, start=2)
    split_into_files(raw, src, 2, start=3)
    run()
    got = {r["age_group"]: (r["rows"], r["total_c"]) for r in spark.read.parquet(f"{work}/totals").collect()}
    from vitreo.operators import cohort as C
    typed = C.typed_exams(raw.distinct())
    want = {r["age_group"]: (r["rows"], r["total_c"]) for r in typed.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("dx_c").alias("total_c")).collect()}
    assert got == want


def test_daily_arrivals_stream(spark, sf0001):
    raw = read_table(spark, sf0001, "exam_records")
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    split_into_files(raw, src, 3)
    ES.run_daily_arrivals(ES.exam_stream(spark, src, files_per_trigger=1), f"{work}/d", f"{work}/cp").awaitTermination()
    got = spark.read.parquet(f"{work}/d")
    assert got.agg(F.sum("rows")).first()[0] == raw.count()


def test_submission_stream_restart_equals_batch(spark, sf0001):
    subs = read_table(spark, sf0001, "submissions")
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    sink = SubmissionSink(spark, f"{work}/out", "7340")
    split_into_files(subs, src, 2)
    SS.run_submission_job(SS.submission_stream_source(spark, src, files_per_trigger=1), sink,
                          f"{work}/cp").awaitTermination()
    split_into_files(subs, src, 1, start=2)
    SS.run_submission_job(SS.submission_stream_source(spark, src, files_per_trigger=1), sink,
                          f"{work}/cp").awaitTermination()
    got = sorted(tuple(r) for r in sink.read_log().collect())
    both = subs.unionByName(subs)
    want = sorted(tuple(r) for r in I.submission_log_rows(both, "7340").collect())
    assert got == want


def test_daily_stats_stream(spark, sf0001):
    subs = read_table(spark, sf0001, "submissions")
    src, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    split_into_files(subs, src, 2)
    SS.run_daily_stats(SS.submission_stream_source(spark, src, files_per_trigger=1), f"{work}/o", "7340",
                       f"{work}/cp").awaitTermination()
    stats = SS.daily_stats(spark, f"{work}/o")
    totals = stats.agg(F.sum("rows"), F.sum("accepted"), F.sum("rejected")).first()
    assert totals[0] == subs.count() == totals[1] + totals[2]
    assert totals[1] == subs.filter(F.col("verification_code") == "7340").count()


def test_image_folder_stream_records_each_file_once(spark):
    folder, work = tempfile.mkdtemp(prefix="photos-"), tempfile.mkdtemp(prefix="work-")
    os.makedirs(os.path.join(folder, "intake-000"))
    img = write_png([[[10, 20, 30]] * 4] * 3, 2)
    with open(os.path.join(folder, "intake-000", "1_left.png"), "wb") as fh:
        fh.write(img)
    with open(os.path.join(folder, "intake-000", "2_left.png"), "wb") as fh:
        fh.write(b"not an image")
    run = lambda: IS.run_image_features(IS.image_file_stream(spark, folder), f"{work}/t", f"{work}/cp").awaitTermination()
    run()
    with open(os.path.join(folder, "intake-000", "3_right.png"), "wb") as fh:
        fh.write(img)
    run()
    rows = {os.path.basename(r["path"]): r for r in spark.read.parquet(f"{work}/t").collect()}
    assert sorted(rows) == ["1_left.png", "2_left.png", "3_right.png"]
    assert rows["2_left.png"]["error"] and rows["2_left.png"]["color_hist"] is None
    assert rows["1_left.png"]["color_hist"][0] == 1.0 and rows["1_left.png"]["height"] == 3


def test_jvm_decoded_image_stream_restart(spark):
    folder, work = tempfile.mkdtemp(prefix="photos-"), tempfile.mkdtemp(prefix="work-")
    img = write_png([[[10, 20, 30]] * 4] * 3, 2)
    with open(os.path.join(folder, "1_left.png"), "wb") as fh:
        fh.write(img)
    with open(os.path.join(folder, "2_left.png"), "wb") as fh:
        fh.write(b"not an image")
    run = lambda: IS.run_decoded_image_features(IS.decoded_image_stream(spark, folder), f"{work}/t",
                                                f"{work}/cp").awaitTermination()
    run()
    with open(os.path.join(folder, "3_right.png"), "wb") as fh:
        fh.write(img)
    run()
    rows = {os.path.basename(r["path"]): r for r in spark.read.parquet(f"{work}/t").collect()}
    assert sorted(rows) == ["1_left.png", "2_left.png", "3_right.png"]
    assert rows["2_left.png"]["error"] and rows["2_left.png"]["color_hist"] is None
    assert rows["1_left.png"]["color_hist"][0] == 1.0 and rows["1_left.png"]["height"] == 3
