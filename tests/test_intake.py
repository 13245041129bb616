"""Intake: verification gate, form checks, safe keys and the submission log round trip."""

import re
import tempfile
import unicodedata
from datetime import datetime, timezone

from pyspark.sql import functions as F

from rows import submission, submission_frame
from vitreo.functions.keys import safe_name
from vitreo.operators import intake as I
from vitreo.sources.submission_log import SubmissionSink


def python_safe(name: str) -> str:
    name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii").replace("/", " ")
    name = re.sub(r"[^A-Za-z0-9_.-]", "", "_".join(name.split()))
    return name.strip("._")


def test_safe_name_matches_python_definition(spark):
    # Made-up upload names covering paths, accents, ligatures, full-width and control whitespace.
    names = ["my eye (1).jpg", "../../etc/passwd", "é.png", "ﬁle.png", "  spaced  name .png", "", "___.png__",
             "naïve café.PNG", "日本.png", "a/b\\c.png", "tab\tname.png", "Ｆｕｌｌ.png", "x\x1fy.png", "..."]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(safe_name("n")).collect()]
    assert got == [python_safe(n) for n in names]


def test_upload_key_is_utc_whatever_the_session_zone(spark):
    ts = datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    df = submission_frame(spark, [submission("r1", left=("my eye (1).jpg", b"x"), received=ts)])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        keys = {r["side"]: r["key"] for r in I.upload_keys(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert keys["left"] == "left_20240102030405_my_eye_1.jpg"


def test_gate_is_exact(spark):
    df = submission_frame(spark, [submission("a", "7340"), submission("b", " 7340"), submission("c", None),
                                  submission("d", "")])
    got = {r["request_id"]: r["accepted"] for r in I.gate_submissions(df, "7340").collect()}
    assert got == {"a": True, "b": False, "c": False, "d": False}


def test_form_checks(spark):
    df = submission_frame(spark, [submission("ok"), submission("noleft", left=("", b"x")),
                                  submission("emptyfile", right=("r.png", b"")), submission("noage", age=""),
                                  submission("blankage", age="  "), submission("nulls", age=None, left=(None, None))])
    got = {r["request_id"]: r["errors"] for r in I.submission_errors(df).collect()}
    assert got["ok"] == [] and got["blankage"] == []
    assert got["noleft"] == ["left_image_missing"]
    assert got["emptyfile"] == ["right_image_missing"]
    assert got["noage"] == ["age_missing"]
    assert got["nulls"] == ["left_image_missing", "age_missing"]


def test_submission_log_round_trip(spark):
    # Notes with quotes, newlines, outer spaces, empty text and NULL (all made up).
    rows = [submission("q1", notes='said "hi"\nthen left'), submission("q2", notes="  padded  "),
            submission("q3", notes=""), submission("q4", notes=None), submission("q5", code="bad")]
    df = submission_frame(spark, rows)
    sink = SubmissionSink(spark, tempfile.mkdtemp(prefix="log-"), "7340")
    sink.write(df, 0)
    sink.write(df, 0)
    back = sorted(tuple(r) for r in sink.read_log().collect())
    direct = sorted(tuple(r) for r in I.submission_log_rows(df, "7340").collect())
    assert back == direct and len(back) == 4
    import glob

    for path in glob.glob(f"{sink.log_path}/batch=0/*.csv"):
        lines = open(path, encoding="utf-8").read().splitlines()
        assert lines[0].startswith("request_id,timestamp,") and sum(x.startswith("request_id,") for x in lines) == 1
    images = sink.read_images().groupBy("request_id", "side").count().collect()
    assert all(r["count"] == 1 for r in images) and len(images) == 8


def test_prediction_triage(spark):
    df = spark.createDataFrame(
        [("a", datetime(2024, 1, 1, tzinfo=timezone.utc), "scan 1.png", b"x", None, "left"),
         ("b", datetime(2024, 1, 1, tzinfo=timezone.utc), "", None, "cataract", None),
         ("c", datetime(2024, 1, 1, tzinfo=timezone.utc), "x.png", b"x", "  ", ""),
         ("d", datetime(2024, 1, 1, tzinfo=timezone.utc), "___", b"x", "", "LEFT")],
        "request_id string, requested_at timestamp, upload_name string, image binary, diagnostic string, eye string")
    got = {r["request_id"]: r for r in I.prediction_triage(df).collect()}
    assert got["a"]["key"] == "scan_1.png" and got["a"]["needs_model"] and got["a"]["errors"] == []
    assert got["b"]["errors"] == ["image_missing", "eye_missing"] and got["b"]["key"] is None
    assert not got["c"]["needs_model"] and got["c"]["errors"] == []
    assert got["d"]["key"] is None and got["d"]["needs_model"]


def test_retry_dedupe_counts_posts(spark):
    df = submission_frame(spark, [submission("a"), submission("a"), submission("b")])
    got = {r["request_id"]: r["posts"] for r in I.retry_dedupe(df).collect()}
    assert got == {"a": 2, "b": 1}
    assert sum(got.values()) == df.count()
    assert df.select(F.col("request_id")).distinct().count() == 2


def test_intake_reason_counts_agree_with_row_checks(spark, sf0001):
    from vitreo.plans import intake_jobs

    counts = {r["reason"]: r["rows"] for r in intake_jobs.intake_reason_counts(spark, sf0001).collect()}
    checked = intake_jobs.exam_intake_validation(spark, sf0001, tempfile.mkdtemp()).collect()
    assert counts.get("valid", 0) == sum(1 for r in checked if r["valid"])
    for reason in ("age_invalid", "sex_invalid", "flag_invalid"):
        assert counts.get(reason, 0) == sum(1 for r in checked if reason in r["reasons"])
