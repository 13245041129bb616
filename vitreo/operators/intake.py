"""Intake of the two web forms (data submission, prediction upload) and of raw exam rows.

Every check is a column expression, so the checks of a batch run in one pass and the
same code serves the batch jobs and the streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitreo.functions.cohort import own_keywords
from vitreo.functions.keys import safe_name
from vitreo.functions.timefmt import utc_format
from vitreo.operators.cohort import DX
from vitreo.operators.label_list import parse_label_list

SIDES = ("left", "right")
LOG_COLUMNS = ["request_id", "timestamp", "patient_age", "left_eye_filename", "right_eye_filename",
               "left_diagnosis", "right_diagnosis", "left_notes", "right_notes", "verification_code"]


def reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the labels whose check is true, in the given order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for cond, label in checks]))


def code_accepted(code: str, column: str = "verification_code") -> Column:
    """True only when the typed code equals ``code`` exactly; NULL and padded codes fail."""
    return F.coalesce(F.col(column) == F.lit(code), F.lit(False))


def gate_submissions(submissions: DataFrame, code: str) -> DataFrame:
    return submissions.withColumn("accepted", code_accepted(code))


def _present(name: str, content: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "") & F.col(content).isNotNull() & (F.length(content) > 0)


def submission_errors(submissions: DataFrame) -> DataFrame:
    """Fields the submission form requires: both eye images and an age (blank text counts)."""
    errs = reasons(
        (~_present("left_eye_name", "left_eye_file"), "left_image_missing"),
        (~_present("right_eye_name", "right_eye_file"), "right_image_missing"),
        (F.col("patient_age").isNull() | (F.col("patient_age") == ""), "age_missing"))
    return submissions.withColumn("errors", errs).withColumn("valid", F.size("errors") == 0)


def upload_key(side: str, ts: str, name: str) -> Column:
    """Safe key ``{side}_{UTC yyyyMMddHHmmss}_{name}`` of an uploaded eye image."""
    return safe_name(F.concat_ws("_", F.lit(side), utc_format(ts, "yyyyMMddHHmmss"), F.col(name)))


def upload_keys(submissions: DataFrame) -> DataFrame:
    """One row per submission and side with a non-empty eye name: (request_id, side, key, content)."""
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_eye_name").alias("name"),
                               F.col(f"{s}_eye_file").alias("content"), upload_key(s, "received_at", f"{s}_eye_name")
                               .alias("key")) for s in SIDES])
    per_side = submissions.select("request_id", "received_at", F.explode(sides).alias("e")).select(
        "request_id", "received_at", "e.*")
    return per_side.filter(F.col("name").isNotNull() & (F.col("name") != ""))


def submission_log_rows(submissions: DataFrame, code: str) -> DataFrame:
    """Log rows of the accepted submissions: ISO UTC time, stored eye file keys, fields as typed."""
    accepted = submissions.filter(code_accepted(code))
    cols = {
        "timestamp": utc_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        **{f"{s}_eye_filename": F.when(F.col(f"{s}_eye_name").isNotNull() & (F.col(f"{s}_eye_name") != "")
                                       & F.col(f"{s}_eye_file").isNotNull(),
                                       upload_key(s, "received_at", f"{s}_eye_name")) for s in SIDES},
    }
    return accepted.withColumns(cols).select(*LOG_COLUMNS)


def accepted_uploads(submissions: DataFrame, code: str) -> DataFrame:
    """Bytes to store for accepted submissions: one entry per request and side that has a file."""
    keys = upload_keys(submissions.filter(code_accepted(code)))
    return keys.filter(F.col("content").isNotNull()).select("request_id", "side", "key", "content")


def retry_dedupe(submissions: DataFrame) -> DataFrame:
    """One row per request id: the earliest post, and how many posts carried the id."""
    return submissions.groupBy("request_id").agg(
        F.min(F.struct("received_at", "verification_code")).alias("k"),
        F.count(F.lit(1)).alias("posts")).select(
        "request_id", "k.received_at", "k.verification_code", "posts")


def prediction_triage(requests: DataFrame) -> DataFrame:
    """Per upload: has_image, safe key, needs_model (no diagnosis text) and errors."""
    name_ok = F.col("upload_name").isNotNull() & (F.col("upload_name") != "")
    has_image = name_ok & F.col("image").isNotNull() & (F.length("image") > 0)
    key = safe_name("upload_name")
    text_given = F.trim(F.col("diagnostic")) != ""
    out = requests.withColumns({
        "has_image": has_image,
        "key": F.when(name_ok & (key != ""), key),
        "needs_model": has_image & (F.col("diagnostic").isNull() | (F.col("diagnostic") == "")),
        "errors": reasons((~has_image, "image_missing"),
                          (text_given & (F.col("eye").isNull() | (F.col("eye") == "")), "eye_missing")),
    })
    return out.select("request_id", "requested_at", "key", "has_image", "needs_model", "errors")


def prediction_uploads(requests: DataFrame) -> DataFrame:
    """The image store of prediction uploads: per safe key, the latest upload's bytes."""
    ok = (F.col("upload_name").isNotNull() & (F.col("upload_name") != "")
          & F.col("image").isNotNull() & (F.length("image") > 0))
    keyed = requests.filter(ok).withColumn("key", safe_name("upload_name")).filter(F.col("key") != "")
    return keyed.groupBy("key").agg(
        F.max_by("image", "requested_at").alias("content"),
        F.count(F.lit(1)).alias("uploads"),
        F.max("requested_at").alias("last_requested_at"))


def exam_intake_checks(typed: DataFrame) -> DataFrame:
    """Validation of raw exam rows: ``reasons`` in a fixed order and ``valid`` when there are none."""
    checked = parse_label_list(typed)
    bad_flag = F.lit(False)
    for dx in DX:
        bad_flag = bad_flag | F.coalesce(~F.col(dx).isin(0, 1), F.lit(True))
    sex = F.lower(F.trim(F.col("patient_sex")))
    errs = reasons(
        (F.col("id").isNull() | (F.trim(F.col("id")) == ""), "id_missing"),
        (F.coalesce(~F.col("age").between(0, 120), F.lit(True)), "age_invalid"),
        (F.coalesce(~sex.isin("male", "female"), F.lit(True)), "sex_invalid"),
        (bad_flag, "flag_invalid"),
        (~F.col("agrees"), "labels_mismatch"),
        (own_keywords().isNull(), "keywords_missing"))
    return checked.withColumn("reasons", errs).withColumn("valid", F.size("reasons") == 0)

