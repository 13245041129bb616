"""Builders of small exam and submission rows for tests (all values made up for the tests)."""

from datetime import datetime, timedelta, timezone

from vitreo.sources.tables import EXAM_RECORD_SCHEMA, SUBMISSION_SCHEMA

T0 = datetime(2024, 3, 1, 12, 0, 0, tzinfo=timezone.utc)


def exam(id, age="50", sex="Female", flags=None, eye="left", loaded=0, keywords="normal fundus", labels=None):
    f = {k: "0" for k in "ndgcahmo"}
    f.update(flags or {})
    left, right = f"{id}_left.png", f"{id}_right.png"
    return (id, age, sex, left, right, keywords, keywords, *[f[k] for k in "ndgcahmo"],
            labels if labels is not None else "[" + ",".join(f[k] or "0" for k in "ndgcahmo") + "]",
            left if eye == "left" else right, T0, T0 + timedelta(seconds=loaded))


def exam_frame(spark, rows):
    return spark.createDataFrame(rows, EXAM_RECORD_SCHEMA)


def submission(request_id, code="7340", age="50", left=("l.png", b"\x89PNG"), right=("r.png", b"\x89PNG"),
               received=T0, notes="note"):
    return (request_id, received, received.isoformat(), age, left[0], left[1], right[0], right[1],
            "cataract", "normal fundus", notes, notes, code)


def submission_frame(spark, rows):
    return spark.createDataFrame(rows, SUBMISSION_SCHEMA)
