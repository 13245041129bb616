"""Exam versions: batches in any order, reads as of any time, and keys that cross ranges."""

import random

import pytest
from pyspark.sql import functions as F

from rows import exam, exam_frame
from vitreo.operators.history import DETAILS, ExamHistory, as_of, versions
from vitreo.operators.upsert import latest_exam_rows


def same(left, right):
    return sorted(map(repr, left.collect())) == sorted(map(repr, right.collect()))


def made_up_rows(spark):
    draw = random.Random(6)
    rows = [exam(draw.choice(["1", "2", "17", "17", "17", None]), age=draw.choice(["50", " 50", None]),
                 eye=draw.choice(["left", "right"]), loaded=draw.randint(0, 60), keywords=draw.choice(["a", "b", None]))
            for _ in range(300)]
    return exam_frame(spark, rows + rows[:20])


def test_versions_equal_a_plain_loop(spark):
    rows = made_up_rows(spark)
    found = {(r.id, r.filename, r.version): r for r in versions(rows.repartition(5)).collect()}
    kept = {}
    for r in sorted(rows.where("id IS NOT NULL").collect(), key=lambda r: [(r[c] is not None, r[c] or "") for c in DETAILS if c != "exam_time"]):
        kept[r.id, r.filename, r.loaded_at] = r  # of rows loaded at one time, the largest stands
    count = 0
    for key in {k[:2] for k in kept}:
        own = [kept[k] for k in sorted(k for k in kept if k[:2] == key)]
        for number, row in enumerate(own, 1):
            version = found[(*key, number)]
            count += 1
            assert version.valid_from == row.loaded_at
            assert version.valid_to == (own[number].loaded_at if number < len(own) else None)
            assert version.changed == ([c for c in DETAILS if row[c] != own[number - 2][c]] if number > 1 else [])
            assert all(version[c] == row[c] for c in DETAILS)
    assert count == len(found) > 150


def test_history_at_any_time_is_the_current_table_of_that_time(spark, tmp_path):
    rows = made_up_rows(spark)
    history = ExamHistory(spark, str(tmp_path / "versions"), buckets=3)
    for part in (2, 0, 1, 2):  # out of order, and one batch again
        history.merge(rows.where(F.pmod(F.xxhash64("loaded_at", "patient_age"), F.lit(3)) == part))
    assert same(history.read(), versions(rows))
    times = [r[0] for r in rows.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for time in (times[0], times[20], times[-1]):
        assert same(as_of(history.read(), time), latest_exam_rows(rows.where(F.col("loaded_at") <= F.lit(time))))


def test_no_rows(spark, tmp_path):
    history = ExamHistory(spark, str(tmp_path / "versions"))
    history.merge(exam_frame(spark, []))
    assert history.read().count() == 0 and "valid_to" in history.read().columns


@pytest.fixture(autouse=True)
def narrow_ranges(spark):
    """Many small ranges, so that keys cross them."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
