"""Property tests: random inputs, each example checked in one Spark job."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import exam, exam_frame
from vitreo.functions.cohort import int_from_text
from vitreo.operators import cohort as C

INT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_cast(v):
    m = re.match(INT, v.strip(" ")) if v is not None else None
    return int(m.group(1)) if m and -2 ** 31 <= int(m.group(1)) < 2 ** 31 else None


numberish = st.one_of(st.none(), st.text(alphabet=" +-.0123456789ab", max_size=8),
                      st.integers(-200, 300).map(str), st.floats(-50, 150, allow_nan=False).map(lambda x: f" {x:.1f} "))


@SETTINGS
@given(st.lists(numberish, min_size=1, max_size=40))
def test_cast_matches_python_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(int_from_text("v")).collect()] == [python_cast(v) for v in values]


flag = st.sampled_from(["0", "1", " 1", "1.0", None, "x"])
exam_row = st.tuples(st.sampled_from(["1", "2", "3", "17", None]), numberish,
                     st.sampled_from(["Male", "Female", "male", None]), st.lists(flag, min_size=8, max_size=8),
                     st.integers(0, 50), st.sampled_from(["left", "right"]))


@SETTINGS
@given(st.lists(exam_row, min_size=1, max_size=30), st.integers(1, 7))
def test_reports_partition_rows_and_ignore_partitioning(spark, rows, parts):
    built = [exam(i, a, s, dict(zip("ndgcahmo", f)), eye=e, loaded=t) for i, a, s, f, t, e in rows]
    typed = C.typed_exams(exam_frame(spark, built))
    by_band = {r["age_group"]: r["count"] for r in C.count_by(typed, "age_group").collect()}
    assert sum(by_band.values()) == len(rows)
    patients = C.patients(typed, ["age_group"]).count()
    assert patients <= len(rows) and patients == len({r[0] for r in rows})
    once = sorted(map(tuple, C.flag_totals(typed, "age_group").collect()), key=str)
    spread = C.typed_exams(exam_frame(spark, built).repartition(parts))
    assert sorted(map(tuple, C.flag_totals(spread, "age_group").collect()), key=str) == once
