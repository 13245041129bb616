"""Cohort statistics on hand-built rows: casts, bands, grains, NULLs and ties."""

from pyspark.sql import functions as F

from rows import exam, exam_frame
from vitreo.functions.cohort import age_group, int_from_text
from vitreo.operators import cohort as C
from vitreo.plans.statistics_job import cohort_summaries


def test_int_from_text(spark):
    values = [" 45 ", "69.7", "1.0", " 1", "abc", "", "N/A", "-1", "130", None, "+5", "99999999999", "1.", "sixty"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(int_from_text("v")).collect()]
    assert got == [45, 69, 1, 1, None, None, None, -1, 130, None, 5, None, None, None]


def test_age_bands(spark):
    ages = [0, 20, 21, 30, 31, 70, 71, 80, 81, 130, -1, None]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    got = [r[0] for r in df.select(age_group("a")).collect()]
    assert got == ["0-20", "0-20", "21-30", "21-30", "31-40", "61-70", "71-80", "71-80", "81+", "81+", "81+", "81+"]


def nine_rows(spark):
    rows = [
        exam("1", "20", "Male", {"n": "1"}),
        exam("2", "21", "Female", {"d": "1", "c": "1"}, eye="left"),
        exam("2", "21", "Female", {"d": "1", "c": "1"}, eye="right", loaded=5),
        exam("3", "80", "Male", {"g": "1"}),
        exam("4", "81", "male", {"n": "1", "o": "1"}),
        exam("5", "69.7", "Female", {"c": "1"}),
        exam("6", "abc", None, {"d": "1"}),
        exam("7", "-1", "Male", {"h": None}),
        exam(None, "40", "Female", {"m": "1"}),
    ]
    return C.typed_exams(exam_frame(spark, rows))


def test_nine_row_cases(spark):
    typed = nine_rows(spark)
    by_id = {r["id"]: r for r in typed.collect()}
    assert by_id["1"]["age_group"] == "0-20"
    assert by_id["3"]["age_group"] == "71-80"
    assert by_id["4"]["age_group"] == "81+" and by_id["4"]["label_count"] == 2
    assert by_id["5"]["age"] == 69 and by_id["5"]["age_group"] == "61-70"
    assert by_id["6"]["age"] is None and by_id["6"]["age_group"] == "81+"
    assert by_id["7"]["age_group"] == "81+" and by_id["7"]["label_count"] is None
    assert by_id[None]["age_group"] == "31-40"
    size = C.cohort_size(typed).first()
    assert (size["row_count"], size["patient_count"], size["null_id_rows"]) == (9, 8, 1)
    assert C.multi_label_count(typed).first()[0] == 3
    means = {r["label"]: r["avg_age"] for r in C.mean_age_by_label(typed).collect()}
    assert means["A"] is None and len(means) == 8
    sexes = {r["sex"]: r["count"] for r in C.count_by(typed, "sex").collect()}
    assert sexes["male"] == 1 and sexes["Male"] == 3 and sexes[None] == 1


def test_patient_grain_keeps_latest_row_and_null_id_patient(spark):
    rows = [exam("9", "30", "Female", {"c": "0"}, loaded=1), exam("9", "75", "Female", {"c": "1"}, loaded=9),
            exam(None, "40", "Male", loaded=3), exam(None, "50", "Male", loaded=4)]
    typed = C.typed_exams(exam_frame(spark, rows))
    pats = {r["id"]: r for r in C.patients(typed, ["age", "dx_c"]).collect()}
    assert pats["9"]["age"] == 75 and pats["9"]["dx_c"] == 1
    assert pats[None]["age"] == 50 and len(pats) == 2


def test_hot_id_is_reduced_before_the_shuffle(spark):
    # A device-default id holding most rows: partial aggregation must appear before the exchange.
    rows = [exam("17", str(20 + i % 60), "M", loaded=i) for i in range(300)] + [exam("1", "33")]
    typed = C.typed_exams(exam_frame(spark, rows))
    pats = C.patients(typed, ["age"])
    plan = pats._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    got = {r["id"]: r["age"] for r in pats.collect()}
    assert got == {"17": 20 + 299 % 60, "1": 33}


def test_summaries_keep_null_sex_and_bands_apart(spark):
    typed = nine_rows(spark)
    out = cohort_summaries(typed)
    by_sex = {r["patient_sex"]: r["count"] for r in out["distinct_patients_by_sex"].collect()}
    assert by_sex[None] == 1 and sum(by_sex.values()) == 8
    bands = {r["age_group"] for r in out["distinct_diagnosis_by_age_group"].collect()}
    assert None not in bands and "81+" in bands


def test_label_positive_rows_one_per_flag(spark):
    typed = nine_rows(spark)
    got = C.label_positive_rows(typed).filter(F.col("id") == "4").select("label").collect()
    assert sorted(r[0] for r in got) == ["N", "O"]


def test_first_rows_candidates_hold_the_first_rows(spark):
    from datetime import datetime, timedelta, timezone

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(t0 + timedelta(seconds=(i * 7919) % 5000), f"f{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "loaded_at timestamp, filename string")
    cand = C.first_rows_candidates(df, 100)
    n = cand.count()
    assert 100 <= n < 5000
    first = {r["filename"] for r in df.orderBy("loaded_at", "filename").limit(100).collect()}
    assert first <= {r["filename"] for r in cand.collect()}


def test_limited_counts_of_one_load_time(spark):
    rows = spark.range(200_000).selectExpr("TIMESTAMP '2024-01-01' AS loaded_at", "lpad(id, 6, '0') AS filename",
                                           "CAST(id AS STRING) AS id", "IF(id < 700, 'a', 'b') AS age_group")
    repeats = rows.filter("filename = '000000'").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(499)))).drop("n")
    got = {(r["row_limit"], r["age_group"]): r["patient_count"] for r in C.limited_band_counts(rows.union(repeats)).collect()}
    assert got == {(1000, "a"): 1000, (10000, "a"): 1199, (10000, "b"): 8801, (50000, "a"): 1199, (50000, "b"): 48801,
                   (100000, "a"): 1199, (100000, "b"): 98801}
