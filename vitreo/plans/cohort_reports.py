"""Cohort reports over the raw exam table: each is a job of ``(spark, data_dir)``.

Row-grain reports count every exam row (one per eye, repeats included). Patient-grain
reports first keep one row per id: the latest-loaded one, all NULL ids being one patient.
Each report's reference SQL (DuckDB dialect, over a view per table) sits beside it and
states the same result in plain SQL; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.cohort import eye_side
from vitreo.operators import cohort as C
from vitreo.operators.analysis import variance_analysis
from vitreo.operators.label_list import parse_label_list as _parse_label_list
from vitreo.operators.profile import profile_columns
from vitreo.session import run_dir
from vitreo.sources.tables import read_table


def raw_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_records")


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.typed_exams(raw_exams(spark, data_dir))


def patient_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return C.patients(typed(spark, data_dir), columns)


# Reference SQL building blocks: the text cast, the age bands, typed rows and patient rows.
_INT_SQL = "TRY_CAST(NULLIF(regexp_extract(trim({c}), '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER)"
_FLAG_SQL = ", ".join(f"{_INT_SQL.format(c=f)} AS dx_{f}" for f in "ndgcahmo")
_BAND_SQL = ("CASE WHEN age BETWEEN 0 AND 20 THEN '0-20' WHEN age BETWEEN 21 AND 30 THEN '21-30' "
             "WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50' "
             "WHEN age BETWEEN 51 AND 60 THEN '51-60' WHEN age BETWEEN 61 AND 70 THEN '61-70' "
             "WHEN age BETWEEN 71 AND 80 THEN '71-80' ELSE '81+' END")


def typed_exams_sql(source: str) -> str:
    """CTEs ``typed`` (cast rows) and ``patients`` (latest row per id) over a relation of raw exam rows."""
    return TYPED_EXAMS_SQL.replace("FROM exam_records", f"FROM {source}")


TYPED_EXAMS_SQL = f"""typed0 AS (
  SELECT *, {_INT_SQL.format(c='patient_age')} AS age, {_FLAG_SQL} FROM exam_records
), typed AS (
  SELECT *, {_BAND_SQL} AS age_group, patient_sex AS sex,
         dx_n + dx_d + dx_g + dx_c + dx_a + dx_h + dx_m + dx_o AS label_count
  FROM typed0
), patients AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)"""
_TOTALS_SQL = ", ".join(f"CAST(SUM(dx_{f}) AS BIGINT) AS total_{f}" for f in "ndgcahmo")


def exam_scan_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed exam table: ages, flags and label counts cast from text, with age band and eye side.

    The table is written as Parquet (for the downstream jobs) and returned as read back.
    """
    out = out_dir or run_dir(spark, "typed_exams")
    C.scan_typed(raw_exams(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct patient ids (NULL counting once) and rows without an id."""
    return C.cohort_size(raw_exams(spark, data_dir))


COHORT_SIZE_SQL = """SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(DISTINCT id) + MAX(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS patient_count,
  CAST(SUM(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_id_rows FROM exam_records"""


def patient_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per patient id: its most recently loaded exam row."""
    cols = ["filename", "age", "age_group", "sex", *C.DX]
    return patient_rows(spark, data_dir, cols).select("id", *cols, "loaded_at")


def rows_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows per age band."""
    return C.sort_report(C.count_by(typed(spark, data_dir), "age_group"), ["age_group"])


ROWS_BY_AGE_BAND_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT age_group, CAST(COUNT(*) AS BIGINT) AS count FROM typed GROUP BY age_group"""


def patients_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per age band, by each patient's latest row."""
    return C.sort_report(C.count_by(patient_rows(spark, data_dir, ["age_group"]), "age_group"), ["age_group"])


PATIENTS_BY_AGE_BAND_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT age_group, CAST(COUNT(*) AS BIGINT) AS count FROM patients GROUP BY age_group"""


def rows_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows per recorded sex value, exactly as typed."""
    return C.sort_report(C.count_by(typed(spark, data_dir), "sex"), ["sex"])


ROWS_BY_SEX_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT sex, CAST(COUNT(*) AS BIGINT) AS count FROM typed GROUP BY sex"""


def patients_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per recorded sex value, by each patient's latest row."""
    return C.count_by(patient_rows(spark, data_dir, ["sex"]), "sex")


PATIENTS_BY_SEX_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT sex, CAST(COUNT(*) AS BIGINT) AS count FROM patients GROUP BY sex"""


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every diagnosis flag over all exam rows."""
    return C.flag_totals(typed(spark, data_dir))


LABEL_TOTALS_SQL = f"""WITH {TYPED_EXAMS_SQL} SELECT {_TOTALS_SQL} FROM typed"""


def patient_labels_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every diagnosis flag per recorded sex at patient grain."""
    return C.flag_totals(patient_rows(spark, data_dir, ["sex", *C.DX]), "sex")


PATIENT_LABELS_BY_SEX_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT sex, {_TOTALS_SQL} FROM patients GROUP BY sex"""


def labels_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every diagnosis flag per age band over all exam rows."""
    return C.flag_totals(typed(spark, data_dir), "age_group")


LABELS_BY_AGE_BAND_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT age_group, {_TOTALS_SQL} FROM typed GROUP BY age_group"""


def patient_labels_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every diagnosis flag per age band at patient grain."""
    return C.flag_totals(patient_rows(spark, data_dir, ["age_group", *C.DX]), "age_group")


PATIENT_LABELS_BY_AGE_BAND_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT age_group, {_TOTALS_SQL} FROM patients GROUP BY age_group"""


def mean_age_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of each diagnosis's positive rows, rounded half up to whole years."""
    return C.mean_age_by_label(typed(spark, data_dir))


MEAN_AGE_BY_LABEL_SQL = f"""WITH {TYPED_EXAMS_SQL}, labels(label, pos) AS (
  VALUES ('N', 0), ('D', 1), ('G', 2), ('C', 3), ('A', 4), ('H', 5), ('M', 6), ('O', 7))
SELECT label, CAST(ROUND(AVG(CASE WHEN [dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o][pos + 1] = 1
                                   THEN age END), 0) AS DOUBLE) AS avg_age
FROM labels CROSS JOIN typed GROUP BY label"""


def multi_label_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows with more than one diagnosis flag."""
    return C.multi_label_count(typed(spark, data_dir))


MULTI_LABEL_COUNT_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT CAST(COUNT(*) FILTER (WHERE label_count > 1) AS BIGINT) AS multi_label_rows FROM typed"""


def multi_label_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-diagnosis exam rows per recorded sex and age band."""
    counts = C.count_by(C.multi_label_rows(typed(spark, data_dir)), ["sex", "age_group"])
    return C.sort_report(counts, ["age_group", "sex"])


MULTI_LABEL_DEMOGRAPHICS_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT sex, age_group, CAST(COUNT(*) AS BIGINT) AS count FROM typed WHERE label_count > 1 GROUP BY sex, age_group"""


def mean_labels_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean diagnosis count per row in each age band, and the band's rows that have an id."""
    return C.sort_report(C.mean_labels_by_age_band(typed(spark, data_dir)), ["age_group"])


MEAN_LABELS_BY_AGE_BAND_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT age_group, ROUND(AVG(label_count), 2) AS avg_label_count, CAST(COUNT(id) AS BIGINT) AS total_patients
FROM typed GROUP BY age_group"""


def limited_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an id per age band among the first 1,000 / 10,000 / 50,000 / 100,000 loaded rows."""
    return C.limited_band_counts(typed(spark, data_dir))


def label_positive_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each diagnosis, the exam rows positive for it."""
    return C.label_positive_rows(typed(spark, data_dir)).select("label", "id", "filename", "age", "patient_sex")


LABEL_POSITIVE_EXAMS_SQL = f"""WITH {TYPED_EXAMS_SQL}, labels(label, pos) AS (
  VALUES ('N', 0), ('D', 1), ('G', 2), ('C', 3), ('A', 4), ('H', 5), ('M', 6), ('O', 7))
SELECT label, id, filename, age, patient_sex FROM labels CROSS JOIN typed
WHERE [dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o][pos + 1] = 1"""


def multi_label_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows with more than one diagnosis flag, with their label count."""
    return C.multi_label_rows(typed(spark, data_dir)).select(
        "id", "filename", "age", "age_group", "patient_sex", "label_count")


MULTI_LABEL_EXAMS_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT id, filename, age, age_group, patient_sex, label_count FROM typed WHERE label_count > 1"""


def sex_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric index of each recorded sex value as the risk models use it."""
    return C.sex_index(typed(spark, data_dir))


SEX_INDEX_SQL = """WITH c AS (SELECT patient_sex AS sex, COUNT(*) AS rows FROM exam_records GROUP BY patient_sex)
SELECT sex, CAST(rows AS BIGINT) AS rows,
  CAST(CASE WHEN sex IS NULL THEN (SELECT COUNT(*) FROM c WHERE sex IS NOT NULL)
       ELSE row_number() OVER (ORDER BY sex IS NULL, rows DESC, sex) - 1 END AS INTEGER) AS sex_index
FROM c"""


def exam_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw exam table: rows, NULLs, blanks, distinct values, minimum and maximum."""
    return profile_columns(raw_exams(spark, data_dir))


def encode_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured fields encoded for learning: 20-year age band, sex as 0/1, flags as integers."""
    return C.encode_structured(typed(spark, data_dir))


ENCODE_STRUCTURED_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT id, filename, age,
  CASE WHEN age BETWEEN 0 AND 20 THEN '0-20' WHEN age BETWEEN 21 AND 40 THEN '21-40'
       WHEN age BETWEEN 41 AND 60 THEN '41-60' WHEN age BETWEEN 61 AND 80 THEN '61-80'
       WHEN age > 80 THEN '81+' END AS age_band20,
  CAST(CASE WHEN patient_sex = 'Male' THEN 0 WHEN patient_sex = 'Female' THEN 1 END AS INTEGER) AS sex_code,
  dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o FROM typed"""


def parse_label_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-list text parsed into eight flags, and whether it agrees with the flag columns."""
    out = _parse_label_list(typed(spark, data_dir))
    return out.select("id", "filename", "labels", "labels_valid", *[f"l_{f}" for f in "ndgcahmo"], "agrees")


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of age and of male sex with each diagnosis flag."""
    return C.label_correlations(typed(spark, data_dir))


def label_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of each diagnosis per recorded sex and age band at patient grain."""
    rows = patient_rows(spark, data_dir, ["sex", "age_group", *C.DX])
    return C.label_rates_by_group(rows).select("label", "sex", "age_group", "patients", "positives", "rate")


LABEL_RATES_BY_GROUP_SQL = f"""WITH {TYPED_EXAMS_SQL}, labels(label, pos) AS (
  VALUES ('N', 0), ('D', 1), ('G', 2), ('C', 3), ('A', 4), ('H', 5), ('M', 6), ('O', 7)),
v AS (SELECT label, sex, age_group, [dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o][pos + 1] AS flag
      FROM labels CROSS JOIN patients)
SELECT label, sex, age_group, CAST(COUNT(flag) AS BIGINT) AS patients,
  CAST(COUNT(*) FILTER (WHERE flag = 1) AS BIGINT) AS positives,
  CASE WHEN COUNT(flag) > 0 THEN (COUNT(*) FILTER (WHERE flag = 1)) / COUNT(flag) END AS rate
FROM v GROUP BY label, sex, age_group"""


def highest_risk_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each diagnosis, the sex and age band with the highest patient rate."""
    return C.highest_risk_group(label_rates_by_group(spark, data_dir))


HIGHEST_RISK_GROUP_SQL = f"""WITH r AS ({LABEL_RATES_BY_GROUP_SQL})
SELECT label, sex, age_group, patients, positives, rate FROM r WHERE rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label ORDER BY rate DESC, positives DESC, sex ASC NULLS FIRST,
                           age_group ASC) = 1"""


def cohort_search(spark: SparkSession, data_dir: str, sex: str = "female", min_age: int = 50,
                  flag: str = "c") -> DataFrame:
    """Eyes matching a cohort predicate; by default women aged 50 or more with cataract."""
    rows = C.cohort_search(typed(spark, data_dir), C.sex_age_flag_predicate(sex, min_age, flag))
    return rows.select("id", "filename", "age", "patient_sex", eye_side().alias("eye"))


COHORT_SEARCH_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT id, filename, age, patient_sex,
  CASE WHEN filename = left_fundus THEN 'left' WHEN filename = right_fundus THEN 'right' END AS eye
FROM typed WHERE lower(trim(patient_sex)) = 'female' AND age >= 50 AND dx_c = 1"""


def approx_distinct_patients_by_band(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patient ids per age band (HyperLogLog++, about 1% standard error)."""
    return typed(spark, data_dir).groupBy("age_group").agg(
        F.approx_count_distinct("id", rsd).alias("approx_patients"))


def age_quantiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles of each diagnosis's positive rows."""
    return C.age_quantiles_by_label(typed(spark, data_dir))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients carrying each pair of diagnoses together."""
    return C.label_cooccurrence(patient_rows(spark, data_dir, C.DX))


LABEL_COOCCURRENCE_SQL = f"""WITH {TYPED_EXAMS_SQL}, labels(label, pos) AS (
  VALUES ('N', 0), ('D', 1), ('G', 2), ('C', 3), ('A', 4), ('H', 5), ('M', 6), ('O', 7)),
p AS (SELECT [dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o] AS f FROM patients)
SELECT a.label AS label_a, b.label AS label_b,
  CAST((SELECT COUNT(*) FROM p WHERE f[a.pos + 1] = 1 AND f[b.pos + 1] = 1) AS BIGINT) AS patients
FROM labels a JOIN labels b ON a.pos < b.pos"""


def patient_eye_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's left and right eye findings side by side."""
    return C.patient_eye_pairs(typed(spark, data_dir))


PATIENT_EYE_PAIRS_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT id, max(struct_pack(t := loaded_at, a := age)).a AS age,
  CAST(COUNT(*) FILTER (WHERE filename = left_fundus) AS BIGINT) AS left_rows,
  CAST(COUNT(*) FILTER (WHERE filename = right_fundus) AS BIGINT) AS right_rows,
  max(CASE WHEN filename = left_fundus THEN struct_pack(t := loaded_at, k := left_keywords) END).k AS left_keywords,
  max(CASE WHEN filename = right_fundus THEN struct_pack(t := loaded_at, k := right_keywords) END).k AS right_keywords
FROM typed WHERE id IS NOT NULL GROUP BY id"""


LIMITED_BAND_COUNTS_SQL = f"""WITH {TYPED_EXAMS_SQL},
r AS (SELECT age_group, id, row_number() OVER (ORDER BY loaded_at, filename, id NULLS FIRST) AS rn FROM typed),
lim(row_limit) AS (VALUES (1000), (10000), (50000), (100000))
SELECT CAST(row_limit AS INTEGER) AS row_limit, age_group, CAST(COUNT(id) AS BIGINT) AS patient_count
FROM lim JOIN r ON r.rn <= lim.row_limit GROUP BY row_limit, age_group"""

EXAM_SCAN_TYPED_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT id, filename,
  CASE WHEN filename = left_fundus THEN 'left' WHEN filename = right_fundus THEN 'right' END AS eye,
  age, age_group, sex, dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o, label_count, exam_time, loaded_at
FROM typed"""

PATIENT_DEDUPE_SQL = f"""WITH {TYPED_EXAMS_SQL}
SELECT id, filename, age, age_group, sex, dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o, loaded_at FROM patients"""

_LIST_RE = "^\\[" + ",".join([" *([0-9]+) *"] * 8) + "\\]$"
PARSE_LABEL_LIST_SQL = f"""WITH {TYPED_EXAMS_SQL}, p AS (
  SELECT *, COALESCE(regexp_matches(trim(labels), '{_LIST_RE}'), false) AS labels_valid FROM typed
), q AS (
  SELECT *, {", ".join(f"CASE WHEN labels_valid THEN TRY_CAST(regexp_extract(trim(labels), '{_LIST_RE}', {i + 1}) AS INTEGER) END AS l_{f}" for i, f in enumerate("ndgcahmo"))}
  FROM p
)
SELECT id, filename, labels, labels_valid, l_n, l_d, l_g, l_c, l_a, l_h, l_m, l_o,
  labels_valid AND {" AND ".join(f"COALESCE(l_{f} = dx_{f}, false)" for f in "ndgcahmo")} AS agrees
FROM q"""

LABEL_CORRELATIONS_SQL = f"""WITH {TYPED_EXAMS_SQL}, labels(label, pos) AS (
  VALUES ('N', 0), ('D', 1), ('G', 2), ('C', 3), ('A', 4), ('H', 5), ('M', 6), ('O', 7)),
v AS (
  SELECT label, CAST([dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o][pos + 1] AS DOUBLE) AS flag,
    CASE WHEN age BETWEEN 0 AND 120 THEN CAST(age AS DOUBLE) END AS a,
    CASE WHEN patient_sex = 'Male' THEN 1.0 WHEN patient_sex = 'Female' THEN 0.0 END AS m
  FROM labels CROSS JOIN typed
), w AS (
  SELECT label, CASE WHEN a IS NOT NULL AND flag IS NOT NULL THEN a END AS a1,
    CASE WHEN a IS NOT NULL AND flag IS NOT NULL THEN flag END AS f1,
    CASE WHEN m IS NOT NULL AND flag IS NOT NULL THEN m END AS m2,
    CASE WHEN m IS NOT NULL AND flag IS NOT NULL THEN flag END AS f2
  FROM v
)
SELECT label,
  CASE WHEN COUNT(a1) >= 2 AND var_pop(a1) > 0 AND var_pop(f1) > 0 THEN corr(a1, f1) END AS corr_age,
  CAST(COUNT(a1) AS BIGINT) AS age_rows,
  CASE WHEN COUNT(m2) >= 2 AND var_pop(m2) > 0 AND var_pop(f2) > 0 THEN corr(m2, f2) END AS corr_male,
  CAST(COUNT(m2) AS BIGINT) AS sex_rows
FROM w GROUP BY label"""

_TS_COLUMNS = ("exam_time", "loaded_at")
_ALL_COLUMNS = ("id", "patient_age", "patient_sex", "left_fundus", "right_fundus", "left_keywords",
                "right_keywords", "n", "d", "g", "c", "a", "h", "m", "o", "labels", "filename",
                "exam_time", "loaded_at")
EXAM_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count,
  CAST({"0" if c in _TS_COLUMNS else f"COUNT(*) FILTER (WHERE trim({c}) = '')"} AS BIGINT) AS blank_count,
  CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count,
  {f"strftime(MIN({c}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')" if c in _TS_COLUMNS else f"MIN({c})"} AS min_value,
  {f"strftime(MAX({c}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')" if c in _TS_COLUMNS else f"MAX({c})"} AS max_value
FROM exam_records""" for c in _ALL_COLUMNS)


def patient_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose current eye rows disagree on a diagnosis flag.

    Flags belong to the patient, so both eyes' rows should carry the same values; after a
    correction reaches only one row they differ. Current rows are the latest load per
    (id, image file); NULL flags are ignored. One row per patient id with a conflict: rows
    (current rows of the patient) and conflicting_flags (upper-case codes, in flag order).
    """
    from vitreo.operators.upsert import latest_exam_rows

    current = C.typed_exams(latest_exam_rows(raw_exams(spark, data_dir)))
    per_id = current.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                       *[(F.min(dx) != F.max(dx)).alias(f"x_{dx}") for dx in C.DX])
    codes = F.array(*[F.when(F.col(f"x_{dx}"), F.lit(code)) for dx, code in zip(C.DX, C.CODES)])
    out = per_id.select("id", "rows", F.array_compact(codes).alias("conflicting_flags"))
    return out.filter(F.size("conflicting_flags") > 0)


PATIENT_FLAG_CONFLICTS_SQL = f"""WITH {typed_exams_sql('''(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, filename ORDER BY loaded_at DESC) AS rn
  FROM exam_records WHERE id IS NOT NULL) WHERE rn = 1)''')}, g AS (
  SELECT id, COUNT(*) AS rows,
    {", ".join(f"min(dx_{f}) <> max(dx_{f}) AS x_{f}" for f in "ndgcahmo")}
  FROM typed GROUP BY id
), c AS (
  SELECT id, rows, list_filter([{", ".join(f"CASE WHEN x_{f} THEN '{f.upper()}' END" for f in "ndgcahmo")}],
                               lambda v: v IS NOT NULL) AS conflicting_flags FROM g
)
SELECT id, CAST(rows AS BIGINT) AS rows, conflicting_flags FROM c WHERE len(conflicting_flags) > 0"""


def late_arrivals_by_month(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per UTC calendar month of loading: exam rows, rows loaded over ``late_days`` days after the
    exam, and their share, to watch how promptly clinics send their exports."""
    from vitreo.functions.timefmt import utc_wall_clock

    late = (F.unix_micros("loaded_at") - F.unix_micros("exam_time")) > F.lit(late_days * 86400 * 1_000_000)
    month = F.date_format(utc_wall_clock("loaded_at"), "yyyy-MM").alias("load_month")
    out = raw_exams(spark, data_dir).groupBy(month).agg(F.count(F.lit(1)).alias("rows"),
                                                        F.count_if(late).alias("late_rows"))
    return C.sort_report(out.withColumn("late_share", F.col("late_rows") / F.col("rows")), ["load_month"])


LATE_ARRIVALS_BY_MONTH_SQL = """SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month,
  CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(exam_time) > 604800000000) AS BIGINT) AS late_rows,
  COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(exam_time) > 604800000000) / COUNT(*) AS late_share
FROM exam_records GROUP BY 1"""


def diagnosis_count_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis of variance: does the average number of diagnoses differ between the age bands?"""
    return variance_analysis(typed(spark, data_dir), "label_count", "age_group")
