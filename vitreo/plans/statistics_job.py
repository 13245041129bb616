"""The statistics job: raw exam rows -> the four published cohort summaries in the summary store.

Published tables (replaced on every run):

- ``distinct_patients_by_sex``         patient grain, ``patient_sex``, ``count``
- ``distinct_diagnosis_by_sex``        patient grain, ``patient_sex``, ``Total_N`` .. ``Total_O``
- ``diagnosis_by_age_group``           row grain, ``age_group``, ``Total_N`` .. ``Total_O``
- ``distinct_diagnosis_by_age_group``  patient grain, ``age_group``, ``Total_N`` .. ``Total_O``

The three patient-grain tables come from one deduplication and one grouping-sets
aggregate, so the exam table is shuffled once for all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.cohort import FLAGS
from vitreo.operators import cohort as C
from vitreo.operators.history import DETAILS, ExamHistory
from vitreo.operators.incremental import apply_batch
from vitreo.operators.upsert import CurrentExamTable
from vitreo.plans.cohort_reports import typed_exams_sql
from vitreo.session import run_dir
from vitreo.sources.store import ParquetStore
from vitreo.sources.tables import read_table

PUBLISHED = ["Total_" + f.upper() for f in FLAGS]
SUMMARY_GROUP = {
    "distinct_patients_by_sex": "patient_sex",
    "distinct_diagnosis_by_sex": "patient_sex",
    "diagnosis_by_age_group": "age_group",
    "distinct_diagnosis_by_age_group": "age_group",
}
PAGE_TABLES = ["distinct_patients_by_sex", "distinct_diagnosis_by_sex", "distinct_diagnosis_by_age_group"]


def _grouped(typed: DataFrame, patient_rows: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Patient-grain counts and totals by sex and by band (one grouping-sets aggregate), and row-grain
    totals by band. Both results are small: one row per group."""
    if patient_rows is None:
        patient_rows = C.patients(typed, ["sex", "age_group", *C.DX])
    totals = [F.sum(dx).alias(name) for dx, name in zip(C.DX, PUBLISHED)]
    by_group = (patient_rows.groupingSets([["sex"], ["age_group"]], "sex", "age_group")
                .agg(F.count(F.lit(1)).alias("count"), *totals, F.grouping("sex").alias("_by_band")))
    return by_group, typed.groupBy("age_group").agg(*totals)


def _tables(by_group: DataFrame, rows_by_band: DataFrame) -> dict[str, DataFrame]:
    by_sex = by_group.filter(F.col("_by_band") == 0).withColumnRenamed("sex", "patient_sex")
    by_band = by_group.filter(F.col("_by_band") == 1)
    return {
        "distinct_patients_by_sex": by_sex.select("patient_sex", "count"),
        "distinct_diagnosis_by_sex": by_sex.select("patient_sex", *PUBLISHED),
        "diagnosis_by_age_group": rows_by_band,
        "distinct_diagnosis_by_age_group": by_band.select("age_group", *PUBLISHED),
    }


def cohort_summaries(typed: DataFrame, patient_rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four summary tables as DataFrames (wide, with published column names)."""
    return _tables(*_grouped(typed, patient_rows))


def publish_summaries(typed: DataFrame, store, patient_rows: DataFrame | None = None) -> None:
    """Replace the four summary tables in ``store`` (a ParquetStore or JdbcStore).

    The grouped results (one row per group) are computed once and cached, then the four
    tables are written concurrently.
    """
    by_group, rows_by_band = (df.cache() for df in _grouped(typed, patient_rows))
    try:
        by_group.count()
        rows_by_band.count()
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(lambda item: store.replace(*item), _tables(by_group, rows_by_band).items()))
    finally:
        by_group.unpersist()
        rows_by_band.unpersist()


def summaries_long(store, tables=tuple(SUMMARY_GROUP), measure_name: str = "measure",
                   strip_prefix: bool = False) -> DataFrame:
    """Published tables read back whole, unpivoted to (summary, group_value, measure, value)."""
    parts = []
    for table in tables:
        df = store.read(table)
        group = SUMMARY_GROUP[table]
        values = [c for c in df.columns if c != group]
        long = df.unpivot([group], values, measure_name, "value")
        measure = F.col(measure_name)
        if strip_prefix:
            measure = F.regexp_replace(measure, "^Total_", "")
        else:
            measure = F.lower(measure)
        parts.append(long.select(F.lit(table).alias("summary"), F.col(group).alias("group_value"),
                                 measure.alias(measure_name), F.col("value").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_summary_publish(spark: SparkSession, data_dir: str, store_root: str | None = None,
                           store=None) -> DataFrame:
    """Run the statistics job and return what the store now holds, in long form.

    ``store`` may be any summary store (for example a ``JdbcStore``); by default a Parquet
    store under ``store_root`` or a new folder under the shared folder.
    """
    store = store or ParquetStore(spark, store_root or run_dir(spark, "summary_store"))
    typed = C.typed_exams(read_table(spark, data_dir, "exam_records"))
    publish_summaries(typed, store)
    return summaries_long(store)


def statistics_page_read(spark: SparkSession, data_dir: str, store_root: str | None = None,
                         store=None) -> DataFrame:
    """The statistics page's data: the three patient-grain summaries with 'Total_' stripped."""
    store = store or ParquetStore(spark, store_root or run_dir(spark, "summary_store"))
    typed = C.typed_exams(read_table(spark, data_dir, "exam_records"))
    publish_summaries(typed, store)
    return summaries_long(store, PAGE_TABLES, measure_name="header", strip_prefix=True)


def load_batches(raw: DataFrame, months: int = 6) -> list[DataFrame]:
    """Split exam rows into load batches of ``months`` calendar months of loaded_at.

    The (few) distinct periods present are collected to the driver; each batch is a range of
    loaded_at, which Parquet prunes by column statistics.
    """
    period = F.floor((F.year("loaded_at") * 12 + F.month("loaded_at") - 1) / months).cast("int")
    periods = {r[0] for r in raw.select(period.alias("p")).distinct().collect()}

    def first_day(number: int) -> F.Column:
        year, month = divmod(number * months, 12)
        return F.make_timestamp(F.lit(year), F.lit(month + 1), *[F.lit(v) for v in (1, 0, 0, 0)])

    batches = [raw.filter((F.col("loaded_at") >= first_day(p)) & (F.col("loaded_at") < first_day(p + 1)))
               for p in sorted(periods - {None})]
    return batches + [raw.filter(F.col("loaded_at").isNull())] * (None in periods)


def cohort_summary_incremental(spark: SparkSession, data_dir: str, work_root: str | None = None,
                               months: int = 6) -> DataFrame:
    """Keep the summaries current while exam rows load in batches, corrections replacing rows.

    Each batch is merged into the current exam table (one row per id and image file, newest
    load winning); the parts of the summaries that the batch touched are then computed again
    (see ``vitreo.operators.incremental``) and the four tables are replaced.
    """
    root = work_root or run_dir(spark, "cohort_incremental")
    table = CurrentExamTable(spark, f"{root}/current_exams")
    store = ParquetStore(spark, f"{root}/summary_store")
    raw = read_table(spark, data_dir, "exam_records")
    for batch in load_batches(raw, months):
        apply_batch(table, store, batch)
    return summaries_long(store)


def exam_upsert(spark: SparkSession, data_dir: str, work_root: str | None = None, months: int = 6) -> DataFrame:
    """Merge the exam rows batch by batch into the current exam table and return that table."""
    table = CurrentExamTable(spark, f"{work_root or run_dir(spark, 'exam_upsert')}/current_exams")
    for batch in load_batches(read_table(spark, data_dir, "exam_records"), months):
        table.merge(batch)
    return table.read()


def exam_version_history(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Write every version of each eye's exam row with its period of validity; list the versions and what each changed."""
    history = ExamHistory(spark, f"{work_root or run_dir(spark, 'exam_history')}/versions")
    history.merge(read_table(spark, data_dir, "exam_records"))
    return history.read().select("id", "filename", "version", "valid_from", "valid_to", "changed")


def _summary_sql(source: str) -> str:
    typed_sql = typed_exams_sql(source)
    totals = ", ".join(f"CAST(SUM(dx_{f}) AS BIGINT) AS total_{f}" for f in FLAGS)
    names = ", ".join(f"total_{f}" for f in FLAGS)

    def long(summary, rel, group):
        return (f"SELECT '{summary}' AS summary, group_value, measure, value FROM "
                f"(SELECT {group} AS group_value, {totals} FROM {rel} GROUP BY {group}) "
                f"UNPIVOT INCLUDE NULLS (value FOR measure IN ({names}))")

    return f"""WITH {typed_sql}
SELECT 'distinct_patients_by_sex' AS summary, sex AS group_value, 'count' AS measure,
       CAST(COUNT(*) AS BIGINT) AS value FROM patients GROUP BY sex
UNION ALL {long('distinct_diagnosis_by_sex', 'patients', 'sex')}
UNION ALL {long('diagnosis_by_age_group', 'typed', 'age_group')}
UNION ALL {long('distinct_diagnosis_by_age_group', 'patients', 'age_group')}"""


COHORT_SUMMARY_PUBLISH_SQL = _summary_sql("exam_records")

STATISTICS_PAGE_READ_SQL = f"""SELECT summary, group_value,
  CASE WHEN measure = 'count' THEN 'count' ELSE upper(substr(measure, 7)) END AS header, value
FROM ({COHORT_SUMMARY_PUBLISH_SQL}) WHERE summary <> 'diagnosis_by_age_group'"""

CURRENT_EXAMS_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, filename ORDER BY loaded_at DESC) AS rn
  FROM exam_records WHERE id IS NOT NULL) WHERE rn = 1"""

EXAM_UPSERT_SQL = CURRENT_EXAMS_SQL

COHORT_SUMMARY_INCREMENTAL_SQL = _summary_sql(f"({CURRENT_EXAMS_SQL})")

_CHANGES_SQL = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in DETAILS)

EXAM_VERSION_HISTORY_SQL = f"""WITH rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, filename, loaded_at
                                 ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in DETAILS)}) AS rn
    FROM exam_records WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, filename, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
  lead(loaded_at) OVER w AS valid_to,
  CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{_CHANGES_SQL}], lambda c: c IS NOT NULL) END AS changed
FROM rows WINDOW w AS (PARTITION BY id, filename ORDER BY loaded_at)"""
