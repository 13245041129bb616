"""Cohort statistics over exam rows: typing, patient deduplication and the summary aggregates.

All aggregates are plain ``groupBy``/``agg`` plans, so Spark runs them as partial
(map-side) aggregation followed by one shuffle of partial results. That matters because
a single device-default patient id can hold a large share of all rows: partial
aggregation collapses it on every mapper before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitreo.functions.cohort import (FLAGS, age_band20, age_group_sql, eye_side_sql, int_from_text_sql,
                                     label_count_sql, sex_code)
from vitreo.operators.ranking import running_total

DX = [f"dx_{f}" for f in FLAGS]
TOTALS = [f"total_{f}" for f in FLAGS]
CODES = [f.upper() for f in FLAGS]


def typed_exams(raw: DataFrame) -> DataFrame:
    """Add typed columns to raw exam rows: age, age_group, sex, dx_n..dx_o, label_count, eye.

    Raw columns stay available; Catalyst prunes whatever a report does not use.
    """
    cast = raw.selectExpr("*", f"{int_from_text_sql('patient_age')} AS age",
                          *[f"{int_from_text_sql(flag)} AS {dx}" for dx, flag in zip(DX, FLAGS)])
    return cast.selectExpr("*", f"{age_group_sql('age')} AS age_group", "patient_sex AS sex",
                           f"{label_count_sql(DX)} AS label_count", f"{eye_side_sql()} AS eye")


def scan_typed(raw: DataFrame) -> DataFrame:
    """The typed exam table: one row per raw row with the published typed columns."""
    return typed_exams(raw).select(
        "id", "filename", "eye", "age", "age_group", "sex", *DX, "label_count", "exam_time", "loaded_at")


def latest_per_key(df: DataFrame, keys: list[str], columns: list[str], order: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, keeping ``columns``.

    Implemented as ``max(struct(order, columns...))`` per key, an aggregate with a map-side
    partial phase, so a key holding a third of all rows is reduced to one row per mapper
    before the shuffle. Ties on ``order`` are broken by the remaining columns, which makes the
    survivor deterministic. Callers pass only the columns they need: the struct is shuffled.
    """
    rest = [c for c in columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order, *rest]])


def patients(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Patient grain: the latest-loaded row of every id (all NULL ids form one patient)."""
    return latest_per_key(typed, ["id"], columns)


def count_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def flag_totals(df: DataFrame, key: str | list[str] | None = None) -> DataFrame:
    """Sum of every flag (NULL skipped; NULL when a group has no value) per key, or overall."""
    aggs = [F.sum(dx).alias(t) for dx, t in zip(DX, TOTALS)]
    if key is None:
        return df.agg(*aggs)
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(*aggs)


def unpivot_labels(wide: DataFrame, keys: list[str], value_prefix: str, value_name: str) -> DataFrame:
    """Turn one column per flag (``{prefix}{flag}``) into rows of (keys..., label, value)."""
    pairs = ", ".join(f"'{code}', `{value_prefix}{flag}`" for code, flag in zip(CODES, FLAGS))
    return wide.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(FLAGS)}, {pairs}) as (label, {value_name})")


def mean_age_by_label(typed: DataFrame) -> DataFrame:
    """Mean age of the rows positive for each flag, rounded half up to whole years; one pass."""
    wide = typed.agg(*[F.round(F.avg(F.when(F.col(dx) == 1, F.col("age"))), 0).alias(f"avg_{f}")
                       for dx, f in zip(DX, FLAGS)])
    return unpivot_labels(wide, [], "avg_", "avg_age")


def multi_label_count(typed: DataFrame) -> DataFrame:
    return typed.agg(F.count_if(F.col("label_count") > 1).alias("multi_label_rows"))


def multi_label_rows(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("label_count") > 1)


def mean_labels_by_age_band(typed: DataFrame) -> DataFrame:
    return typed.groupBy("age_group").agg(
        F.round(F.avg("label_count"), 2).alias("avg_label_count"),
        F.count("id").alias("total_patients"))


def first_rows_candidates(df: DataFrame, n: int, order_col: str = "loaded_at") -> DataFrame:
    """The rows of ``df`` up to the end of the hour in which its ``n``-th row by ``order_col`` falls.

    One aggregate counts rows per hour; the result is a filter that Parquet can prune by column
    statistics. NULL times come first.
    """
    hour = F.floor(F.unix_seconds(F.col(order_col)) / 3600)
    hours = df.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    reached = hours.select("hour", F.sum("rows").over(Window.orderBy("hour")).alias("total"))  # one row per hour
    last = reached.filter(F.col("total") >= n).agg(F.count(F.lit(1)).alias("found"), F.min("hour").alias("hour"),
                                                   F.count_if(F.col("hour").isNull()).alias("undated")).first()
    if not last["found"]:
        return df
    undated = F.col(order_col).isNull()
    if last["undated"]:
        return df.filter(undated)
    return df.filter(undated | (F.col(order_col) < F.timestamp_seconds(F.lit((last["hour"] + 1) * 3600))))


def limited_band_counts(typed: DataFrame, limits=(1000, 10000, 50000, 100000)) -> DataFrame:
    """For each row limit, the first rows in (loaded_at, filename, id) order, counted per band.

    Equal rows are counted before they are put in order, so neither many repeats nor one load
    time shared by all rows fills a single task.
    """
    order = [F.col("loaded_at").asc(), F.col("filename").asc(), F.col("id").asc_nulls_first(), F.col("age_group").asc()]
    cols = typed.select("loaded_at", "filename", "id", "age_group")
    groups = first_rows_candidates(cols, max(limits)).groupBy(*cols.columns).agg(F.count(F.lit(1)).alias("rows"))
    placed = running_total(groups, order, "rows").withColumn("row_limit", F.explode(F.array(*map(F.lit, limits))))
    taken = F.least("rows", F.col("row_limit") - F.col("before"))
    return placed.filter(F.col("before") < F.col("row_limit")).groupBy("row_limit", "age_group").agg(
        F.sum(F.when(F.col("id").isNotNull(), taken).otherwise(0)).alias("patient_count"))


def cohort_size(raw: DataFrame) -> DataFrame:
    """Rows, distinct ids (NULL counted as one value when present) and NULL-id rows."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct("id") + F.coalesce(F.max(F.col("id").isNull().cast("long")), F.lit(0))).alias("patient_count"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"))


def label_positive_rows(typed: DataFrame) -> DataFrame:
    """One row per exam row and flag it is positive for, with the upper-case label code."""
    tags = F.array(*[F.when(F.col(dx) == 1, F.lit(code)) for dx, code in zip(DX, CODES)])
    return typed.withColumn("label", F.explode(F.filter(tags, lambda t: t.isNotNull())))


def sex_index(typed: DataFrame) -> DataFrame:
    """Index of each sex value as the risk models use it: most rows first, ties by text.

    NULL gets the index after the last value, as an unseen value would.
    """
    return index_by_rows(typed.groupBy("sex").agg(F.count(F.lit(1)).alias("rows")), "sex")


def index_by_rows(counts: DataFrame, value: str) -> DataFrame:
    """``(value, rows, sex_index)`` for counted distinct values: most rows first, ties by value, NULL last."""
    order = [F.col(value).isNull().asc(), F.col("rows").desc(), F.col(value).asc()]
    return running_total(counts.withColumn("_one", F.lit(1)), order, "_one").select(
        value, "rows", F.col("before").cast("int").alias("sex_index"))


def encode_structured(typed: DataFrame) -> DataFrame:
    return typed.select("id", "filename", "age", age_band20("age").alias("age_band20"),
                        sex_code("patient_sex").alias("sex_code"), *DX)


def label_rates_by_group(patient_rows: DataFrame) -> DataFrame:
    """Patients with a known flag, positives and their rate per (sex, age_group) and flag."""
    agg = patient_rows.groupBy("sex", "age_group").agg(
        *[F.count(dx).alias(f"p_{f}") for dx, f in zip(DX, FLAGS)],
        *[F.count_if(F.col(dx) == 1).alias(f"q_{f}") for dx, f in zip(DX, FLAGS)])
    pairs = ", ".join(f"'{code}', p_{f}, q_{f}" for code, f in zip(CODES, FLAGS))
    long = agg.selectExpr("sex", "age_group", f"stack({len(FLAGS)}, {pairs}) as (label, patients, positives)")
    return long.withColumn("rate", F.when(F.col("patients") > 0, F.col("positives") / F.col("patients")))


def highest_risk_group(rates: DataFrame) -> DataFrame:
    """Per flag, the group with the highest rate; ties by positives, then sex, then band."""
    w = Window.partitionBy("label").orderBy(F.col("rate").desc(), F.col("positives").desc(),
                                            F.col("sex").asc_nulls_first(), F.col("age_group").asc())
    best = rates.filter(F.col("rate").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return best.filter(F.col("_rn") == 1).select("label", "sex", "age_group", "patients", "positives", "rate")


def _guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation, NULL for fewer than two pairs or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.when((F.count(xs) >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0), F.corr(xs, ys))


def label_correlations(typed: DataFrame) -> DataFrame:
    """Correlation of each flag with age (0..120) and with male sex ('Male' vs 'Female'); one pass."""
    age_ok = F.col("age").between(0, 120)
    is_male = F.when(F.col("patient_sex") == "Male", 1.0).when(F.col("patient_sex") == "Female", 0.0)
    aggs = []
    for dx, f in zip(DX, FLAGS):
        flag = F.col(dx).cast("double")
        aggs += [
            _guarded_corr(F.when(age_ok, F.col("age").cast("double")), flag).alias(f"ca_{f}"),
            F.count_if(age_ok & F.col(dx).isNotNull()).alias(f"na_{f}"),
            _guarded_corr(is_male, flag).alias(f"cs_{f}"),
            F.count_if(is_male.isNotNull() & F.col(dx).isNotNull()).alias(f"ns_{f}"),
        ]
    wide = typed.agg(*aggs)
    pairs = ", ".join(f"'{c}', ca_{f}, na_{f}, cs_{f}, ns_{f}" for c, f in zip(CODES, FLAGS))
    return wide.selectExpr(f"stack({len(FLAGS)}, {pairs}) as (label, corr_age, age_rows, corr_male, sex_rows)")


def age_quantiles_by_label(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the ages (0..120) of each flag's positive rows; one pass."""
    aggs = []
    for dx, f in zip(DX, FLAGS):
        ages = F.when((F.col(dx) == 1) & F.col("age").between(0, 120), F.col("age"))
        aggs += [F.count(ages).alias(f"n_{f}"),
                 F.percentile_approx(ages, [0.25, 0.5, 0.75], accuracy).alias(f"q_{f}")]
    wide = typed.agg(*aggs)
    pairs = ", ".join(f"'{c}', n_{f}, q_{f}" for c, f in zip(CODES, FLAGS))
    long = wide.selectExpr(f"stack({len(FLAGS)}, {pairs}) as (label, positives, q)")
    return long.select("label", "positives",
                       *[F.when(F.col("positives") > 0, F.col("q")[i]).cast("int").alias(name)
                         for i, name in enumerate(["q25", "q50", "q75"])])


def label_cooccurrence(patient_rows: DataFrame) -> DataFrame:
    """Patients positive for both flags of every unordered pair; 28 rows, one pass."""
    pairs = [(i, j) for i in range(len(FLAGS)) for j in range(i + 1, len(FLAGS))]
    wide = patient_rows.agg(*[F.count_if((F.col(DX[i]) == 1) & (F.col(DX[j]) == 1)).alias(f"p{i}_{j}")
                              for i, j in pairs])
    stack = ", ".join(f"'{CODES[i]}', '{CODES[j]}', p{i}_{j}" for i, j in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (label_a, label_b, patients)")


def cohort_search(typed: DataFrame, predicate: Column | str) -> DataFrame:
    """Exam rows matching a boolean predicate (a Column or a SQL expression over typed columns)."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return typed.filter(F.coalesce(cond, F.lit(False)))


def sex_age_flag_predicate(sex: str, min_age: int, flag: str) -> Column:
    """Eyes of patients of a sex (trimmed, any case), at least ``min_age`` years, positive for ``flag``."""
    return ((F.lower(F.trim(F.col("patient_sex"))) == sex.strip().lower())
            & (F.col("age") >= min_age) & (F.col(f"dx_{flag.lower()}") == 1))


def patient_eye_pairs(typed: DataFrame) -> DataFrame:
    """Left and right findings of each patient side by side, from the latest row of each side."""
    rows = typed.filter(F.col("id").isNotNull())
    is_left = F.col("filename") == F.col("left_fundus")
    is_right = F.col("filename") == F.col("right_fundus")
    return rows.groupBy("id").agg(
        F.max(F.struct("loaded_at", "age")).age.alias("age"),
        F.count_if(is_left).alias("left_rows"),
        F.count_if(is_right).alias("right_rows"),
        F.max(F.when(is_left, F.struct("loaded_at", "left_keywords"))).left_keywords.alias("left_keywords"),
        F.max(F.when(is_right, F.struct("loaded_at", "right_keywords"))).right_keywords.alias("right_keywords"))


def sort_report(report: DataFrame, keys: list[str]) -> DataFrame:
    """Order a small grouped report by ``keys`` ascending, NULLs first.

    A report has one row per group, so it is gathered into one partition and sorted there:
    no range-partitioning sample job, and the order survives ``collect``.
    """
    return report.coalesce(1).sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
