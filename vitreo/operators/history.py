"""Every version of each eye's exam row with its period of validity, so that any earlier date can be looked at again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vitreo.operators.cohort import latest_per_key
from vitreo.operators.ranking import PART
from vitreo.operators.upsert import BUCKET, KEY, CurrentExamTable
from vitreo.session import shared_dir
from vitreo.sources.tables import EXAM_COLUMNS, EXAM_RECORD_SCHEMA

DETAILS = [c for c in EXAM_COLUMNS if c not in (*KEY, "loaded_at")]
HISTORY_SCHEMA = T.StructType([
    *EXAM_RECORD_SCHEMA.fields, T.StructField("version", T.IntegerType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("changed", T.ArrayType(T.StringType()))])


def versions(rows: DataFrame) -> DataFrame:
    """The versions of each (id, filename) by ``loaded_at``, each valid until the next one.

    A key can hold a large share of all rows, so the rows are split by range and not by key. Each range numbers its own
    rows; what crosses into the next range is its last row and that row's number, one small row per range.
    """
    shared_dir(rows.sparkSession)  # a local session may have no checkpoint folder yet
    # With the same tie-breaks as the current exam table, both keep the same one of rows loaded at one time.
    distinct = latest_per_key(rows.where("id IS NOT NULL"), [*KEY, "loaded_at"], EXAM_COLUMNS, order=DETAILS[0])
    ranges = distinct.repartitionByRange(*KEY, "loaded_at").withColumn(PART, F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(PART, *KEY).orderBy("loaded_at")
    numbered = ranges.withColumns({
        "_number": F.row_number().over(inside), "_before": F.lag(F.struct(*DETAILS)).over(inside),
        "_next": F.lead("loaded_at").over(inside)})

    place = F.struct(*KEY, "loaded_at")
    edges = numbered.groupBy(PART).agg(F.min(place).alias("first"), F.max(
        F.struct(*KEY, "loaded_at", "_number", F.struct(*DETAILS).alias("row"))).alias("last"))
    in_order, through = Window.orderBy(PART), Window.partitionBy("last.id", "last.filename").orderBy(PART)
    edges = edges.withColumn("total", F.sum("last._number").over(through)).select(
        PART, F.lag("last").over(in_order).alias("_left"), F.lag("total").over(in_order).alias("_earlier"),
        F.lead("first").over(in_order).alias("_right"))

    joined = numbered.join(F.broadcast(edges), PART)
    goes_on, continues = (F.coalesce((F.col("id") == F.col(f"{side}.id")) & (F.col("filename") == F.col(f"{side}.filename")),
                                     F.lit(False)) for side in ("_right", "_left"))
    before = F.coalesce("_before", F.when(continues, F.col("_left.row")))
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in DETAILS)))
    number = F.col("_number") + F.when(continues, F.col("_earlier")).otherwise(0)
    return joined.select(
        *EXAM_COLUMNS, number.cast("int").alias("version"), F.col("loaded_at").alias("valid_from"),
        F.coalesce("_next", F.when(goes_on, F.col("_right.loaded_at"))).alias("valid_to"),
        F.when(number > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed"))


def as_of(history: DataFrame, time: datetime) -> DataFrame:
    """The exam rows that were current at ``time``."""
    return history.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))) \
        .select(*EXAM_COLUMNS)


class ExamHistory(CurrentExamTable):
    """A bucketed Parquet table of all versions; batches may come in any order, and more than once."""

    schema = HISTORY_SCHEMA

    def combine(self, rows: DataFrame) -> DataFrame:
        return versions(rows).withColumn(BUCKET, self._bucket())
