"""Column profile of a table for intake validation: rows, NULLs, blanks, distinct values, range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitreo.functions.timefmt import utc_format

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: row_count, null_count, blank_count, distinct_count, min_value, max_value.

    The table is unpivoted to (column, value text) and aggregated twice: first per distinct
    (column, value) with map-side combining, then per column. That is one shuffle of
    distinct values, rather than one expanded copy of the table per distinct count.
    Timestamps are rendered in UTC with microseconds, which sorts in time order.
    """
    parts = []
    for field in df.schema.fields:
        is_text = isinstance(field.dataType, T.StringType)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = utc_format(F.col(field.name), TIMESTAMP_TEXT)
        else:
            value = F.col(field.name).cast("string")
        parts.append(F.struct(F.lit(field.name).alias("column_name"), value.alias("value"),
                              F.lit(is_text).alias("is_text")))
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    distinct_values = long.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & F.col("value").isNotNull() & (F.trim(F.col("value")) == "")
    order = [f.name for f in df.schema.fields]
    result = distinct_values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    return result.select("column_name", F.col("row_count").cast("long"), F.col("null_count").cast("long"),
                         F.col("blank_count").cast("long"), F.col("distinct_count").cast("long"),
                         "min_value", "max_value").withColumn(
        "_pos", F.array_position(F.array(*[F.lit(c) for c in order]), F.col("column_name"))
    ).orderBy("_pos").drop("_pos")
