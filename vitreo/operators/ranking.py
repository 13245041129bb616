"""Running totals over a whole table in a given order, without one task that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitreo.session import shared_dir

PART, OFFSET = "_range", "_offset"


def running_total(rows: DataFrame, order: list[Column], measure: str, name: str = "before") -> DataFrame:
    """``rows`` with the sum of ``measure`` over all rows that come earlier in ``order``.

    The rows are split into ranges of ``order``; each range adds up its own rows and starts from
    the total of the ranges before it. Group rows that tie on ``order`` beforehand, as a range
    cannot be cut between them. The ranges are written to the checkpoint folder: their bounds
    come from a sample, so a lost task must not draw them again.
    """
    shared_dir(rows.sparkSession)  # a local session may have no checkpoint folder yet
    ranges = rows.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranges.groupBy(PART).agg(F.sum(measure).alias("_total")).select(
        PART, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(OFFSET))
    inside = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn(name, F.coalesce(F.sum(measure).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), PART)
            .select(*rows.columns, (F.col(name) + F.col(OFFSET)).alias(name)))
