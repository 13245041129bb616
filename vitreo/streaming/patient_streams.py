"""Patient-grain diagnosis totals by load day, kept current while exam rows arrive late, again or corrected.

For each patient the state holds the newest row of every day on which one loaded. A new row may replace what a patient
counted as from its day on; the stream then writes changes that withdraw the old row and add the new one. The totals
at a day's end are the sum of all changes up to that day, so neither order nor repeats matter.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from vitreo.functions.cohort import AGE_BAND_OTHER, AGE_BANDS
from vitreo.functions.timefmt import utc_date
from vitreo.operators import cohort as C
from vitreo.session import ship_package

CHANGE_SCHEMA = "day int, detail string, patients int"


def newest_by_day(exams: DataFrame) -> DataFrame:
    """``(id, day, loaded, detail)``: of each patient's rows in an Arrow batch, the newest of each load day.

    ``detail`` holds the age group and flags. A device's default id may stand on a large share of the rows; most of them end here.
    """
    flags = [F.coalesce(F.col(dx).cast("string"), F.lit("")) for dx in C.DX]
    rows = C.typed_exams(exams).select(
        "id", F.unix_date(utc_date("loaded_at")).alias("day"), F.unix_micros("loaded_at").alias("loaded"),
        F.concat_ws(",", "age_group", *flags).alias("detail"))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(["loaded", "detail"]).drop_duplicates(["id", "day"], keep="last")

    return rows.mapInPandas(reduce, rows.schema)


def steps(days: dict[int, tuple[int, str]]) -> set[tuple[int, str | None, str]]:
    """The days on which a patient's row changed, with the rows before and after."""
    rows = sorted((day, detail) for day, (_, detail) in days.items())
    return {(day, before, detail) for (day, detail), before in zip(rows, [None, *(detail for _, detail in rows)])}


def changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a patient's new rows change in the totals: rows counted 1 are added, rows counted -1 withdrawn."""
    days = {int(day): tuple(row) for day, row in json.loads(state.get[0]).items()} if state.exists else {}
    before = steps(days)
    for batch in batches:
        for day, row in zip(batch["day"].tolist(), zip(batch["loaded"].tolist(), batch["detail"])):
            days[day] = max(days.get(day, row), row)
    after = steps(days)
    state.update((json.dumps(days),))
    out = []
    for some, sign in ((before - after, -1), (after - before, 1)):
        for day, old, new in some:
            out += [(day, new, sign)] + ([(day, old, -sign)] if old is not None else [])
    yield pd.DataFrame(out, columns=["day", "detail", "patients"])


def run_patient_totals(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream over exam rows; each micro-batch writes its changes to a folder of its own, also when run again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("day", "detail").agg(F.sum("patients").alias("patients")) \
            .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    ship_package(stream.sparkSession)
    found = newest_by_day(stream).groupBy("id").applyInPandasWithState(
        changes, CHANGE_SCHEMA, "days string", "append", GroupStateTimeout.NoTimeout)
    writer = found.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def patient_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Patients and flag totals per load day and age group, as they stood at the end of each day."""
    parts = F.split("detail", ",")
    changed = spark.read.option("basePath", out_path).parquet(f"{out_path}/batch=*").select(
        F.date_from_unix_date("day").alias("load_day"), parts[0].alias("age_group"), "patients",
        *(F.expr(f"try_cast(split(detail, ',')[{i}] AS long)").alias(dx) for i, dx in enumerate(C.DX, 1)))
    # A flag without any value has no total, so values are counted as well.
    sums = changed.groupBy("load_day", "age_group").agg(
        F.sum("patients").alias("patients"), *(F.sum(F.col(dx) * F.col("patients")).alias(t) for dx, t in zip(C.DX, C.TOTALS)),
        *(F.sum(F.when(F.col(dx).isNotNull(), F.col("patients"))).alias(dx) for dx in C.DX))
    bands = F.array(*(F.lit(name) for *_, name in AGE_BANDS), F.lit(AGE_BAND_OTHER))
    grid = changed.select("load_day").distinct().withColumn("age_group", F.explode(bands))
    so_far = Window.partitionBy("age_group").orderBy("load_day")  # a row per day
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("patients", *C.DX, *C.TOTALS)}
    return grid.join(sums, ["load_day", "age_group"], "left").select(
        "load_day", "age_group", total["patients"].alias("patients"),
        *(F.when(total[dx] > 0, total[t]).alias(t) for dx, t in zip(C.DX, C.TOTALS))).where("patients > 0")
