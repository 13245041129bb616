"""The current exam table: one row per (patient id, image file), the newest load winning.

The table is stored as Parquet partitioned by a hash bucket of the id. Merging a batch
rewrites only the buckets the batch touches (dynamic partition overwrite), so the cost of
a load follows the size of the batch, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitreo.operators.cohort import latest_per_key
from vitreo.sources.tables import EXAM_COLUMNS, EXAM_RECORD_SCHEMA

KEY = ["id", "filename"]
BUCKET = "id_bucket"


def latest_exam_rows(rows: DataFrame) -> DataFrame:
    """Keep, per (id, filename) with a non-NULL id, the row with the greatest loaded_at.

    Ties on loaded_at are broken by the other columns, so the survivor does not depend on
    the order or split in which rows arrive; exact repeats collapse.
    """
    keyed = rows.filter(F.col("id").isNotNull())
    return latest_per_key(keyed, KEY, EXAM_COLUMNS).select(*EXAM_COLUMNS)


class CurrentExamTable:
    """A bucketed Parquet table of current exam rows under ``path``."""

    schema = EXAM_RECORD_SCHEMA

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self._stored().drop(BUCKET)

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        """Stored exam rows of some buckets, with their bucket."""
        return self._stored().filter(F.col(BUCKET).isin(buckets)).select(*EXAM_COLUMNS, BUCKET)

    def combine(self, rows: DataFrame) -> DataFrame:
        """What the table keeps of stored and new rows together."""
        return latest_per_key(rows, KEY, [*EXAM_COLUMNS, BUCKET])

    def merge(self, batch: DataFrame) -> list[int]:
        """Apply one load batch; applying the same batch again leaves the table unchanged.

        Returns the buckets that the batch touched: at most ``buckets`` small integers.
        """
        incoming = batch.select(*EXAM_COLUMNS).filter(F.col("id").isNotNull()).withColumn(BUCKET, self._bucket())
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return []
        rows = self.read_buckets(touched).unionByName(incoming) if self.exists() else incoming
        # Cut the lineage to the files about to be replaced before overwriting their buckets.
        merged = self.combine(rows).checkpoint(eager=True)
        # "rebalance" keeps a small bucket in one file and gives a large one several writers.
        (merged.hint("rebalance", BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path))
        return touched
