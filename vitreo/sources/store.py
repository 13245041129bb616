"""The summary store: small published tables that are replaced on every run.

Two backends share one interface. ``ParquetStore`` keeps each table as a Parquet folder
under a root path. ``JdbcStore`` writes to a relational database through Spark's JDBC
connector (credentials are passed in, never stored in code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class ParquetStore:
    """Tables as Parquet folders; ``replace`` writes a new version and points readers at it.

    A version folder is never overwritten in place, so a reader of the previous version
    (for example a page that is being served) keeps a consistent table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, int] = {}

    def _path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:06d}"

    def replace(self, table: str, df: DataFrame, partitions: int = 1) -> None:
        version = (self._versions[table] if table in self._versions else self._latest(table)) + 1
        df.coalesce(partitions).write.mode("overwrite").parquet(self._path(table, version))
        self._versions[table] = version

    def _latest(self, table: str) -> int:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path):
            return 0
        names = [s.getPath().getName() for s in fs.listStatus(hadoop_path)]
        versions = [int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit()
                    and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/{n}/_SUCCESS"))]
        return max(versions, default=0)

    def read(self, table: str) -> DataFrame:
        version = self._versions.get(table) or self._latest(table)
        if not version:
            raise FileNotFoundError(f"table {table} has not been published under {self.root}")
        return self.spark.read.parquet(self._path(table, version))


class JdbcStore:
    """Tables in a database reached over JDBC; ``replace`` overwrites the table."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 read_partitions: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.read_partitions = read_partitions or {}

    def replace(self, table: str, df: DataFrame, partitions: int = 1) -> None:
        df.coalesce(partitions).write.jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for key, value in {**self.properties, **self.read_partitions}.items():
            reader = reader.option(key, value)
        return reader.load()
