"""One nested record per patient, stored so that a page finds its patient without reading the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.cohort import FLAGS, int_from_text_sql, own_keywords
from vitreo.operators.cohort import latest_per_key
from vitreo.operators.images import file_name

BUCKET = "id_bucket"


def patient_records(exams: DataFrame, photos: DataFrame, codes: DataFrame) -> DataFrame:
    """``(id, age, sex, diagnoses, eyes)`` of every patient with an id.

    Age, sex and diagnoses come from the latest-loaded row of the patient, an eye's keywords and time from the latest one
    of its image file. ``codes`` gives the name of each flag's diagnosis and their order; it has one row per flag. Of the photos only the
    paths are read. Rows are first reduced to one per image file, so repeats of an id never meet in one task.
    """
    details = ["patient_age", "patient_sex", *FLAGS, "keywords", "exam_time"]
    eyes = latest_per_key(exams.where("id IS NOT NULL").withColumn("keywords", own_keywords()), ["id", "filename"], details)
    paths = photos.select(file_name("path").alias("filename"), "path").groupBy("filename").agg(
        F.sort_array(F.collect_list("path")).alias("image_paths"))
    rows = eyes.join(paths, "filename", "left").groupBy("id").agg(
        F.max(F.struct("loaded_at", *details[:-2])).alias("last"),
        F.sort_array(F.collect_list(F.struct("filename", "keywords", "exam_time", F.coalesce(
            "image_paths", F.array().cast("array<string>")).alias("image_paths")))).alias("eyes")).select("id", "last.*", "eyes")
    named = [(r.code.lower(), r["name"]) for r in codes.orderBy("position").collect()]
    diagnoses = F.array_compact(F.array(*(F.when(F.expr(int_from_text_sql(flag)) == 1, F.lit(name)) for flag, name in named)))
    return rows.select("id", F.expr(int_from_text_sql("patient_age")).alias("age"), F.col("patient_sex").alias("sex"),
                       diagnoses.alias("diagnoses"), "eyes")


class PatientPages:
    """Patient records in Parquet folders by a hash of the id, sorted by id within each file.

    A lookup reads the files of one folder, and of those only the row groups whose ids span the patient's. Raise
    ``buckets`` with the table, so that a folder stays at one file or a few.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets

    def _bucket(self, patient: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(patient), F.lit(self.buckets)).cast("int")

    def write(self, records: DataFrame) -> None:
        (records.withColumn(BUCKET, self._bucket(F.col("id"))).repartition(BUCKET).sortWithinPartitions(BUCKET, "id")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BUCKET)

    def lookup(self, patient: str) -> DataFrame:
        """The record of one patient; no row if the id is unknown."""
        # A plain number, so that Spark leaves out the other folders before it lists their files.
        bucket = self.spark.range(1).select(self._bucket(F.lit(patient))).first()[0]
        return self.spark.read.parquet(self.path).where((F.col(BUCKET) == bucket) & (F.col("id") == patient)).drop(BUCKET)
