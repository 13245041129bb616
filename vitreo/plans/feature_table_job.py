"""The per-eye feature table: structured exam fields, stored embedding, graded class and colour histogram.

One row per current eye (per patient id and image file, the latest-loaded exam row).
All inputs are reduced to one row per file name before they are joined, so the joins are
one-to-one on file name and a repeated name (a device-default id, rescanned photos) cannot
multiply rows or skew a join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.cohort import sex_code
from vitreo.operators import cohort as C
from vitreo.operators.classifiers import PREFERRED_VERSION
from vitreo.operators.embeddings import class_of
from vitreo.operators.images import decode_and_featurise, file_name
from vitreo.operators.upsert import latest_exam_rows
from vitreo.session import run_dir
from vitreo.sources.tables import class_list, read_table

COLUMNS = ["id", "filename", "age", "sex_code", *C.DX, "embedding", "class_label", "has_image", "color_hist"]


def eye_features(exams: DataFrame, embeddings: DataFrame, files: DataFrame, classes: list[str]) -> DataFrame:
    eyes = C.typed_exams(latest_exam_rows(exams)).select(
        "id", "filename", "age", sex_code("patient_sex").alias("sex_code"), *C.DX)
    emb = embeddings.withColumn("_pref", (F.col("model_version") == PREFERRED_VERSION).cast("int"))
    best_emb = C.latest_per_key(emb, ["filename"], ["_pref", "embedding", "class_label"], order="_pref").select(
        "filename", "embedding", class_of(F.col("class_label"), classes).alias("class_label"))
    meta = files.select("path", "modification_time")
    hist = decode_and_featurise(files, ("color_hist",), decodable_only=True).select("path", "color_hist") \
        .join(meta, "path")
    # Latest-modified decodable file per name, ties to the smaller path.
    per_name = hist.groupBy(file_name("path").alias("filename")).agg(
        F.min(F.struct((-F.unix_micros("modification_time")).alias("t"), F.col("path"), F.col("color_hist")))
        .alias("best")).select("filename", F.col("best.color_hist").alias("color_hist"), F.lit(True).alias("has_image"))
    out = eyes.join(best_emb, "filename", "left").join(per_name, "filename", "left")
    return out.withColumn("has_image", F.coalesce("has_image", F.lit(False))).select(*COLUMNS)


def eye_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the per-eye feature table for downstream training; return it as written."""
    out = out_dir or run_dir(spark, "eye_features")
    table = eye_features(read_table(spark, data_dir, "exam_records"), read_table(spark, data_dir, "image_embeddings"),
                         read_table(spark, data_dir, "fundus_images"), class_list(spark, data_dir))
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
