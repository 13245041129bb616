"""Readers for the cohort's tables, with explicit schemas so nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

# Raw exam export: one row per eye, every clinic field as text, plus two instants.
EXAM_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, _S) for name in (
        "id", "patient_age", "patient_sex", "left_fundus", "right_fundus", "left_keywords",
        "right_keywords", "n", "d", "g", "c", "a", "h", "m", "o", "labels", "filename")]
    + [T.StructField("exam_time", T.TimestampType()), T.StructField("loaded_at", T.TimestampType())]
)

EXAM_TEXT_COLUMNS = [f.name for f in EXAM_RECORD_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
EXAM_COLUMNS = [f.name for f in EXAM_RECORD_SCHEMA.fields]

# Image files as Spark's binaryFile source returns them.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", _S),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The schema Spark's binaryFile source itself requires (for streams it must be given exactly).
BINARY_SOURCE_SCHEMA = T.StructType([
    T.StructField("path", _S, False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

EMBEDDING_SCHEMA = T.StructType([
    T.StructField("filename", _S),
    T.StructField("model_version", _S),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("class_label", _S),
    T.StructField("created_at", T.TimestampType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("request_id", _S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("submitted_at", _S),
    T.StructField("patient_age", _S),
    T.StructField("left_eye_name", _S),
    T.StructField("left_eye_file", T.BinaryType()),
    T.StructField("right_eye_name", _S),
    T.StructField("right_eye_file", T.BinaryType()),
    T.StructField("left_diagnosis", _S),
    T.StructField("right_diagnosis", _S),
    T.StructField("left_notes", _S),
    T.StructField("right_notes", _S),
    T.StructField("verification_code", _S),
])

PREDICTION_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", _S),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("upload_name", _S),
    T.StructField("image", T.BinaryType()),
    T.StructField("diagnostic", _S),
    T.StructField("eye", _S),
])

SCHEMAS = {
    "exam_records": EXAM_RECORD_SCHEMA,
    "fundus_images": BINARY_FILE_SCHEMA,
    "image_embeddings": EMBEDDING_SCHEMA,
    "submissions": SUBMISSION_SCHEMA,
    "prediction_requests": PREDICTION_REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_exam_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw exam rows with the explicit all-text schema; ``fmt`` is 'parquet' or 'csv' (with header)."""
    if fmt == "csv":
        # Without a schema every field is text and has its header's name, in whatever order they stand.
        rows = spark.read.option("header", True).option("multiLine", True).csv(path)
        return rows.select(*(rows[f.name].cast(f.dataType) for f in EXAM_RECORD_SCHEMA.fields))
    return spark.read.schema(EXAM_RECORD_SCHEMA).format(fmt).load(path)


def read_exam_csv(spark: SparkSession, path: str) -> DataFrame:
    """The clinic's CSV export: header line, every field text."""
    return read_exam_records(spark, path, fmt="csv")


def read_image_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every file under an image folder, recursively, as (path, modification_time, length, content).

    Zero-length files are skipped by Spark's file sources and so do not appear.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))


def class_list(spark: SparkSession, data_dir: str, max_classes: int = 1000) -> list[str]:
    """Class names in class_index order. The class table is a small fixed dimension; its size is checked."""
    rows = read_table(spark, data_dir, "class_names").orderBy("class_index").limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError(f"class_names has more than {max_classes} rows")
    return [r["name"] for r in rows]


def decoded_image_columns(images: DataFrame) -> DataFrame:
    """Rows of Spark's image source as (path, height, width, n_channels, mode, data, error)."""
    from pyspark.sql import functions as F

    flat = images.select(F.regexp_replace("image.origin", "^file:/+", "/").alias("path"), "image.*")
    ok = F.col("height") >= 0
    return flat.select(
        "path", F.when(ok, F.col("height")).alias("height"), F.when(ok, F.col("width")).alias("width"),
        F.when(ok, F.col("nChannels")).alias("n_channels"), "mode", F.when(ok, F.col("data")).alias("data"),
        F.when(~ok, F.lit("not a decodable image")).alias("error"))


def read_decoded_images(spark: SparkSession, folder: str) -> DataFrame:
    """Photos decoded in the JVM by Spark's image source: (path, height, width, n_channels, mode, data, error).

    ``data`` holds the decoded pixels row by row in B, G, R (and A) order. Files the source
    cannot decode come back with ``error`` set; listed files the image source skips are added
    as error rows (only paths are listed, no bytes are read). Zero-length files yield no row:
    Spark's file sources skip them. In a table of file bytes, the byte-based jobs
    (``operators.images.decode_and_featurise``) report empty content as an error.
    """
    from pyspark.sql import functions as F

    decoded = decoded_image_columns(spark.read.format("image").option("recursiveFileLookup", True).load(folder))
    listed = read_image_folder(spark, folder).select(F.regexp_replace("path", "^file:/+", "/").alias("path"))
    skipped = listed.join(decoded.select("path"), "path", "left_anti").select(
        "path", *[F.lit(None).cast(t).alias(c) for c, t in (("height", "int"), ("width", "int"),
                                                           ("n_channels", "int"), ("mode", "int"),
                                                           ("data", "binary"))],
        F.lit("empty or unreadable file").alias("error"))
    return decoded.unionByName(skipped)
