"""Stream of new image files: decode status and colour histogram per file, appended to a table.

The source is either a photo folder read with Spark's ``binaryFile`` format, or a landing
folder of Parquet files that already hold rows of the binary-file schema. The file sink
with a checkpoint records every file exactly once across restarts; a bad file becomes an
error row and never stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitreo.operators.images import decode_and_featurise
from vitreo.sources.tables import BINARY_FILE_SCHEMA, BINARY_SOURCE_SCHEMA


def image_file_stream(spark: SparkSession, folder: str, source_format: str = "binaryFile", glob: str = "*",
                      files_per_trigger: int | None = None) -> DataFrame:
    schema = BINARY_SOURCE_SCHEMA if source_format == "binaryFile" else BINARY_FILE_SCHEMA
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true").format(source_format)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def run_image_features(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    features = decode_and_featurise(stream, ("color_hist",))
    writer = features.writeStream.format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def decoded_image_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """New photos of a folder decoded in the JVM by Spark's image source, as a stream."""
    from pyspark.ml.image import ImageSchema

    from vitreo.sources.tables import decoded_image_columns

    reader = spark.readStream.format("image").schema(ImageSchema.imageSchema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return decoded_image_columns(reader.load(folder))


def run_decoded_image_features(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append (path, height, width, n_channels, error, color_hist) for every new photo."""
    from vitreo.operators.images import features_from_decoded

    feats = features_from_decoded(stream, ("color_hist",))
    writer = feats.writeStream.format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(availableNow=True).start() if available_now else writer.start()

