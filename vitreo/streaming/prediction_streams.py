"""Stream of prediction uploads: store each image under its safe key and emit its class or an error.

Every micro-batch is written into folders named after its batch id (overwrite mode), so a
replayed batch replaces its output. The caller passes the classifier and the table of class names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.keys import safe_name
from vitreo.functions.networks import Classified
from vitreo.operators.image_models import photo_vectors, with_class
from vitreo.sources.tables import PREDICTION_REQUEST_SCHEMA

OUTPUT_COLUMNS = ["request_id", "requested_at", "key", "needs_model", "class_index", "class_name", "probabilities",
                  "error"]


def prediction_request_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                              files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PREDICTION_REQUEST_SCHEMA).option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def score_uploads(batch: DataFrame, model: Classified, classes: DataFrame) -> DataFrame:
    """Class prediction of each upload that needs one; an error row for uploads without an image.

    An upload needs a model prediction when it has an image and no diagnosis text (NULL or
    empty; blanks count as text). Uploads with text keep a NULL prediction.
    """
    name_ok = F.col("upload_name").isNotNull() & (F.col("upload_name") != "")
    has_image = name_ok & F.col("image").isNotNull() & (F.length("image") > 0)
    needs_model = has_image & (F.col("diagnostic").isNull() | (F.col("diagnostic") == ""))
    keyed = batch.withColumn("key", F.when(name_ok, safe_name("upload_name"))).withColumn(
        "has_image", has_image).withColumn("needs_model", needs_model)
    # Retried posts repeat a request exactly: score each request once.
    files = keyed.filter("needs_model").select(F.col("request_id").alias("path"), F.col("image").alias("content")) \
        .dropDuplicates(["path"])
    results = with_class(photo_vectors(files, model).withColumnRenamed("vector", "probabilities"), classes) \
        .withColumnRenamed("path", "request_id")
    meta = keyed.select("request_id", "requested_at", "key", "has_image", "needs_model").dropDuplicates(["request_id"])
    out = meta.join(results, "request_id", "left").withColumn(
        "error", F.when(~F.col("has_image"), F.lit("image_missing")).otherwise(F.col("error")))
    return out.select(*OUTPUT_COLUMNS)


def run_prediction_stream(stream: DataFrame, model: Classified, classes: DataFrame, out_root: str, checkpoint: str,
                          available_now: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok = (F.col("upload_name").isNotNull() & (F.col("upload_name") != "") & F.col("image").isNotNull()
                  & (F.length("image") > 0))
            store = batch.filter(ok).withColumn("key", safe_name("upload_name")).filter(F.col("key") != "")
            store.select("key", "request_id", "requested_at", F.col("image").alias("content")) \
                .write.mode("overwrite").parquet(f"{out_root}/images/batch={batch_id}")
            score_uploads(batch, model, classes).write.mode("overwrite") \
                .parquet(f"{out_root}/predictions/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_predictions(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per request: a retry that arrived in a later micro-batch is a copy of the first."""
    return spark.read.option("basePath", f"{out_root}/predictions").parquet(f"{out_root}/predictions/batch=*") \
        .select(*OUTPUT_COLUMNS).dropDuplicates(["request_id"])
