"""The prediction jobs: photos -> features -> class, with the saved models of a data folder.

Each is a function of ``(spark, data_dir)``. The embedding network and the classifiers come from ``model_units``,
the scaling from ``embedding_scaler`` and the text vectors from ``word_vectors``; no job trains anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.functions.networks import Classified, PhotoPixels
from vitreo.operators import image_models as IMM
from vitreo.operators import keywords as K
from vitreo.operators.images import file_name
from vitreo.session import run_dir
from vitreo.sources.tables import read_table, table_path


def saved_classifier(spark: SparkSession, data_dir: str) -> Classified:
    """Photos -> class probabilities, by the saved image-only model."""
    units = read_table(spark, data_dir, "model_units")
    features = IMM.saved_features(units, read_table(spark, data_dir, "embedding_scaler"))
    return Classified(features, *IMM.saved_layers(units, "image"))


def image_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled 2,048-value embedding of every readable photo."""
    model = IMM.saved_embedding(read_table(spark, data_dir, "model_units"))
    found = IMM.photo_vectors(read_table(spark, data_dir, "fundus_images"), model)
    return found.where("error IS NULL").select("path", F.col("vector").alias("embedding"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    model = IMM.saved_features(read_table(spark, data_dir, "model_units"), read_table(spark, data_dir, "embedding_scaler"))
    found = IMM.photo_vectors(read_table(spark, data_dir, "fundus_images"), model)
    return found.where("error IS NULL").select("path", F.col("vector").alias("features"))


def _text_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text vector of each photo's latest exam row, where the saved vocabulary knows a term of its keywords."""
    photos = read_table(spark, data_dir, "fundus_images").select(file_name("path").alias("filename"))
    return K.file_text_vectors(photos, read_table(spark, data_dir, "exam_records"), read_table(spark, data_dir, "word_vectors"))


def image_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feature vector of every readable photo: embedding, colour, texture, then text where known."""
    rows = _features(spark, data_dir).withColumn("filename", file_name("path"))
    rows = rows.join(_text_by_file(spark, data_dir), "filename", "left")
    has_text = F.col("text_vector").isNotNull()
    return rows.select("path", "filename", has_text.alias("has_text"), F.when(
        has_text, F.concat("features", "text_vector")).otherwise(F.col("features")).alias("features"))


def classify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every photo's feature vector, by the image-only model."""
    layers = IMM.saved_layers(read_table(spark, data_dir, "model_units"), "image")
    rows = _features(spark, data_dir).withColumn("probabilities", IMM.class_probabilities("features", layers))
    return IMM.with_class(rows, read_table(spark, data_dir, "class_names")).select(
        "path", "probabilities", "class_index", "class_name")


def route_text_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photos with a text vector scored by the image-plus-text model, all others by the image-only model."""
    units = read_table(spark, data_dir, "model_units")
    layers = IMM.saved_layers(units, "image") + IMM.saved_layers(units, "image_text")
    rows = image_feature_vectors(spark, data_dir).withColumn("probabilities", IMM.class_probabilities("features", layers))
    return IMM.with_class(rows, read_table(spark, data_dir, "class_names")).select(
        "path", F.when(F.col("has_text"), "image_text").otherwise("image_only").alias("model"), "probabilities",
        "class_index", "class_name")


def predict_photos(files: DataFrame, model: Classified, classes: DataFrame) -> DataFrame:
    """One row per file: its class and probabilities, or the error that kept it from being read."""
    found = IMM.photo_vectors(files, model).withColumnRenamed("vector", "probabilities")
    return IMM.with_class(found, classes).select("path", "class_index", "class_name", "probabilities", "error")


def image_batch_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every photo in the folder; unreadable files become error rows."""
    return predict_photos(read_table(spark, data_dir, "fundus_images"), saved_classifier(spark, data_dir),
                          read_table(spark, data_dir, "class_names"))


def raw_pixel_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-pixel path: 48 x 48 RGB pixels, cut to as many values as the image-only model takes, classified and named."""
    (layer,) = IMM.saved_layers(read_table(spark, data_dir, "model_units"), "image")
    model = Classified(PhotoPixels(len(layer.weights)), layer)
    found = predict_photos(read_table(spark, data_dir, "fundus_images"), model, read_table(spark, data_dir, "class_names"))
    return found.where("error IS NULL").select("path", "probabilities", "class_index", "class_name")


def prediction_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Score prediction uploads as they arrive: store each image, emit class, probabilities or error."""
    from vitreo.streaming import prediction_streams as PS

    root = work or run_dir(spark, "prediction_stream")
    stream = PS.prediction_request_stream(spark, table_path(data_dir, "prediction_requests"))
    q = PS.run_prediction_stream(stream, saved_classifier(spark, data_dir), read_table(spark, data_dir, "class_names"),
                                 f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return PS.read_predictions(spark, f"{root}/out")
