"""Photos scored by saved models: weights come from tables, and nothing is trained here.

A photo's feature vector has 2,082 values: the embedding (2,048, scaled by stored statistics), the colour histogram
(24) and the texture histogram (10). The text vector of the eye's keywords may follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitreo.functions.networks import Layer, PhotoEmbedding, PhotoFeatures, embed, probabilities
from vitreo.functions.png import PngError, decode
from vitreo.operators.embeddings import argmax_index
from vitreo.operators.images import rgb_of_decoded
from vitreo.session import ship_package

VECTOR = T.ArrayType(T.DoubleType())


def saved_layers(units: DataFrame, model: str) -> list[Layer]:
    """The layers of a model from a table of its units. A model is as large as its design, whatever the photos."""
    layers: dict[int, list] = {}
    for row in units.where(F.col("model") == model).orderBy("layer", "unit").collect():
        layers.setdefault(row.layer, []).append(row)
    return [Layer(np.array([u.weights for u in rows], np.float32).T, np.array([u.bias for u in rows], np.float32))
            for rows in layers.values()]


def saved_embedding(units: DataFrame) -> PhotoEmbedding:
    return PhotoEmbedding(partial(embed, layers=saved_layers(units, "cnn")))


def saved_features(units: DataFrame, scaler: DataFrame) -> PhotoFeatures:
    """The feature extractor of a units table and a table of ``(position, mean, deviation)``."""
    rows = scaler.orderBy("position").collect()
    return PhotoFeatures(saved_embedding(units).network, np.array([r["mean"] for r in rows]),
                         np.array([r.deviation for r in rows]))


def photo_vectors(files: DataFrame, model: Callable[[Sequence[np.ndarray]], np.ndarray], batch: int = 16) -> DataFrame:
    """``(path, error, vector)`` of every file: what ``model`` gives for its RGB pixels, or why it can't be read.

    ``files`` has ``path`` and the ``content`` of PNG files, or the decoded pixels that
    ``sources.tables.read_decoded_images`` gives for photos of other kinds. ``batch`` photos are scored together.
    """
    decoded = "data" in files.columns

    def photo(row) -> np.ndarray:
        if not decoded:
            return decode(row.content if row.content is not None else b"")[0]
        if row.error is not None or row.data is None:
            raise ValueError(row.error or "no pixels")
        return rgb_of_decoded(row)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first in range(0, len(rows), batch):
                some, photos = rows.iloc[first:first + batch], {}
                errors: list[str | None] = [None] * len(some)
                for at, row in enumerate(some.itertuples(index=False)):
                    try:
                        photos[at] = photo(row)
                    except (PngError, ValueError, IndexError) as problem:
                        errors[at] = f"{type(problem).__name__}: {problem}"
                vectors = dict(zip(photos, model(list(photos.values())))) if photos else {}
                yield pd.DataFrame({"path": some["path"], "error": errors, "vector": [vectors.get(i) for i in range(len(some))]})

    ship_package(files.sparkSession)
    columns = ["path", "height", "width", "n_channels", "data", "error"] if decoded else ["path", "content"]
    return files.select(*columns).mapInPandas(run, T.StructType([
        T.StructField("path", T.StringType()), T.StructField("error", T.StringType()), T.StructField("vector", VECTOR)]))


def class_probabilities(vectors: str | Column, layers: Sequence[Layer], batch: int = 256) -> Column:
    """Class probabilities of feature vectors; each goes to the classifier in ``layers`` that takes its number of values.

    ``batch`` vectors are scored together, so that no second copy of all that Spark hands over is made.
    """

    @F.pandas_udf(VECTOR)
    def run(rows: pd.Series) -> pd.Series:
        widths, out = rows.map(len, na_action="ignore").to_numpy(), [None] * len(rows)
        for layer in layers:
            fitting = np.flatnonzero(widths == len(layer.weights))
            for own in (fitting[i:i + batch] for i in range(0, len(fitting), batch)):
                for at, chances in zip(own, probabilities(np.stack(rows.iloc[own].to_numpy()), layer)):
                    out[at] = chances
        return pd.Series(out)

    ship_package()
    return run(vectors)


def with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds the index of the largest of ``probabilities`` (the first one on ties) and its name in ``class_names``."""
    names = classes.select(F.col("class_index").cast("int").alias("class_index"), F.col("name").alias("class_name"))
    return rows.withColumn("class_index", argmax_index(F.col("probabilities"))).join(names, "class_index", "left")
