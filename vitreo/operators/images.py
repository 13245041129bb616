"""Image jobs: decode fundus image files and compute pixel features, in Arrow-batched tasks.

Files are decoded where they are read (``mapInPandas`` over the file rows); pixels never
enter a shuffle. Only the path and the bytes go into the Python stage, so every other
column of the file table is pruned before it. Large outputs (224 x 224 x 3 tensors) are
yielded in small batches to keep Arrow buffers bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitreo.functions import pixels
from vitreo.functions.png import PngError, decode, encode
from vitreo.session import ship_package

DECODE_FIELDS = [
    T.StructField("path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("source_channels", T.IntegerType()),
    T.StructField("error", T.StringType()),
]

FEATURES = {
    "color_hist": (T.ArrayType(T.DoubleType()), pixels.color_histogram),
    "texture_hist": (T.ArrayType(T.DoubleType()), pixels.texture_histogram),
    "tensor": (T.ArrayType(T.FloatType()), pixels.cnn_tensor),
    "pixels": (T.ArrayType(T.FloatType()), pixels.pixel_vector),
}
# Output rows per Arrow batch for each feature: tensors are 600 KB per image.
BATCH_ROWS = {"tensor": 16}


def file_name(path: str | Column = "path") -> Column:
    """Last path segment of a file path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def feature_batch(rows: list[dict], schema: T.StructType) -> pa.RecordBatch:
    """Rows as one Arrow batch. Feature vectors are joined as they are in memory, not value by value."""
    kinds = {T.StringType(): pa.string(), T.IntegerType(): pa.int32(), T.FloatType(): pa.float32(), T.DoubleType(): pa.float64()}
    columns = []
    for field in schema.fields:
        values = [row[field.name] for row in rows]
        if isinstance(field.dataType, T.ArrayType):
            known = [v for v in values if v is not None]
            starts = np.cumsum([0] + [0 if v is None else len(v) for v in values])
            missing = np.array([v is None for v in values] + [False])
            columns.append(pa.ListArray.from_arrays(
                pa.array(starts, pa.int32(), mask=missing),
                pa.array(np.concatenate(known) if known else [], kinds[field.dataType.elementType])))
        else:
            columns.append(pa.array(values, kinds[field.dataType]))
    return pa.RecordBatch.from_arrays(columns, schema.fieldNames())


def decode_and_featurise(files: DataFrame, features: tuple[str, ...] = (), decodable_only: bool = False,
                         path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per file: path, height, width, source_channels, error, then the requested features.

    An unreadable file yields a row with ``error`` set (and NULL size and features) instead of
    failing the task. With ``decodable_only`` those rows are dropped.
    """
    schema = T.StructType(DECODE_FIELDS + [T.StructField(f, FEATURES[f][0]) for f in features])
    batch_rows = min([BATCH_ROWS.get(f, 1024) for f in features] or [1024])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                row = {"path": path, "height": None, "width": None, "source_channels": None, "error": None}
                try:
                    rgb, channels = decode(content if content is not None else b"")
                    row.update(height=int(rgb.shape[0]), width=int(rgb.shape[1]), source_channels=channels)
                    for f in features:
                        row[f] = FEATURES[f][1](rgb)
                except (PngError, ValueError, IndexError) as exc:
                    if decodable_only:
                        continue
                    row["error"] = f"{type(exc).__name__}: {exc}"
                    for f in features:
                        row[f] = None
                out.append(row)
                if len(out) >= batch_rows:
                    yield feature_batch(out, schema)
                    out = []
        if out:
            yield feature_batch(out, schema)

    ship_package(files.sparkSession)
    src = files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    return src.mapInArrow(run, schema)


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of files with byte-identical content (two or more files), paths sorted.

    Files are grouped by (SHA-256, length), so the shuffle carries digests and paths and, per
    group and mapper, only the smallest and largest content, which are compared to prove the
    bytes equal.
    A group whose contents differ (a digest collision) is regrouped by the bytes themselves.
    """
    keyed = files.select("path", "length", F.sha2(F.col("content"), 256).alias("digest"), "content")
    groups = keyed.groupBy("digest", F.length("content").alias("n")).agg(
        F.count(F.lit(1)).alias("file_count"), F.sort_array(F.collect_list("path")).alias("paths"),
        (F.min("content") == F.max("content")).alias("same"))
    clean = groups.filter(F.col("same") & (F.col("file_count") >= 2))
    clashes = groups.filter(~F.col("same")).select("digest")
    exact = keyed.join(clashes, "digest", "left_semi").groupBy("content").agg(
        F.count(F.lit(1)).alias("file_count"), F.sort_array(F.collect_list("path")).alias("paths"),
        F.length(F.first("content")).alias("n")).filter(F.col("file_count") >= 2)
    out = clean.select("paths", "file_count", "n").unionByName(exact.select("paths", "file_count", "n"))
    return out.select(F.col("paths")[0].alias("first_path"), "paths", "file_count",
                      F.col("n").cast("long").alias("length"))


def catalog_reconciliation(files: DataFrame, exams: DataFrame) -> DataFrame:
    """File names only exam rows name ('no_image') or only files have ('no_exam').

    A union and one aggregation instead of a full outer join: repeated names collapse in the
    map-side partial aggregate before the shuffle.
    """
    names = files.select(file_name("path").alias("filename"), F.lit(1).alias("img"), F.lit(0).alias("exam")) \
        .unionByName(exams.filter(F.col("filename").isNotNull())
                     .select("filename", F.lit(0).alias("img"), F.lit(1).alias("exam")))
    seen = names.groupBy("filename").agg(F.max("img").alias("img"), F.max("exam").alias("exam"))
    return seen.filter(F.col("img") != F.col("exam")).select(
        "filename", F.when(F.col("exam") == 1, "no_image").otherwise("no_exam").alias("problem"))


# Augmentations: geometric copies that keep the pixel values of the photo.
AUGMENTATIONS = {
    "hflip": lambda a: a[:, ::-1],
    "vflip": lambda a: a[::-1],
    "rot90": lambda a: np.rot90(a, 1),
    "rot180": lambda a: np.rot90(a, 2),
    "rot270": lambda a: np.rot90(a, 3),
}


def augment(files: DataFrame, ops: tuple[str, ...] = tuple(AUGMENTATIONS)) -> DataFrame:
    """Transformed copies of every decodable image: (path, augmentation, height, width, content PNG)."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("augmentation", T.StringType()),
                           T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                           T.StructField("content", T.BinaryType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rgb, _ = decode(content if content is not None else b"")
                except (PngError, ValueError, IndexError):
                    continue
                for op in ops:
                    img = np.ascontiguousarray(AUGMENTATIONS[op](rgb))
                    out.append({"path": path, "augmentation": op, "height": img.shape[0],
                                "width": img.shape[1], "content": encode(img)})
            yield pd.DataFrame(out, columns=schema.fieldNames())

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(run, schema)


def rgb_of_decoded(row) -> np.ndarray:
    """RGB pixels of a row whose ``data`` holds them as grey or as B, G, R and perhaps alpha."""
    pix = np.frombuffer(row.data, dtype=np.uint8).reshape(row.height, row.width, row.n_channels)
    return np.repeat(pix, 3, axis=2) if row.n_channels == 1 else np.ascontiguousarray(pix[:, :, 2::-1])


def features_from_decoded(images: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Pixel features of images already decoded by Spark's image source (no PNG decoding in Python).

    ``images`` has path, height, width, n_channels and data (B, G, R[, A] bytes) as
    ``sources.tables.read_decoded_images`` returns them; rows with an error keep NULL features.
    """
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
                           T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()),
                           T.StructField("error", T.StringType())]
                          + [T.StructField(f, FEATURES[f][0]) for f in features])
    batch_rows = min([BATCH_ROWS.get(f, 1024) for f in features] or [1024])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for batch in batches:
            for row in batch.to_pandas(integer_object_nulls=True).itertuples(index=False):
                item = {"path": row.path, "height": row.height, "width": row.width,
                        "n_channels": row.n_channels, "error": row.error}
                rgb = None
                if row.error is None and row.data is not None:
                    rgb = rgb_of_decoded(row)
                for f in features:
                    item[f] = FEATURES[f][1](rgb) if rgb is not None else None
                out.append(item)
                if len(out) >= batch_rows:
                    yield feature_batch(out, schema)
                    out = []
        if out:
            yield feature_batch(out, schema)

    ship_package(images.sparkSession)
    return images.select("path", "height", "width", "n_channels", "data", "error").mapInArrow(run, schema)

