"""Jobs over stored CNN embeddings: validation, scaling, stand-in classes, similarity and clusters."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vitreo.operators.intake import reasons
from vitreo.session import ship_package

WIDTH = 128


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def usable(e: Column, width: int = WIDTH) -> Column:
    """Exactly ``width`` values, all finite."""
    return F.coalesce((F.size(e) == width) & F.forall(e, is_finite), F.lit(False))


def norm(e: Column) -> Column:
    return F.sqrt(F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, v: acc + v)


def class_of(label: Column, classes: list[str]) -> Column:
    """The class name a graded label means, matched trimmed and without case; NULL if none."""
    mapping = F.create_map(*[x for name in classes for x in (F.lit(name.lower()), F.lit(name))])
    return F.when(label.isNotNull(), mapping[F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))])


def validate_embeddings(emb: DataFrame, classes: list[str], width: int = WIDTH) -> DataFrame:
    e = F.col("embedding")
    label = F.col("class_label")
    errs = reasons(
        (e.isNull(), "embedding_missing"),
        (e.isNotNull() & (F.size(e) != width), "wrong_width"),
        (F.exists(e, lambda x: ~is_finite(x)), "not_finite"),
        (F.exists(e, lambda x: x < 0), "negative_value"),
        (label.isNotNull() & ~label.isin(*classes), "class_unknown"))
    return emb.withColumn("reasons", errs).withColumn("valid", F.size("reasons") == 0)


def class_distribution(emb: DataFrame, classes: list[str]) -> DataFrame:
    """Rows and files per class, plus 'ungraded' (NULL label) and 'unknown'; one row per class always."""
    cls = F.when(F.col("class_label").isNull(), F.lit("ungraded")).otherwise(
        F.coalesce(class_of(F.col("class_label"), classes), F.lit("unknown")))
    counts = emb.withColumn("class_name", cls).groupBy("class_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("filename").alias("files"))
    names = [*classes, "ungraded", "unknown"]
    spine = emb.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], "_pos int, class_name string")
    return (spine.join(F.broadcast(counts), "class_name", "left")
            .select("class_name", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("files", F.lit(0)).alias("files"), "_pos").orderBy("_pos").drop("_pos"))


def fit_length(e: Column, n: int) -> Column:
    """First ``n`` values, or the values followed by zeros up to ``n``; NULL stays NULL."""
    padded = F.concat(e, F.array_repeat(F.lit(0.0).cast("float"), F.lit(n)))
    return F.when(e.isNotNull(), F.slice(padded, 1, n))


def fit_scaler(emb: DataFrame, group: str = "model_version", width: int = WIDTH) -> DataFrame:
    """Per group and position: mean and sample standard deviation over usable rows.

    One aggregation with MLlib's Summarizer (partial aggregation of vectors), no explode.
    """
    rows = emb.filter(usable(F.col("embedding"), width)).select(
        group, array_to_vector("embedding").alias("v"))
    stats = rows.groupBy(group).agg(Summarizer.metrics("mean", "std").summary(F.col("v")).alias("s"))
    return stats.select(group, vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("std"))


def apply_scaler(emb: DataFrame, stats: DataFrame, group: str = "model_version", width: int = WIDTH) -> DataFrame:
    """Add ``scaled``: (value - mean) / sd per position, 0.0 where sd is 0 or undefined; NULL if unusable."""
    joined = emb.join(F.broadcast(stats), group, "left")
    z = F.zip_with(F.zip_with(F.col("embedding"), F.col("mean"), lambda x, m: F.struct(x.alias("x"), m.alias("m"))),
                   F.col("std"),
                   lambda xm, s: F.when(s.isNull() | F.isnan(s) | (s == 0), F.lit(0.0))
                   .otherwise((xm["x"].cast("double") - xm["m"]) / s))
    return joined.withColumn("scaled", F.when(usable(F.col("embedding"), width) & F.col("mean").isNotNull(), z)) \
        .drop("mean", "std")


def stand_in_probabilities(e: Column) -> Column:
    """The first six values divided by their sum; NULL if fewer than six, NaN among them or zero sum."""
    six = F.slice(e, 1, 6)
    total = F.aggregate(six, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    ok = (F.size(e) >= 6) & ~F.exists(six, lambda x: F.isnan(x)) & (total != 0)
    return F.when(F.coalesce(ok, F.lit(False)), F.transform(six, lambda x: x.cast("double") / total))


def argmax_index(p: Column) -> Column:
    """0-based position of the largest value, the first one on ties."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def class_name_at(index: Column, classes: list[str]) -> Column:
    return F.when(index.isNotNull(), F.get(F.array(*[F.lit(c) for c in classes]), index))


def class_metrics(pairs: DataFrame, classes: list[str]) -> DataFrame:
    """Per class: support, predicted, correct, precision, recall, F1; overall accuracy. One pass.

    ``pairs`` has integer ``truth`` and ``pred`` class indexes (rows with NULLs are dropped).
    """
    rows = pairs.filter(F.col("truth").isNotNull() & F.col("pred").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("truth") == F.col("pred")).alias("ok")]
    for i in range(len(classes)):
        aggs += [F.count_if(F.col("truth") == i).alias(f"s{i}"), F.count_if(F.col("pred") == i).alias(f"p{i}"),
                 F.count_if((F.col("truth") == i) & (F.col("pred") == i)).alias(f"c{i}")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', s{i}, p{i}, c{i}" for i, c in enumerate(classes))
    long = wide.selectExpr("n", "ok", f"stack({len(classes)}, {stack}) as (class_name, support, predicted, correct)")
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    out = long.withColumns({"precision": precision, "recall": recall})
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).withColumn("accuracy", F.when(F.col("n") > 0, F.col("ok") / F.col("n"))) \
        .select("class_name", "support", "predicted", "correct", "precision", "recall", "f1", "accuracy")


# ---- near-duplicate search: banded p-stable LSH on unit vectors -------------------------------

SKETCH_WORDS = 4  # a sketch is 256 bits, in words of 64


def _band_hasher(width: int, bands: int, rows_per_band: int, bucket: float, seed: int):
    """Per vector: its ``bands`` hash keys, then the words of its sketch (on which side of random planes it lies)."""
    rng = np.random.default_rng(seed)
    proj = rng.standard_normal((width, bands * rows_per_band))
    offset = rng.uniform(0, bucket, bands * rows_per_band)
    mix = rng.integers(1, 2 ** 31 - 1, rows_per_band, dtype=np.int64)
    planes = rng.standard_normal((width, 64 * SKETCH_WORDS))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def band_hashes(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        cells = np.floor((x @ proj + offset) / bucket).astype(np.int64).reshape(len(x), bands, rows_per_band)
        keys = (cells * mix).sum(axis=2) * 1000003 + np.arange(bands)
        sketch = np.packbits(x @ planes > 0, axis=1).view(np.int64)
        return pd.Series(list(np.hstack([keys, sketch])))

    return band_hashes


def alike_candidates(rows: DataFrame, threshold: float = 0.98, bands: int = 20, rows_per_band: int = 8,
                     bucket: float = 0.8, seed: int = 7, width: int = WIDTH) -> DataFrame:
    """``(model_version, filename_a, filename_b)``: pairs of one version that share a hash key and have like sketches.

    Unrelated embeddings seldom share a key, but the number of such pairs grows with the square of the
    table. So every key travels with a 256-bit sketch, and a pair is dropped where it is found if its
    sketches differ in more bits than those of similar vectors (five standard deviations above their mean).
    """
    ship_package(rows.sparkSession)
    hasher = _band_hasher(width, bands, rows_per_band, bucket, seed)
    hashed = rows.select("model_version", "filename", hasher(F.col("embedding")).alias("hashes"))
    keyed = hashed.select("model_version", "filename", F.explode(F.slice("hashes", 1, bands)).alias("band_key"),
                          *[F.col("hashes")[bands + i].alias(f"sketch_{i}") for i in range(SKETCH_WORDS)])
    bits, share = 64 * SKETCH_WORDS, np.arccos(np.clip(threshold, -1, 1)) / np.pi
    most = float(bits * share + 5 * np.sqrt(bits * share * (1 - share)) + 1)
    differing = sum(F.bit_count(F.col(f"a.sketch_{i}").bitwiseXOR(F.col(f"b.sketch_{i}"))) for i in range(SKETCH_WORDS))
    a, b = keyed.alias("a"), keyed.alias("b")
    return (a.join(b, (F.col("a.model_version") == F.col("b.model_version"))
                   & (F.col("a.band_key") == F.col("b.band_key"))
                   & (F.col("a.filename") < F.col("b.filename")) & (differing <= most))
            .select(F.col("a.model_version").alias("model_version"), F.col("a.filename").alias("filename_a"),
                    F.col("b.filename").alias("filename_b")).distinct())


def near_duplicate_pairs(emb: DataFrame, threshold: float = 0.98, bands: int = 20, rows_per_band: int = 8,
                         bucket: float = 0.8, seed: int = 7, width: int = WIDTH) -> DataFrame:
    """Pairs of images of one model version with cosine similarity >= ``threshold``.

    Each unit-normalised embedding gets ``bands`` hash keys, each the cell of ``rows_per_band``
    random projections. With the defaults a pair at cosine 0.98 shares a key in some band with
    probability about 0.97. Candidates with like sketches are then checked exactly.
    """
    rows = emb.filter(usable(F.col("embedding"), width) & (norm(F.col("embedding")) > 0)) \
        .select("model_version", "filename", "embedding")
    cand = alike_candidates(rows, threshold, bands, rows_per_band, bucket, seed, width)
    va = rows.select("model_version", F.col("filename").alias("filename_a"), F.col("embedding").alias("ea"))
    vb = rows.select("model_version", F.col("filename").alias("filename_b"), F.col("embedding").alias("eb"))
    scored = cand.join(va, ["model_version", "filename_a"]).join(vb, ["model_version", "filename_b"])
    sim = dot(F.col("ea"), F.col("eb")) / (norm(F.col("ea")) * norm(F.col("eb")))
    return scored.withColumn("similarity", sim).filter(F.col("similarity") >= threshold).select(
        "model_version", "filename_a", "filename_b", "similarity")


# ---- exact top-k similar images, blocked so no task holds all pairs -------------------------------

def top_k_similar(queries: DataFrame, corpus: DataFrame, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """For each query, the ``k`` corpus rows of its class with the highest cosine similarity.

    Inputs have (filename, cls, embedding). Both sides are cut into blocks of about
    ``block_rows`` rows per class; each (class, query block, corpus block) cell is scored in one
    task with a NumPy matrix product and yields only its best ``k`` per query (ties by
    filename). The final top-k per query is taken over those few candidates. The work is
    exact, and neither a task nor the shuffle ever holds all query-corpus pairs.
    """
    spark = queries.sparkSession
    ship_package(spark)
    q_counts = {r["cls"]: r["n"] for r in queries.groupBy("cls").agg(F.count(F.lit(1)).alias("n")).collect()}
    c_counts = {r["cls"]: r["n"] for r in corpus.groupBy("cls").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocks = [(cls, max(1, -(-q_counts[cls] // block_rows)), max(1, -(-c_counts.get(cls, 0) // block_rows)))
              for cls in q_counts if c_counts.get(cls)]
    if not blocks:
        return spark.createDataFrame([], "query_filename string, rank int, match_filename string, similarity double")
    plan = spark.createDataFrame(blocks, "cls int, nq int, nc int")
    # Block numbers are ints on both sides: keys of different types go to different tasks and never meet.
    q = (queries.join(F.broadcast(plan), "cls")
         .withColumn("qb", F.pmod(F.xxhash64("filename"), F.col("nq")).cast("int"))
         .withColumn("cb", F.explode(F.sequence(F.lit(0), F.col("nc") - 1)))
         .select("cls", "qb", "cb", F.col("filename").alias("name"), F.col("embedding").alias("vec")))
    c = (corpus.join(F.broadcast(plan), "cls")
         .withColumn("cb", F.pmod(F.xxhash64("filename"), F.col("nc")).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("nq") - 1)))
         .select("cls", "qb", "cb", F.col("filename").alias("name"), F.col("embedding").alias("vec")))

    def unit_vectors(rows: pa.Table) -> np.ndarray:
        x = np.stack(rows["vec"].to_numpy()).astype(np.float64)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def best_in_cell(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(others):
            sims, names = unit_vectors(some) @ unit_vectors(others).T, others["name"].to_numpy()
            kk = min(k, len(others))
            for name, row in zip(some["name"].to_pylist(), sims):
                idx = np.nonzero(row >= np.partition(row, -kk)[-kk])[0]
                best = idx[np.lexsort((names[idx], -row[idx]))[:kk]]
                found += zip([name] * kk, names[best], row[best].tolist())
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({c: pa.array(values, kind) for c, values, kind in zip(
            ("query_filename", "match_filename", "similarity"), columns, (pa.string(), pa.string(), pa.float64()))})

    cand = q.groupBy("cls", "qb", "cb").cogroup(c.groupBy("cls", "qb", "cb")).applyInArrow(
        best_in_cell, "query_filename string, match_filename string, similarity double")
    w = Window.partitionBy("query_filename").orderBy(F.col("similarity").desc(), F.col("match_filename"))
    ranked = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_filename", F.col("rank").cast("int"), "match_filename", "similarity")


# ---- clusters ---------------------------------------------------------------------------------

def kmeans_clusters(rows: DataFrame, k: int = 6, max_iter: int = 20, seed: int = 11) -> DataFrame:
    """k-means (Euclidean) over ``embedding``: (filename, cluster, distance to its centre).

    Refinement stops when the centres stop moving (assignments then stop changing) or after
    ``max_iter`` rounds. The k centres are a fixed-size table joined back by broadcast.
    """
    data = rows.select("filename", array_to_vector("embedding").alias("features")).cache()
    model = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(data)
    centres = rows.sparkSession.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>")
    assigned = model.transform(data).select("filename", F.col("cluster").cast("int"),
                                            vector_to_array("features").alias("x"))
    diff = F.zip_with(F.col("x"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    out = assigned.join(F.broadcast(centres), "cluster").select(
        "filename", "cluster", F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("distance"))
    return out
