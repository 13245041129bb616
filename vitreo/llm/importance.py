"""Choosing documents that resemble a target collection, by importance weights and seeded noise.

Texts become bags of hashed word runs. A bucket's gain says how much more often the target texts
use it than the corpus, and a document's weight is the mean gain of its features. Adding
Gumbel noise to the weights and taking the highest sums draws documents with odds that follow the
weights. Corpora repeat many lines, so texts are cut at newlines first: the features of each distinct line are
worked out once and counted as often as the line occurs. Word runs that cross a newline are added by document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitreo.llm.tasks import map_batches
from vitreo.session import run_dir

find_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def word_runs(text: str, longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words. A-Z become small letters; other letters stay as they are."""
    words = find_words(text.encode().lower())
    return words + [b" ".join(words[at:at + n]) for n in range(2, longest + 1) for at in range(len(words) - n + 1)]


def crossing_runs(text: str, longest: int) -> list[bytes]:
    """The runs of 2 to ``longest`` words that begin on one line and end on a later one."""
    words, lines = [], []
    for number, line in enumerate(text.encode().lower().split(b"\n")):
        words += (found := find_words(line))
        lines += [number] * len(found)
    return [b" ".join(words[at:at + n]) for n in range(2, longest + 1) for at in range(len(words) - n + 1)
            if lines[at] < lines[at + n - 1]]


def with_features(rows: DataFrame, longest: int, buckets: int, crossing: bool = False) -> DataFrame:
    """Puts the number of words and the buckets of the word runs in the place of ``text``, the last column."""
    runs, names = crossing_runs if crossing else word_runs, [*rows.columns[:-1], "n_words", "features"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                found.append([zlib.crc32(r) % buckets for r in runs(text, longest)])
                counts.append(0 if crossing else len(found[-1]) if longest == 1 else len(word_runs(text, 1)))
            yield pa.record_batch([*batch.columns[:-1], pa.array(counts, pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                                  names)

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return map_batches(rows, run, kinds + "n_words int, features array<int>")


def worded_lines(texts: DataFrame, *others: str) -> DataFrame:
    """``others`` of the columns and the lines of each ``text`` that have a word."""
    return texts.select(*others, F.explode(F.split("text", "\n")).alias("text")).where(
        F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))


def distinct_lines(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``(line, times, n_words, features)`` of every distinct line that has a word; ``line`` is a digest."""
    lines = worded_lines(texts).groupBy("text").agg(F.count("*").alias("times"))
    return with_features(lines.select(F.unhex(F.md5("text")).alias("line"), "times", "text"), longest, buckets)


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in rows of ``(times, features)``."""
    rows = rows.select("times", F.explode("features").alias("bucket")).groupBy("bucket").agg(F.sum("times")).collect()
    counts = np.zeros(buckets)
    counts[[r[0] for r in rows]] = [r[1] for r in rows]
    return counts


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_words, n_features, weight)``: how much more each document is like ``target`` than its own corpus.

    The weight is 1,000 times the mean log ratio of its features' shares, rounded down; one is added to the
    count of every one of the ``buckets``. A NULL or wordless text has no features and weight 0. Rows that share an
    id, NULL included, count as parts of one document. Only the bucket counts reach Spark's driver.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    folder = run_dir(docs.sparkSession, "importance")
    distinct_lines(texts, longest, buckets).write.parquet(folder)
    lines = docs.sparkSession.read.parquet(folder)

    def all_counts(texts: DataFrame, lines: DataFrame) -> np.ndarray:
        counts = bucket_counts(lines, buckets)
        if longest > 1:
            crossing = with_features(texts.select(F.lit(1).alias("times"), "text"), longest, buckets, crossing=True)
            counts += bucket_counts(crossing, buckets)
        return counts

    aims = target.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    corpus, wanted = all_counts(texts, lines), all_counts(aims, distinct_lines(aims, longest, buckets))
    gains = F.lit(np.floor(1000 * np.log((wanted + 1) * (corpus.sum() + buckets)
                                         / ((corpus + 1) * (wanted.sum() + buckets)))).astype(np.int64))

    def summed(found: Column) -> list[Column]:
        gain = F.aggregate(found, F.lit(0).cast("long"), lambda total, bucket: total + gains[bucket])
        return [F.size(found).cast("long").alias("n_features"), gain.alias("gain")]

    # A very common line makes one key of this join large; adaptive execution splits such keys.
    places = worded_lines(texts, "id").select("id", F.unhex(F.md5("text")).alias("line"))
    parts = places.join(lines.select("line", "n_words", *summed(F.col("features"))), "line").drop("line")
    if longest > 1:
        crossing = with_features(texts, longest, buckets, crossing=True)
        parts = parts.unionByName(crossing.select("id", "n_words", *summed(F.col("features"))))
    none = texts.select("id", F.lit(0).alias("n_words"), *(F.lit(0).cast("long").alias(c) for c in ("n_features", "gain")))
    sums = parts.unionByName(none).groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_words", "n_features", "gain")))
    # ``div`` rounds towards zero, so the remainder goes first.
    return sums.select(F.col("id").alias(id_column), "n_words", "n_features", F.coalesce(
        F.expr("(gain - pmod(gain, n_features)) div nullif(n_features, 0)"), F.lit(0)).alias("weight"))


def draw(weighted: DataFrame, percent: int, seed: int = 2024, least_words: int = 20, id_column: str = "doc_id") -> DataFrame:
    """Adds ``score`` (weight plus seeded Gumbel noise) and ``rank``, from 1 for the highest, to the drawn rows.

    Drawn are ``percent`` of the documents with ``least_words`` words or more, rounded down, ties to smaller ids; the others'
    rank is NULL. The noise depends on ``seed`` and the id alone.
    """
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256),
                                 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((uniform + 0.5) / 4294967296.0)))
    scored = weighted.withColumns({"score": F.col("weight") + noise, "able": F.col("n_words") >= least_words}).checkpoint()
    # Scores are whole numbers within some ten thousands, so their table stays small whatever the corpus.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = scored.where("able").groupBy("score").agg(F.count("*").alias("rows")).select(
        "score", F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("higher"))
    drawn = scored.where("able").count() * percent // 100
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score", "able").orderBy(id_column))
    return (scored.join(F.broadcast(scores), "score", "left")
            .withColumn("rank", place.cast("long"))
            .withColumn("rank", F.when(F.col("able") & (F.col("rank") <= drawn), F.col("rank")))
            .select(*weighted.columns, "score", "rank"))
