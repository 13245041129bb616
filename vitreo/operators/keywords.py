"""Diagnostic keyword text: phrases, term weights and learned word vectors.

Keyword cells join phrases with ',' or the full-width comma U+FF0C. Repeated texts are
collapsed before any per-term work, so a hot text ('normal fundus') costs one row, not one
per exam.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitreo.functions.cohort import own_keywords
from vitreo.operators.cohort import CODES, DX, latest_per_key
from vitreo.session import shared_dir, ship_package

PHRASE_SEPARATORS = "[,，]"
TERM_SEPARATORS = r"[^\p{L}\p{Nd}]+"
_OUTER_WS = r"(?U)^\s+|\s+$"


def phrases(text: str | Column) -> Column:
    """Distinct phrases of a keyword cell: split at either comma, trimmed, lower-cased, empties dropped."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.transform(F.split(c, PHRASE_SEPARATORS), lambda p: F.lower(F.regexp_replace(p, _OUTER_WS, "")))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def terms(text: str | Column) -> Column:
    """Lower-cased terms: the text split at every character that is not a letter or digit."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(c), TERM_SEPARATORS), lambda t: t != "")


def keyword_frequencies(rows: DataFrame) -> DataFrame:
    """Per phrase: exam rows containing it and distinct non-NULL patient ids among them.

    ``rows`` has ``id`` and ``keywords`` (the row's own-eye keyword text).
    """
    exploded = rows.select("id", F.explode(phrases("keywords")).alias("phrase"))
    return exploded.groupBy("phrase").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("patients"))


def top_keywords_by_label(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent phrases among each flag's positive rows (ties by phrase).

    The rank filter is planned as a window group limit, which keeps only the top ``k`` per
    label on every partition before the rows are shuffled to their label.
    """
    tags = F.array(*[F.when(F.col(dx) == 1, F.lit(code)) for dx, code in zip(DX, CODES)])
    labelled = rows.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("label"),
                           phrases("keywords").alias("ph"))
    counts = labelled.select("label", F.explode("ph").alias("phrase")).groupBy("label", "phrase").agg(
        F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("label").orderBy(F.col("rows").desc(), F.col("phrase"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int"), "phrase", "rows")


def keyword_tfidf(rows: DataFrame) -> DataFrame:
    """TF-IDF of each distinct keyword text's terms over the documents (rows with keywords).

    idf = ln((N + 1) / (df + 1)) with N documents and df documents containing the term.
    """
    texts = rows.filter(F.col("keywords").isNotNull()).groupBy("keywords").agg(F.count(F.lit(1)).alias("docs"))
    # N is one row: joined on a constant key (a one-row broadcast), so the plan stays one job.
    n_docs = texts.agg(F.sum("docs").alias("n_docs")).withColumn("_k", F.lit(0))
    tf = texts.select("keywords", "docs", F.explode(terms("keywords")).alias("term")).groupBy(
        "keywords", "docs", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.sum("docs").alias("df"))
    out = tf.join(df, "term").withColumn("_k", F.lit(0)).join(F.broadcast(n_docs), "_k") \
        .withColumn("idf", F.log((F.col("n_docs") + 1) / (F.col("df") + 1)))
    return out.select("keywords", "term", F.col("tf").cast("long"), F.col("df").cast("long"), "idf",
                      (F.col("tf") * F.col("idf")).alias("tfidf"))


def word_pairs(texts: DataFrame, reach: int) -> DataFrame:
    """``(term, other, times)``: how often two terms stand at most ``reach`` places apart; both orders are listed.

    ``texts`` has ``tokens`` and ``rows``, the number of sentences with these tokens. A term is its own neighbour, so that
    terms which often stand together become alike themselves, besides having like neighbours.
    """
    pieces = F.transform("tokens", lambda t, i: F.struct(t.alias("term"), F.slice(
        "tokens", F.greatest(i + 1 - reach, F.lit(1)), F.least(i, F.lit(reach)) + reach + 1).alias("others")))
    return (texts.select("rows", F.explode(pieces).alias("p")).select("rows", "p.term", F.explode("p.others").alias("other"))
            .groupBy("term", "other").agg(F.sum("rows").alias("times")))


def multiply(gains: DataFrame, factors: DataFrame) -> DataFrame:
    """``(term, vector)``: for each term the sum of its neighbours' vectors, each times the pair's ``gain``."""
    return gains.join(factors.select(F.col("term").alias("other"), "vector"), "other").groupBy("term").agg(
        Summarizer.sum(F.col("vector"), F.col("gain")).alias("vector"))


def orthonormal(factors: DataFrame, size: int) -> DataFrame:
    """The vectors changed so that their ``size`` columns have length 1 and are at right angles.

    Only the columns' products with each other, ``size`` times ``size`` numbers, reach Spark's driver.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["vector"].to_numpy())
            yield pd.DataFrame({"products": [(x.T @ x).ravel()]})

    ship_package(factors.sparkSession)
    arrays = factors.select("term", vector_to_array("vector").alias("vector"))
    found = arrays.select("vector").mapInPandas(products, "products array<double>").agg(
        Summarizer.sum(array_to_vector("products"))).first()[0]
    lengths, directions = np.linalg.eigh(found.toArray().reshape(size, size))
    usable = lengths > lengths.max() * 1e-10  # a small vocabulary has fewer directions than columns
    turn = np.where(usable, directions / np.sqrt(np.where(usable, lengths, 1)), 0)

    def turned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(vector=list(np.stack(batch["vector"].to_numpy()) @ turn))

    return arrays.mapInPandas(turned, "term string, vector array<double>").select("term", array_to_vector("vector").alias("vector"))


def fit_word_vectors(rows: DataFrame, vector_size: int = 100, min_count: int = 5, seed: int = 42, reach: int = 5,
                     rounds: int = 3) -> DataFrame:
    """``(term, occurrences, vector)`` of every term of the keyword sentences that occurs ``min_count`` times.

    Counts of neighbouring terms become positive pointwise mutual information: how much more often two
    terms meet than by chance. That table is factorised from random signs: each of the ``rounds`` multiplies it with
    them and brings them closer to its main directions, and the vectors are its coordinates along these. Every
    round is a join and a sum, whose tasks follow the data. Equal sentences are counted as one row first.
    """
    texts = rows.where("keywords IS NOT NULL").groupBy("keywords").agg(F.count("*").alias("rows")).select(
        terms("keywords").alias("tokens"), "rows")
    known = texts.select(F.explode("tokens").alias("term"), "rows").groupBy("term").agg(
        F.sum("rows").alias("occurrences")).where(F.col("occurrences") >= min_count).checkpoint()
    pairs = word_pairs(texts, reach).join(known.select("term"), "term").join(
        known.select(F.col("term").alias("other")), "other").checkpoint()
    sums = pairs.groupBy("term").agg(F.sum("times").alias("all_times"))
    every = float(pairs.agg(F.sum("times")).first()[0] or 0)
    gain = F.log(F.col("times") * every / F.col("all_times") / F.col("other_times"))
    gains = pairs.join(sums, "term").join(
        sums.select(F.col("term").alias("other"), F.col("all_times").alias("other_times")), "other").select(
        "term", "other", gain.alias("gain")).where("gain > 0").checkpoint()
    none = F.array_repeat(F.lit(0.0), vector_size)  # for a term that meets all others as often as by chance
    if gains.isEmpty():
        return known.withColumn("vector", none)
    signs = F.transform(F.sequence(F.lit(1), F.lit(vector_size)), lambda i: F.pmod(
        F.xxhash64(F.lit(seed), F.col("term"), i), F.lit(2)) * 2.0 - 1)
    vectors = known.select("term", array_to_vector(signs).alias("vector"))
    for _ in range(rounds):
        vectors = orthonormal(multiply(gains, vectors).checkpoint(), vector_size)
    vectors = multiply(gains, vectors)
    return known.join(vectors, "term", "left").select(
        "term", "occurrences", F.coalesce(vector_to_array("vector"), none).alias("vector"))


def text_vectors(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Mean of the in-vocabulary term vectors of each distinct keyword text (NULL when none is known).

    ``texts`` has a ``keywords`` column and ``words`` a ``vector`` array for each ``term``; the result has one row
    per distinct text.
    """
    distinct = texts.filter(F.col("keywords").isNotNull()).select("keywords").distinct()
    vocab = words.select("term", array_to_vector("vector").alias("vector"))
    tokens = distinct.select("keywords", F.explode(terms("keywords")).alias("term"))
    known = tokens.join(vocab, "term")
    means = known.groupBy("keywords").agg(Summarizer.mean(F.col("vector")).alias("v")).select(
        "keywords", vector_to_array("v").alias("text_vector"))
    return distinct.join(means, "keywords", "left")


def file_text_vectors(files: DataFrame, exams: DataFrame, words: DataFrame) -> DataFrame:
    """``(filename, text_vector)`` of each of ``files``: the vector of its latest exam row's own-eye keywords.

    Files without an exam row or a known term are left out. The table is stored, so that Spark knows its true
    size when it is joined: one short text stands for many files, and each of them gets a whole vector.
    """
    shared_dir(exams.sparkSession)  # a local session may have no checkpoint folder yet
    wanted = exams.join(files.select("filename").distinct(), "filename", "left_semi").withColumn("keywords", own_keywords())
    latest = latest_per_key(wanted, ["filename"], ["keywords"]).select("filename", "keywords").checkpoint()
    vectors = text_vectors(latest, words).where("text_vector IS NOT NULL").checkpoint()
    return latest.join(vectors, "keywords").select("filename", "text_vector").checkpoint()
