"""A raw document table made into training data, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. All
but the last return the columns of ``documents`` and ``row``, a number that the first stage gives each row in the
order of the document ids, so that rows with a repeated or NULL id are judged one by one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.llm.chunk_encoding import encode_documents
from vitreo.llm.decontamination import contaminated
from vitreo.llm.quality_model import fit_quality_model, grade
from vitreo.llm.queries import table, tokenizer_file
from vitreo.llm.repeats import kept_bytes, map_spans
from vitreo.llm.simhash import simhash_groups
from vitreo.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, finds good."""
    ratings = table(spark, data_dir, "labels").select("doc_id", grade().alias("grade"))
    # The text breaks ties, which also spreads rows without an id over the tasks.
    numbered = (docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
                .withColumn("row", F.monotonically_increasing_id()))
    rated = fit_quality_model(docs, ratings).rate(numbered.withColumn("all", F.struct("*")), id_column="all")
    return rated.where("keep").select("all.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = simhash_groups(docs, words=3, errors=2, id_column="row")
    return docs.join(groups.where("row = component_id").select("row"), "row", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long passages that an earlier one holds; those left empty go.

    Of a character that a removed passage cuts in two, nothing stays.
    """

    def cut(texts: pa.Array, spans: list[list[dict]]) -> list[pa.Array]:
        return [pa.array([kept_bytes(t.as_py().encode(), s).decode(errors="ignore") for t, s in zip(texts, spans)], pa.string())]

    texts = map_spans(docs, cut, "text string", length=50, id_column="row").where("trim(text) != ''")
    return (docs.drop("text", "n_chars").join(texts, "row")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated(docs, table(spark, data_dir, "benchmark"), id_column="row")
    return docs.join(leaks.select("row"), "row", "left_anti").select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, ready for training, and the text that they stand for."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmarks),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
