"""The operators applied to the stored tables; each query is a function of (spark, data_dir)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitreo.llm.chunk_dedup import shared_chunks
from vitreo.llm.chunk_encoding import encoded_digests
from vitreo.llm.decontamination import contaminated
from vitreo.llm.html_text import page_texts
from vitreo.llm.importance import draw, importance_weights
from vitreo.llm.license_scan import license_scan
from vitreo.llm.mixing import mix, text_size
from vitreo.llm.quality_model import fit_quality_model, grade
from vitreo.llm.repeats import kept_bytes, repeated_spans
from vitreo.llm.simhash import simhash_groups
from vitreo.llm.sliced_index import top_k
from vitreo.llm.tasks import map_batches
from vitreo.llm.token_counts import token_counts


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests to compare encodings by."""
    return encoded_digests(table(spark, data_dir, "documents"), tokenizer_file())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its near-duplicate group, at two differing bits or fewer."""
    groups = simhash_groups(table(spark, data_dir, "documents"), words=3, errors=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def kept_digests(spans: DataFrame) -> DataFrame:
    """Sizes and a digest of what each ``(doc_id, text, spans)`` keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                raw, removed = text.as_py().encode(), cuts.as_py()
                kept = kept_bytes(raw, removed)
                rows.append((len(raw), len(raw) - len(kept), len(removed), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([r[i] for r in rows]) for i in range(4)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.record_batch([batch.column(0), *columns], names)

    return map_batches(spans, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes or more that an earlier one holds."""
    return kept_digests(repeated_spans(table(spark, data_dir, "documents"), length=50))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names."""
    return license_scan(table(spark, data_dir, "documents"))


def document_shared_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the runs of chunks that an earlier one holds."""
    return kept_digests(shared_chunks(table(spark, data_dir, "documents")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_texts(table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and whether to keep it."""
    docs, ratings = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return fit_quality_model(docs, ratings.select("doc_id", grade().alias("grade"))).rate(docs)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and a seeded draw of a tenth of the documents by it."""
    docs, target = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return draw(importance_weights(docs, target, longest=1), percent=10).drop("n_words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2, 1 and again from 5."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"), F.array("source").alias("sources"))
    taken, targets = mix(docs, share=1.5, weights=(5, 2, 1), passes=2)
    return (taken.join(F.broadcast(targets), F.col("sources")[0].eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", "taken"))
