"""Token counts of whole texts, for packing and for budgeting a training run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.llm.tasks import map_batches
from vitreo.llm.tokenizer import word_tokenizer


def by_bytes(texts: pa.Array, most: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most`` bytes each; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def words_of(text: str, most: int) -> Iterator[pa.Array]:
    """The words of a text in runs of about ``most`` bytes, cut at white space only."""
    start = 0
    while start < len(text):
        stop = start + most
        while stop < len(text) and text[stop] not in " \t\n\v\f\r":
            stop += 1
        yield pc.ascii_split_whitespace(pa.array([text[start:stop]])).flatten()
        start = stop


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 batch_bytes: int = 4_000_000) -> DataFrame:
    """Bytes and tokens of every text: ``(id_column, n_bytes, n_tokens)``, one row per input row.

    ``tokenizer`` is the path of a tokenizer file. Only lengths leave the Arrow function.
    Texts are taken in batches of about ``batch_bytes`` whatever their number; a longer text
    is cut at white space, where no token can span, and its parts are summed. A NULL text
    counts as empty (0 bytes, 0 tokens). A NULL or repeated id keeps its rows.
    """

    def lengths(words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        return word_tokenizer(tokenizer).count(coded.dictionary.to_pylist())[coded.indices.to_numpy()]

    def tokens(texts: pa.Array) -> np.ndarray:
        if len(texts) == 1 and len(text := texts[0].as_py()) > batch_bytes:
            return np.array([sum(int(lengths(part).sum()) for part in words_of(text, batch_bytes))])
        words = pc.ascii_split_whitespace(texts)
        total = np.concatenate(([0], lengths(words.flatten()).cumsum()))
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return total[offsets[1:]] - total[offsets[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            if len(texts):
                counts = np.concatenate([tokens(part) for part in by_bytes(texts, batch_bytes)])
                yield pa.record_batch([batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts)],
                                      [id_column, "n_bytes", "n_tokens"])

    kept = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(kept, run, f"`{id_column}` {kind}, n_bytes long, n_tokens long")
