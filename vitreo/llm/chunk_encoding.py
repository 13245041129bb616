"""BPE encoding that encodes a chunk shared by several documents once.

Documents are cut into content-defined chunks. Only digests travel to find the chunks that
occur more than once; each of those is encoded by the document that holds its first copy,
and its ids are sent to the other places. All remaining text is encoded where it stands.
Where a reused chunk meets its neighbours a word may be cut in two, so the joins are encoded
again with the text around them until the ids agree.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.llm.chunks import chunk_places
from vitreo.llm.tasks import map_batches
from vitreo.llm.tokenizer import WordTokenizer, word_tokenizer

def inner_ids(ids: np.ndarray, chunk: bytes, words: WordTokenizer) -> tuple[int, int, np.ndarray] | None:
    """The part of a chunk's ids that holds whatever stands around the chunk.

    Returns where the part starts and ends in the chunk's bytes and its ids. The first and the
    last word may continue outside; they are encoded alone and must agree with the ids at
    the chunk's ends, else one word more is given up on both sides. None if nothing is left.
    """
    pieces = chunk.split()
    start, stop, given = 0, len(chunk), 1
    while len(pieces) > 2 * given:
        head, tail = pieces[given - 1], pieces[-given]
        start = chunk.index(head, start) + len(head)
        stop = chunk.rindex(tail, 0, stop)
        known = words.learn(pieces[:given] + pieces[-given:])
        first = np.frombuffer(b"".join(known[w] for w in pieces[:given]), "<u4")
        last = np.frombuffer(b"".join(known[w] for w in pieces[-given:]), "<u4")
        if (np.array_equal(ids[:len(first)], first) and np.array_equal(ids[len(ids) - len(last):], last)
                and len(first) + len(last) <= len(ids)):
            return start, stop, ids[len(first):len(ids) - len(last)]
        given += 1
    return None


def joined_ids(text: bytes, reused: list[tuple[int, int, bytes]], words: WordTokenizer) -> bytes:
    """Ids of a whole text, given the ids of some of its chunks as (start, end, ids)."""
    parts: list[bytes] = []

    def encode(part: bytes) -> None:
        pieces = part.split()
        parts.extend(map(words.learn(pieces).__getitem__, pieces))

    done = 0
    for start, end, ids in sorted(reused):
        inner = inner_ids(np.frombuffer(ids, "<u4"), text[start:end], words)
        if inner:
            encode(text[done:start + inner[0]])
            parts.append(inner[2].tobytes())
            done = start + inner[1]
    encode(text[done:])
    return b"".join(parts)


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                     bits: int = 11, least: int = 512, most: int = 16_384) -> DataFrame:
    """Token ids and their decoded text: ``(id_column, ids binary, decoded string)`` per document.

    ``tokenizer`` is the path of a tokenizer file; ``ids`` holds little-endian unsigned 32-bit
    integers. Chunks have ``least`` to ``most`` bytes, cut once in ``2**bits`` bytes on
    average beyond the least. A NULL text counts as empty and gives no ids. Rows with a
    repeated or NULL id are kept, and each is encoded by its own text.
    """
    return finished(docs, tokenizer, id_column, text_column, bits, least, most,
                    "ids binary, decoded string", lambda ids, text: (ids, text))


def encoded_digests(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                    bits: int = 11, least: int = 512, most: int = 16_384) -> DataFrame:
    """As ``encode_documents``, but with digests for comparison instead of the ids and the text:
    ``(id_column, n_tokens, ids_sha256, decoded_sha256)``."""

    def digests(ids: bytes, text: str) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return finished(docs, tokenizer, id_column, text_column, bits, least, most,
                    "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def finished(docs: DataFrame, tokenizer: str, id_column: str, text_column: str, bits: int, least: int, most: int,
             columns: str, result) -> DataFrame:
    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    # With a hash of the text, rows that share an id or have none are told apart unless they are equal.
    docs = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")).alias("id"), text.alias("text"))
    places = chunk_places(docs, f"struct<id:{kind},hash:bigint>", bits, least, most)
    # Counting first keeps one row per chunk and task; most chunks occur once and end here.
    first_copy = (places.groupBy("digest")
                  .agg(F.min(F.struct("id", "start", "end")).alias("at"), F.count("*").alias("copies"))
                  .where("copies > 1"))
    owned = first_copy.groupBy("at.id").agg(
        F.collect_list(F.struct("digest", "at.start", "at.end")).alias("chunks"))

    def encode_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            digests, ids = [], []
            for text, chunks in zip(batch.column("text"), batch.column("chunks")):
                raw = text.as_py().encode() if chunks.is_valid else b""
                for chunk in chunks.as_py() or ():
                    digests.append(chunk["digest"])
                    ids.append(zlib.compress(joined_ids(raw[chunk["start"]:chunk["end"]], [], words), 1))
            yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(ids, pa.binary())], ["digest", "ids"])

    # Both joins with the texts are outer joins on the same rows, so the texts move once.
    encoded = map_batches(docs.join(owned, "id", "left").select("text", "chunks"), encode_owned,
                          "digest binary, ids binary").groupBy("digest").agg(F.first("ids").alias("ids"))  # equal rows own the same chunks
    reused = (places.join(encoded, "digest").groupBy("id")
              .agg(F.collect_set(F.struct("start", "end", "ids")).alias("reused")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = []
                for text, chunks in zip(part.column("text"), part.column("reused")):
                    known = [(c["start"], c["end"], zlib.decompress(c["ids"])) for c in chunks.as_py() or ()]
                    ids = joined_ids(text.as_py().encode(), known, words)
                    rows.append(result(ids, words.decode(np.frombuffer(ids, "<u4"))))
                arrays = [pa.array(values) for values in zip(*rows)]
                names = [c.split()[0] for c in columns.split(", ")]
                yield pa.record_batch([part.column("id"), *arrays], [id_column, *names])

    return map_batches(docs.join(reused, "id", "left").select("id.id", "text", "reused"), finish,
                       f"`{id_column}` {kind}, {columns}")
