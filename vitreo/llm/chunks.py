"""Content-defined chunks: cuts that depend only on the bytes just before them.

A rolling gear hash runs over the bytes, and a cut follows each byte where its lowest bits
are zero. An insertion therefore moves the cuts around it and no others, so equal passages
are cut alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from vitreo.llm.tasks import map_batches

#: One random 32-bit value for each byte value, the same in every process.
GEAR = np.random.Generator(np.random.PCG64(20240101)).integers(0, 2**32, 256, np.uint32)

#: Digests make up most of what is shuffled. With 96 bits, a million million chunks meet by chance once in 100,000 corpora.
DIGEST_BYTES = 12


def gear_hash(raw: np.ndarray, window: int) -> np.ndarray:
    """Gear hash of the ``window`` bytes (a power of two, 32 at most) that end at each byte."""
    h, width = GEAR[raw], 1
    while width < window:
        longer = h.copy()
        longer[width:] += h[:-width] << np.uint32(width)
        h, width = longer, width * 2
    return h


def cut_points(raw: bytes, bits: int, least: int, most: int, window: int = 16) -> list[int]:
    """Ends of the chunks of ``raw``: ``least`` to ``most`` bytes each, but for the last.

    A cut is possible after one byte in ``2**bits`` on average and never inside a UTF-8 character.
    """
    if len(raw) <= least:
        return [len(raw)] if raw else []
    data = np.frombuffer(raw, np.uint8)
    top = gear_hash(data, window) >> np.uint32(window - bits) & np.uint32(2**bits - 1)
    starts_character = (data[1:] & 0xC0) != 0x80
    places = np.flatnonzero((top[:-1] == 0) & starts_character) + 1
    cuts, start = [], 0
    for place in [*places.tolist(), len(raw)]:
        while place - start > most:
            start += most
            while raw[start] & 0xC0 == 0x80:
                start -= 1
            cuts.append(start)
        if place - start >= least or place == len(raw):
            cuts.append(start := place)
    return cuts


def chunk_places(docs: DataFrame, kind: str, bits: int, least: int, most: int) -> DataFrame:
    """``(digest, id, start, end)`` of every chunk of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, starts, ends = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                raw = text.as_py().encode()
                cuts = cut_points(raw, bits, least, most)
                begins = [0, *cuts[:-1]] if cuts else []
                digests += [xxhash.xxh3_128_digest(raw[s:e])[:DIGEST_BYTES] for s, e in zip(begins, cuts)]
                rows += [row] * len(cuts)
                starts += begins
                ends += cuts
            yield pa.record_batch([pa.array(digests, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64())),
                                   pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                  ["digest", "id", "start", "end"])

    return map_batches(docs, run, f"digest binary, id {kind}, start int, end int")
