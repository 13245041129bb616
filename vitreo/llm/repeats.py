"""Long passages that an earlier document already holds, found byte by byte across a corpus.

A passage counts from ``length`` bytes on. Every ``length``-byte window has a key, the smallest
hash of the short strings in it, so equal windows have equal keys wherever they stand.
Neighbouring windows with one key form a stretch. Comparing stretches by digest settles
nearly all text without moving it: a copy of a stretch repeats its first document in full.
Where stretches with one key differ, at the ends of repeated passages, their texts meet in
a run-length compressed Burrows-Wheeler index that tells which windows they share. Were the string behind a key
common, such as a part of a line that a third of the documents hold, all the different texts around it would
meet there. So common strings, known from a sample, count as larger than all others: a window that reaches
beyond the common line takes its key from the rare strings there, and those inside it are alike. The sample decides only where texts meet,
never what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.llm.tasks import map_batches, map_groups

# Bytes, a multiple of 8, of the strings whose hashes choose a window's key. Shorter ones give
# longer stretches, but more of them share a key by chance.
SHORT = 24
KEPT = 5  # bytes of a key that are compared; keys that agree in them only cost a look at the texts
LONGEST = 64  # windows in a stretch at most
MIX = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 20  # the table of common strings has an entry for each value of a hash's highest bits
BUCKET_BYTES = 8 << 20  # of text whose stretches are compared together, on average
INDEX_BYTES = 1 << 20  # of text in one index, on average; an index takes some hundred times as much memory
SHARE = 0.001  # of the sampled documents, from which on a string is common


def string_hashes(raw: bytes) -> np.ndarray:
    """A hash of the string of ``SHORT`` bytes that starts at each byte."""
    eight = np.frombuffer(raw, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        eight = eight[:-width] | eight[width:] << np.uint64(8 * width)
    strings = len(raw) - SHORT + 1
    hashes = np.zeros(strings, np.uint64)
    for at in range(0, SHORT, 8):
        hashes = (hashes + eight[at:at + strings]) * MIX
        hashes ^= hashes >> np.uint64(31)
    return hashes


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def common_strings(texts: DataFrame, count: int, sample: int) -> bytes:
    """One bit for each slot of the strings' hashes: 1 if many of about ``sample`` of the ``count`` documents have it."""
    chosen = F.pmod(F.xxhash64(F.lit(SHORT), "id"), F.lit(1 << 40)) < F.lit((sample << 40) // max(count, sample, 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(1 << SLOT_BITS, np.int32), 0
        for batch in batches:
            for text in batch.column(0):
                if len(raw := text.as_py().encode()) >= SHORT:
                    seen[np.unique(slots(string_hashes(raw)))] += 1
                    documents += 1
        yield pa.record_batch([pa.array([np.packbits(seen > max(1, SHARE * documents)).tobytes()])], ["bits"])

    # The sample has one size whatever the corpus, so one task takes it.
    row = map_batches(texts.where(chosen).select("text").repartition(1), find, "bits binary").first()
    return row.bits if row else bytes((1 << SLOT_BITS) // 8)


def window_keys(raw: bytes, length: int, common: np.ndarray) -> np.ndarray:
    """The key of the window that starts at each byte: the smallest hash of the strings in it, common ones last."""
    hashes = string_hashes(raw)
    hashes = hashes >> np.uint64(1) | common[slots(hashes)].astype(np.uint64) << np.uint64(63)
    width, strings = 1, length - SHORT + 1
    while 2 * width <= strings:
        hashes, width = np.minimum(hashes[:-width], hashes[width:]), 2 * width
    if strings > width:
        hashes = np.minimum(hashes[:width - strings], hashes[strings - width:])
    return hashes * MIX  # smallest values are uneven; this spreads them


def stretches(raw: bytes, length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, digest, first window and number of windows of each stretch of a text."""
    keys = window_keys(raw, length, common)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    counts = np.diff(np.r_[starts, len(keys)])
    if counts.max() > LONGEST:  # periodic text
        parts = -(-counts // LONGEST)
        within = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
        starts = np.repeat(starts, parts) + within * LONGEST
        counts = np.diff(np.r_[starts, len(keys)])
    ends = starts + counts + (length - 1)
    digests = [xxhash.xxh3_64_intdigest(raw[s:e]) for s, e in zip(starts.tolist(), ends.tolist())]
    return keys[starts], np.array(digests, np.uint64), starts, counts


def packed(values: np.ndarray, pieces: np.ndarray) -> pa.Array:
    """Numbers cut at ``pieces`` into binary values: first the lowest byte of each, then the next ones.

    High bytes are mostly zeros, and zeros in a row compress to nothing.
    """
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize)
    return pa.array([rows[s:e].T.tobytes() for s, e in zip(pieces[:-1].tolist(), pieces[1:].tolist())], pa.binary())


def unpacked(pieces: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """The numbers of each piece."""
    width = np.dtype(kind).itemsize
    return [np.frombuffer(p, np.uint8).reshape(width, -1).T.ravel().view(kind) for p in pieces.to_pylist()]


class RunLengthIndex:
    """A Burrows-Wheeler transform stored as runs, over texts sorted by their first ``length`` bytes.

    Rows that agree in ``length`` bytes stand in text order, and the first of each such group is
    sampled, so a search that has matched ``length`` bytes knows their earliest place.
    """

    def __init__(self, text: np.ndarray, length: int):
        size = len(text)
        rank = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
        for step in (1, 2, 4):  # the first eight bytes as one number
            rank = rank[:-step] << np.uint64(8 * step) | rank[step:]
        both, width = rank[:size], 8
        while True:
            order = np.argsort(both, kind="stable" if width == length else None)
            fresh = np.r_[True, both[order][1:] != both[order][:-1]]
            rank = np.empty(size, np.int64)
            rank[order] = fresh.cumsum()
            if width == length:
                break
            step = min(width, length - width)
            later = np.zeros(size, np.int64)
            later[:-step] = rank[step:]
            both, width = rank * (size + 1) + later, width + step
        self.group_of = (rank - 1).__getitem__
        self.heads = np.flatnonzero(fresh)
        self.samples = order[self.heads]
        self.size = size
        before = text[order - 1].astype(np.int64)
        starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        keys, lengths = before[starts] * (size + 1) + starts, np.diff(np.r_[starts, size])
        by_byte = np.argsort(keys)
        self.keys, self.lengths = keys[by_byte], lengths[by_byte]
        self.rows = self.lengths.cumsum() - self.lengths

    def back(self, row: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Rows before ``row`` whose text, with ``byte`` put in front, comes first in the index."""
        wanted = byte * (self.size + 1) + row
        run = np.maximum(np.searchsorted(self.keys, wanted) - 1, 0)
        return self.rows[run] + np.clip(wanted - self.keys[run], 0, self.lengths[run])

    def group(self, row: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.heads, row, "right") - 1


def earliest_windows(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window of each text: the text, the window's start and the first text that holds it.

    All texts are matched against the index together, from their last byte to their first.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.r_[0, (sizes + 1).cumsum()[:-1]]
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # a byte that UTF-8 never has
    index = RunLengthIndex(text, length)
    live, place = np.arange(len(texts)), sizes - length
    group = index.group_of(begins + place)  # each text's last window
    ends = np.r_[index.heads[1:], index.size]
    while len(live):
        yield live, place, np.searchsorted(begins, index.samples[group], "right") - 1
        more = place > 0
        live, place, group = live[more], place[more] - 1, group[more]
        byte = text[begins[live] + place].astype(np.int64)
        # The last row of a group need not follow this byte, but the rows before its end do reach the group.
        group = index.group(index.back(ends[group], byte) - 1)


def repeated_windows(docs: DataFrame, length: int, common: bytes, buckets: int) -> DataFrame:
    """``(id, start, windows)``: runs of windows of the texts that a smaller id also holds.

    Stretches to be compared further have a ``key`` as well.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(common, np.uint8))
        for batch in (b.slice(first, 3000) for b in batches for first in range(0, len(b), 3000)):  # bounds the memory
            ids = batch.column(0).to_numpy()
            found = [(i, *stretches(raw, length, table)) for i, t in zip(ids, batch.column(1))
                     if len(raw := t.as_py().encode()) >= length]
            if not found:
                continue
            keys, digests, starts, counts = (np.concatenate([f[i] for f in found]) for i in range(1, 5))
            owners = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            pieces = np.searchsorted(bucket[order], np.arange(buckets + 1))
            short = keys[order].view(np.uint8).reshape(-1, 8)[:, -KEPT:].copy().view(f"V{KEPT}").ravel()
            steps, firsts = np.diff(owners[order], prepend=0), pieces[:-1][pieces[:-1] < pieces[1:]]
            steps[firsts] = owners[order][firsts]  # each piece begins with an id and goes on with the differences
            columns = {"keys": short, "digests": digests[order], "ids": steps,
                       "starts": starts[order].astype(np.int32), "counts": counts[order].astype(np.uint8)}
            yield pa.record_batch([pa.array(np.arange(buckets, dtype=np.int32)), *(packed(c, pieces) for c in columns.values())],
                                  ["bucket", *columns])

    def compare(table: pa.Table) -> pa.Table:
        def column(name: str, kind: str) -> np.ndarray:
            return np.concatenate(unpacked(table.column(name), kind))

        short = column("keys", f"V{KEPT}").view(np.uint8).reshape(-1, KEPT)
        wide = np.zeros((len(short), 8), np.uint8)
        wide[:, :KEPT] = short
        keys, digests, ids = wide.view(np.uint64).ravel(), column("digests", "u8"), np.concatenate(
            [steps.cumsum() for steps in unpacked(table.column("ids"), "i8")])
        order = np.lexsort((ids, digests, keys))
        keys, digests, ids = keys[order], digests[order], ids[order]
        new_key = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.array([], bool)
        new_text = new_key | np.r_[True, digests[1:] != digests[:-1]] if len(keys) else new_key
        first = np.flatnonzero(new_text)
        copy = ids > np.repeat(ids[first], np.diff(np.r_[first, len(ids)]))
        texts = np.add.reduceat(new_text, np.flatnonzero(new_key)) if len(keys) else np.array([], int)
        unsettled = ~copy & np.repeat(texts > 1, np.diff(np.r_[np.flatnonzero(new_key), len(ids)]))
        kept = np.flatnonzero(copy | unsettled)
        return pa.table({"id": ids[kept], "start": column("starts", "i4")[order][kept],
                         "windows": column("counts", "u1")[order][kept].astype(np.int32),
                         "key": pa.array(keys[kept].view(np.int64), mask=copy[kept])})

    parts = map_batches(docs, cut, "bucket int, keys binary, digests binary, ids binary, starts binary, counts binary")
    return map_groups(parts, "bucket", compare, "id long, start int, windows int, key long")


def shared_windows(docs: DataFrame, unsettled: DataFrame, length: int) -> DataFrame:
    """``(id, start, windows)`` of the windows in unsettled stretches that a smaller id also holds."""
    size = unsettled.agg(F.sum(F.col("windows") + (length - 1))).first()[0] or 0
    buckets = size // INDEX_BYTES + 1

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text, parts in zip(*batch.columns):
                raw = text.as_py().encode() if parts.is_valid else b""
                rows += [(i.as_py(), p["start"], p["key"], raw[p["start"]:p["start"] + p["windows"] + length - 1])
                         for p in parts.as_py() or ()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("id", "start", "key", "part"), r)) for r in rows],
                pa.schema([("id", pa.int64()), ("start", pa.int32()), ("key", pa.int64()), ("part", pa.binary())]))

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
        found = [(ids[t], starts[t] + place) for t, place, first in earliest_windows(
            table.column("part").to_pylist(), length) for t, place in [(t[ids[first] < ids[t]], place[ids[first] < ids[t]])]]
        owners, places = (np.concatenate([f[i] for f in found]) for i in range(2))
        return pa.table({"id": owners, "start": places.astype(np.int32), "windows": np.ones(len(owners), np.int32)})

    lists = unsettled.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "key")).alias("parts"))
    texts = docs.join(lists, "id", "left").select("id", "text", "parts")
    parts = map_batches(texts, fetch, "id long, start int, key long, part binary")
    return map_groups(parts.withColumn("bucket", F.pmod("key", F.lit(buckets))), "bucket", match,
                      "id long, start int, windows int")


def cover(starts: np.ndarray, windows: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal byte runs that the windows cover."""
    order = np.argsort(starts, kind="stable")
    begins, ends = starts[order], np.maximum.accumulate((starts + windows + length - 1)[order])
    fresh = np.flatnonzero(np.r_[True, begins[1:] > ends[:-1]])
    return list(zip(begins[fresh].tolist(), ends[np.r_[fresh[1:] - 1, len(ends) - 1]].tolist()))


def kept_bytes(raw: bytes, spans: list[dict]) -> bytes:
    """The text without its spans; characters that a span cuts in two leave their other bytes."""
    cuts = [0, *(place for span in spans for place in (span["start"], span["end"])), len(raw)]
    return b"".join(raw[s:e] for s, e in zip(cuts[::2], cuts[1::2]))


def repeated_spans(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                   text_column: str = "text", sample: int = 4000) -> DataFrame:
    """``(id_column, text, spans)``: each text with the byte runs to remove, as (start, end) pairs.

    A byte is in a span if a string of ``length`` bytes (24 at least) that covers it also starts in a document
    with a smaller id; strings are judged on the texts as given. Ids are unique integers. A
    NULL text counts as empty, and texts under ``length`` bytes have no spans. Rows with a
    NULL id come back without spans and never count as an earlier document. Common strings are looked for in about
    ``sample`` documents.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return map_spans(docs, lambda texts, spans: [texts, pa.array(spans, kind)],
                     "text string, spans array<struct<start:int,end:int>>", length, id_column, text_column, sample)


def map_spans(docs: DataFrame, result: Callable[[pa.Array, list[list[dict]]], list[pa.Array]], columns: str,
              length: int = 50, id_column: str = "doc_id", text_column: str = "text", sample: int = 4000) -> DataFrame:
    """``id_column`` and ``columns``, which ``result`` makes from some texts and the spans of each (see ``repeated_spans``).

    It runs in the task that finds the spans; a second Python step after it would take a second worker, with memory of its own.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # Stretches of a few dozen bytes each: the small table that both following steps read.
    known = texts.where("id IS NOT NULL")
    count, size = known.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    compared = repeated_windows(known, length, common_strings(known, count, sample), size // BUCKET_BYTES + 1).checkpoint()
    settled = compared.where("key IS NULL").drop("key")
    windows = settled.unionByName(shared_windows(texts, compared.where("key IS NOT NULL"), length))

    names = [id_column, *(c.split()[0] for c in columns.split(", "))]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for parts in batch.column(2):
                starts, counts = parts.values.flatten() if parts.is_valid else ([], [])
                spans.append([{"start": s, "end": e} for s, e in cover(
                    starts.to_numpy(), counts.to_numpy(), length)] if len(starts) else [])
            yield pa.record_batch([batch.column(0), *result(batch.column(1), spans)], names)

    lists = windows.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("parts"))
    return map_batches(texts.join(lists, "id", "left").select("id", "text", "parts"), merge,
                       f"`{id_column}` long, {columns}")
