"""Benchmark items in a corpus, also where their numbers, names or units were changed.

Words become a template: numbers, units and names turn into typed placeholders. Windows of
template words are joined by hash, and placeholders that changed must map the item's values
to the document's one to one; windows where they do not are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.llm.tasks import map_batches
from vitreo.llm.token_counts import by_bytes

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
         "pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
         "week weeks month months year years cent cents dollar dollars euro euros usd eur percent degree degrees").split()
TYPES = np.array([0, 0x6E756D, 0x6E616D65, 0x756E6974], np.uint64)  # word, number, name, unit
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
FILTER_BITS = 2**23
CLASS = np.array([1 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 3 if 97 <= b <= 122 or b > 127 else 0 for b in range(256)],
                 np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's lower-case bytes, from running sums over all bytes."""
    sums = np.r_[np.uint64(0), np.cumsum((LOWER[data] + np.uint64(1)) * powers(BASE, len(data)), dtype=np.uint64)]
    back = powers(pow(BASE, -1, 2**64), len(data))
    mixed = (sums[ends] - sums[starts]) * back[starts]
    return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)


def unit_hashes() -> np.ndarray:
    text = " ".join(UNITS).encode()
    ends = np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return word_hashes(np.frombuffer(text, np.uint8), ends - [len(u) for u in UNITS], ends)


def template(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Of consecutive texts: each window's hash, first word and text, then each word's text, start, end and type."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = CLASS[data]
    inside = np.r_[False, kind > 0, False]
    edge = inside[1:] != inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined = np.unique(borders[inside[borders] & inside[borders + 1]])  # texts that touch without a gap
    starts, ends = (np.sort(np.r_[np.flatnonzero(edge & side), joined]) for side in (inside[1:], inside[:-1]))
    if not len(starts):
        return (np.array([], np.uint64), *[np.array([], np.int64)] * 6)
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = word_hashes(data, starts, ends)
    # A capital letter marks a name unless it starts a text, a line or a sentence.
    gap = np.maximum(starts - 2, 0)
    opens = np.isin(data[gap], list(b".!?:\n")) | np.isin(data[np.maximum(starts - 1, 0)], list(b"\n\"(")) | np.isin(starts, offsets)
    types = np.where(kind[starts] == 1, 1, np.where((kind[starts] == 2) & ~opens, 2, 0))
    types[np.isin(hashes, unit_hashes())] = 3
    values = np.where(types > 0, TYPES[types], hashes)
    count = max(len(starts) - size + 1, 0)
    windows = np.zeros(count, np.uint64)
    for i in range(size):
        windows = (windows ^ values[i:i + count]) * np.uint64(BASE)
        windows ^= windows >> np.uint64(32)
    first = np.flatnonzero(text[:count] == text[size - 1:size - 1 + count])
    return windows[first], first, text[first], text, starts, ends, types


def template_windows(rows: DataFrame, kind: str, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``(hash, id, at, slots)``: each window's first word position and its placeholders' texts.

    ``wanted`` is a bitmap over hashes; windows outside it are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in by_bytes(batch.column(1), 500_000):
                windows, first, owner, text, starts, ends, types = template(texts, size)
                if wanted is not None:
                    place = windows % np.uint64(FILTER_BITS)
                    hit = wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
                    windows, first, owner = windows[hit], first[hit], owner[hit]
                begin = np.searchsorted(text, np.arange(len(texts)))  # first word of each text
                raw = b"".join(t.as_py().encode() for t in texts) if len(first) else b""
                slots = [[raw[starts[j]:ends[j]].decode().lower() for j in range(i, i + size) if types[j]]
                         for i in first.tolist()]
                yield pa.record_batch(
                    [windows.view(np.int64), batch.column(0).take(pa.array(owner + done)),
                     pa.array((first - begin[owner]).astype(np.int32)), pa.array(slots, pa.list_(pa.string()))],
                    ["hash", "id", "at", "slots"])
                done += len(texts)

    return map_batches(rows, run, f"hash long, id {kind}, at int, slots array<string>")


def hash_bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each hash modulo ``FILTER_BITS``: a megabyte, however many hashes there are."""
    bits = hashes.select(F.expr(f"CAST(hash & {FILTER_BITS - 1} AS INT)").alias("bit"))
    filled = bits.groupBy(F.expr("bit DIV 8").alias("place")).agg(F.expr("bit_or(shiftleft(1, bit % 8))").alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for place, value in filled.collect():
        found[place] = value
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, least: float = 0.5, id_column: str = "doc_id",
                 text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id_column, items, first_word, last_word, share)`` for each document that holds a benchmark item.

    An item counts if ``least`` of its windows of ``size`` template words occur in the document
    with placeholders that are unchanged or changed one to one; ``share`` is that of the most complete item and the word positions
    span all items. Clean documents have no row. NULL texts hold nothing, and items under ``size``
    words are too short to tell a leak. Items with a NULL id are ignored; repeated rows count once.
    """
    item_kind, kind = (t.schema[c].dataType.simpleString() for t, c in ((benchmark, item_column), (docs, id_column)))
    items = benchmark.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    known = template_windows(items, item_kind, size).select(
        "hash", F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    windows = known.groupBy("item").agg(F.countDistinct("item_at").alias("windows"))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = template_windows(texts, kind, size, hash_bitmap(known)).join(known, "hash")
    # One occurrence keeps the distance between the positions in the document and in the item.
    pairs = F.expr("transform(arrays_zip(item_slots, slots), s -> struct(s.item_slots AS a, s.slots AS b))")
    places = (found.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.collect_set(F.struct(F.col("item_at").alias("at"), pairs.alias("slots"))).alias("parts"))
              .withColumn("slots", F.expr("array_distinct(flatten(parts.slots))"))
              # Changed values that are not one to one; a value that stayed the same is no conflict.
              .withColumn("wrong", F.expr("filter(slots, s -> s.a != s.b AND exists(slots, o -> (o.a = s.a) != (o.b = s.b)))"))
              .withColumn("at", F.expr("filter(parts, p -> NOT arrays_overlap(p.slots, wrong)).at"))
              .where("size(at) > 0"))
    held = (places.groupBy("id", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("held"),
                 F.min(F.col("shift") + F.array_min("at")).alias("first"),
                 F.max(F.col("shift") + F.array_max("at") + (size - 1)).alias("last"))
            .join(windows, "item").withColumn("share", F.col("held") / F.col("windows")).where(F.col("share") >= least))
    return held.groupBy(F.col("id").alias(id_column)).agg(
        F.sort_array(F.collect_set("item")).alias("items"), F.min("first").alias("first_word"),
        F.max("last").alias("last_word"), F.max("share").alias("share"))
