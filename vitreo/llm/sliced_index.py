"""Exact top-k search by inner product on a bit-sliced index.

The index holds, for each attribute and bit, one bitmap over the rows of a block. A query adds
the slices of all attributes with bitmap arithmetic, which gives the scores of all rows as
slices again, and the best rows are read off from the most significant slice downward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitreo.llm.tasks import map_batches, map_groups


def slices_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps ``[attribute, bit, word]`` of the columns of ``values`` above their least value."""
    low = values.min(0)
    bits = max(1, int((values.max(0) - low).max()).bit_length())
    rows = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    rows[:len(values)] = values - low
    planes = (rows.T[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8)
    return low, np.packbits(planes, axis=2, bitorder="little").view(np.uint64)


def added(maps: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Slices, lowest first, of the sum of bitmaps that each count ``2**place``."""
    total, place = [], 0
    while place <= max(maps, default=-1):
        stack = np.concatenate(maps[place]) if maps.get(place) else None
        while stack is not None and len(stack) > 1:
            third = max(1, len(stack) // 3)
            a, b = stack[:third], stack[third:2 * third]
            c = stack[2 * third:3 * third] if len(stack) > 2 else np.zeros_like(a)
            either = a ^ b
            maps.setdefault(place + 1, []).append(a & b | c & either)
            stack = np.concatenate([either ^ c, stack[3 * third:]])
        total.append(stack[0] if stack is not None else None)
        place += 1
    return total


def scores(slices: np.ndarray, low: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Slices of every row's score, and the constant to add to them.

    A negative weight takes the complement of its attribute, so all terms are added.
    """
    bits, maps = slices.shape[1], {}
    sizes, turned = np.abs(query), np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))
    for place in range(int(sizes.max(initial=0)).bit_length()):
        used = np.flatnonzero(sizes >> place & 1)
        for bit in range(bits):
            if len(used):
                maps.setdefault(place + bit, []).append(slices[used, bit] ^ turned[used, None])
    return added(maps), int(query @ low) - int(sizes[query < 0].sum()) * (2**bits - 1)


def best_rows(total: list[np.ndarray], rows: int, k: int) -> np.ndarray:
    """The ``k`` rows with the highest sums; of equal ones at the boundary, the first."""
    words = -(-rows // 64)
    open_rows = np.full(words, 2**64 - 1, np.uint64)
    if rows % 64:
        open_rows[-1] = np.uint64((1 << rows % 64) - 1)
    sure = np.zeros(words, np.uint64)
    for plane in reversed(total):
        if plane is None:
            continue
        higher = sure | open_rows & plane
        count = int(np.bitwise_count(higher).sum())
        if count > k:
            open_rows = open_rows & plane
        else:
            sure, open_rows = higher, open_rows & ~plane
            if count == k:
                open_rows = open_rows & np.uint64(0)
                break
    certain, boundary = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, open_rows))
    return np.concatenate([certain, boundary[:k - len(certain)]])


def value_at(total: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    word, bit = rows // 64, (rows % 64).astype(np.uint64)
    return sum(((plane[word] >> bit & np.uint64(1)).astype(np.int64) << place
                for place, plane in enumerate(total) if plane is not None), np.zeros(len(rows), np.int64))


def quantised(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``(id, v)`` with ``floor(scale * x)`` of each component; unusable vectors are left out."""
    x = F.col(vector_column)
    usable = x.isNotNull() & F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(usable & F.col(id_column).isNotNull())
            .select(F.col(id_column).alias("id"),
                    F.transform(x, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")).cast("long")).alias("v")))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, padded with zeros to ``width``."""
    rows = np.zeros((len(lists), width), np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def build_index(rows: DataFrame, width: int, block_rows: int) -> DataFrame:
    """One row for each block of about ``block_rows`` vectors: their ids, least values and slices."""
    blocks = -(-rows.count() // block_rows) or 1

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        low, slices = slices_of(matrix(table.column("v").chunk(0), width))
        return pa.table({"ids": [table.column("id").to_numpy().astype(np.int64).tobytes()], "low": [low.tobytes()],
                         "slices": [slices.tobytes()]})

    return map_groups(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "block", build,
                      "ids binary, low binary, slices binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_column: str = "vec_id",
          vector_column: str = "embedding", block_rows: int = 16_384, query_rows: int = 256) -> DataFrame:
    """``(query_id, rank, id_column, score)``: the ``k`` rows of highest inner product for each query.

    Components count as ``floor(scale * x)``. A query's own row, found by id, is no candidate;
    ties go to the smaller id. Vectors that are NULL or hold NULL, NaN or infinite components take no part,
    and shorter vectors count as padded with zeros. Blocks of rows meet blocks of queries,
    and only ``k + 1`` rows of each such pair are compared further.
    """
    rows = quantised(vectors, scale, id_column, vector_column)
    asked = quantised(queries, scale, id_column, vector_column)
    width = max(rows.agg(F.max(F.size("v"))).first()[0] or 1, 1)
    index = build_index(rows, width, block_rows)
    groups = -(-asked.count() // query_rows) or 1
    asked = (asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part"))
             .agg(F.collect_list(F.struct("id", "v")).alias("queries")))
    pairs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(asked, "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, low, slices, queries in zip(*(batch.column(c) for c in ("ids", "low", "slices", "queries"))):
                ids, low = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(low.as_buffer(), np.int64)
                words = -(-len(ids) // 64)
                slices = np.frombuffer(slices.as_buffer(), np.uint64).reshape(width, -1, words)
                names, values = queries.values.flatten()
                found = []
                for name, query in zip(names.to_pylist(), matrix(values, width)):
                    total, constant = scores(slices, low, query)
                    best = best_rows(total, len(ids), k + 1)
                    found.append((np.full(len(best), name), ids[best], value_at(total, best) + constant))
                yield pa.record_batch([np.concatenate(c) for c in zip(*found)], ["query_id", id_column, "score"])

    found = map_batches(pairs.select("ids", "low", "slices", "queries"), search,
                        f"query_id long, `{id_column}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return (found.where(F.col("query_id") != F.col(id_column)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", id_column, "score"))
