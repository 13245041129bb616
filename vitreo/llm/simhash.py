"""Near-duplicate texts by SimHash fingerprints, joined through binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from vitreo.llm.components import connected_components
from vitreo.llm.tasks import map_batches


def fingerprint(text: str, words: int) -> int:
    """Bit i is 1 if it is set in over half the hashes of the text's shingles of ``words`` words."""
    tokens = text.encode().lower().split()  # on bytes: A-Z only, and ASCII white space
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(42))), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 8192], axis=1).sum(0, np.int64) for i in range(0, len(hashes), 8192))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def trie_links(values: np.ndarray, shared: int, errors: int, most: int = 500_000) -> Iterator[np.ndarray]:
    """Index pairs of the sorted, distinct 64-bit ``values`` that agree in the first ``shared`` bits
    and differ in ``errors`` bits or fewer, in arrays of two columns.

    The sorted values are the leaves of a binary trie, and a node is a range of them. Pairs of
    nodes go down together; a pair that has used up its error budget is dropped with all
    below it. More than ``most`` pairs at once are followed in parts, which bounds memory.
    """
    top = values >> np.uint64(64 - shared)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if len(values) else np.array([], np.int64)
    ends = np.r_[starts[1:], len(values)].astype(np.int64)
    starts, ends = starts[ends - starts > 1], ends[ends - starts > 1]
    todo = [(shared, np.stack([starts, ends, starts, ends, np.zeros(len(starts), np.int64)], 1))]
    while todo:
        depth, pairs = todo.pop()
        if len(pairs) > most:
            todo += [(depth, part) for part in np.array_split(pairs, 2 * len(pairs) // most + 1)]
            continue
        if not len(pairs):
            continue
        if depth == 64:
            yield pairs[:, [0, 2]]
            continue
        a, a_end, b, b_end, used = pairs.T
        bit = np.uint64(1) << np.uint64(63 - depth)
        a_mid, b_mid = (split(values, s, e, bit) for s, e in ((a, a_end), (b, b_end)))
        own = a == b
        below = [np.stack(x, 1) for x in ((a, a_mid, b, b_mid, used), (a_mid, a_end, b_mid, b_end, used),
                                          (a, a_mid, b_mid, b_end, used + 1))]
        below.append(np.stack([a_mid, a_end, b, b_mid, used + 1], 1)[~own])
        pairs = np.concatenate(below)
        a, a_end, b, b_end, used = pairs.T
        alone = (a == b) & (a_end - a == 1)
        todo.append((depth + 1, pairs[(a_end > a) & (b_end > b) & (used <= errors) & ~alone]))


def split(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where, in each range of values that agree above ``bit``, the values with that bit begin."""
    first = values[np.minimum(starts, len(values) - 1)]
    return np.clip(np.searchsorted(values, first & ~(bit - np.uint64(1)) | bit), starts, ends)


def spanning_links(values: np.ndarray, shared: int, errors: int) -> np.ndarray:
    """For each value that has a link, itself and the smallest index that links reach from it."""
    root = np.arange(len(values))
    for pairs in trie_links(values, shared, errors):
        a, b = pairs.T
        while len(a):
            a, b = root[a], root[b]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = a[root[a] != root[b]], b[root[a] != root[b]]
    return np.stack([np.flatnonzero(root != np.arange(len(values))), root[root != np.arange(len(values))]])


def near_fingerprints(fingerprints: DataFrame, errors: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` with ``errors`` or fewer differing bits.

    If the 64 bits are cut into one block more than the allowed errors, one block of a pair
    must be equal. Each fingerprint goes to one trie for each block, with the block turned to
    the front, so tries that share no block never meet. Of the links in a task only a
    spanning forest leaves it.
    """
    blocks = errors + 1
    width = 64 // blocks
    turns = [-(-64 * i // blocks) for i in range(blocks)]
    turned = fingerprints.select(F.explode(F.array(*(
        F.struct(F.lit(t).alias("turn"), (F.shiftleft("fp", t).bitwiseOR(F.shiftrightunsigned("fp", 64 - t)) if t
                                          else F.col("fp")).alias("bits")) for t in turns)))).select("col.*")
    front = F.shiftrightunsigned("bits", 64 - width)
    # Flipping the sign bit makes Spark's signed order the unsigned order of the trie.
    tries = (turned.withColumn("front", front).repartition("turn", "front")
             .sortWithinPartitions("turn", F.col("bits").bitwiseXOR(F.lit(-2**63))).select("turn", "bits"))

    def join(turn: int, bits: np.ndarray) -> pa.RecordBatch:
        member, root = spanning_links(bits, width, errors)
        back = [np.uint64((64 - turn) % 64), np.uint64(turn)]
        ends = [(v << back[0] | v >> back[1] if turn else v).view(np.int64) for v in (bits[member], bits[root])]
        return pa.record_batch(ends, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, rest = None, np.array([], np.uint64)
        for batch in batches:
            turned_by = batch.column(0).to_numpy()
            for t in np.unique(turned_by):
                bits = batch.column(1).to_numpy()[turned_by == t].view(np.uint64)
                if t != turn and len(rest):
                    yield join(turn, rest)
                    rest = rest[:0]
                turn, rest = int(t), np.concatenate([rest, bits])
                last = np.searchsorted(rest >> np.uint64(64 - width), rest[-1] >> np.uint64(64 - width))
                yield join(turn, rest[:last])  # the last trie may go on in the next batch
                rest = rest[last:]
        if len(rest):
            yield join(turn, rest)

    return map_batches(tries, run, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 3, errors: int = 2, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(id_column, fp, component_id)``: each text's fingerprint and near-duplicate group.

    Words are split at ASCII white space after A-Z are lower-cased; shingles have ``words``
    words, and a shorter text is one shingle. Two texts are linked if their fingerprints
    differ in ``errors`` bits or fewer, and ``component_id`` is the smallest id that links reach.
    Texts that are NULL, empty or white space have fingerprint 0 and are linked like others.
    Rows with a repeated id are kept; a NULL id never names a group that has another id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["id", "fp"])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    prints = map_batches(texts, run, f"id {kind}, fp long").checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))  # copies of a text meet here
    roots = connected_components(near_fingerprints(distinct, errors))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_column), "fp", "component_id")
