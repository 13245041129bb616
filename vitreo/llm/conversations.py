"""Repairing conversations with the cheapest edits that restore their turn order.

A sound conversation has an optional system turn, then user and assistant in turns, or no turn at all. Rows may be kept,
given another role or deleted, and empty turns inserted. The rows of a conversation are the steps of a directed
acyclic graph whose nodes say which role came last. A path's weight is one integer: its high digits
add up the costs, and below them each row has three digits for the letters of its edits, filled with
zeros at the end. So the smallest integer is the cheapest repair and, among equals, the one whose letters come first.

Turns of a conversation stream through a task in order; neither a long conversation nor its text is held whole, only its letters.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitreo.llm.tasks import map_batches

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, rerole, delete, insert
UNFINISHED = 5  # a truncated turn that stays
DIGITS = "0DIKR"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role that follows the last one
ROLES = {"u": "user", "a": "assistant"}
STATES = list(NEXT)
PIECE = 64  # rows whose letters one integer holds
END = ("end", "")
SPACE = " \t\n\x0b\f\r"


@lru_cache
def edits(initial: str, fault: str) -> list[tuple[str, str, int, int]]:
    """The best way from each last role to each other one over a row: ``(before, after, cost, letters as digits)``."""
    best: dict[tuple[str, str], tuple[int, int]] = {}
    for before in STATES:
        role = before
        for inserts in range(3):  # two inserts lead from any role to any other
            if (initial, fault) == END:
                choices = [("", "end")] if role in ("", "a") else []
            else:
                choices = [("D", role)]
                if fault not in ("blank", "duplicate"):
                    choices.append(("R", NEXT[role]))
                    if initial == NEXT[role] or (role, initial) == ("", "s"):
                        choices.append(("K", initial))
            for letter, after in choices:
                cost = inserts * COSTS["I"] + COSTS.get(letter, 0) + UNFINISHED * (fault == "truncated" and letter != "D")
                letters = int("".join(str(DIGITS.index(c)) for c in "I" * inserts + letter).ljust(3, "0"), 8)
                best[before, after] = min(best.get((before, after), (cost, letters)), (cost, letters))
            role = NEXT[role]
    return [(*ends, *weight) for ends, weight in best.items()]


def cheapest_edits(rows: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of rows given as ``(role initial, fault)``.

    After each ``PIECE`` rows the letters so far are set aside, and the paths go on with their rank among each other.
    """
    rows, pieces, live = chain(rows, [END]), [], {"": (0, 0)}
    while piece := list(islice(rows, PIECE)):
        letter_bits = 9 * len(piece)
        weights = {role: ((cost << 2 | rank) << letter_bits + 2) + STATES.index(role) for role, (cost, rank) in live.items()}
        for place, row in enumerate(piece, 1):
            later: dict[str, int] = {}
            for before, after, cost, letters in edits(*row):
                if before in weights:
                    weight = weights[before] + (cost << letter_bits + 4) + (letters << letter_bits - 9 * place + 2)
                    if after not in later or weight < later[after]:
                        later[after] = weight
            weights = later
        # Equal letters lead to equal roles, so no two paths have one rank.
        audits = {role: weight & (1 << letter_bits + 4) - 1 for role, weight in weights.items()}
        ranks = {audit: rank for rank, audit in enumerate(sorted(audits.values()))}
        live = {role: (weight >> letter_bits + 4, ranks[audits[role]]) for role, weight in weights.items()}
        pieces.append({role: (STATES[audit & 3], f"{audit >> 2 & (1 << letter_bits) - 1:0{3 * len(piece)}o}")
                       for role, audit in audits.items()})
    role, found = "end", []
    for piece in reversed(pieces):
        role, letters = piece[role]
        found.append(letters.translate(str.maketrans("01234", DIGITS)).replace("0", ""))
    return live["end"][0], "".join(reversed(found))


def values(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_order(rows: DataFrame, *first) -> DataFrame:
    """Each conversation in one partition, its rows by turn; equal turns by role and text digest."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest", "seen")


def repair_plans(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults and gaps, and the cost and letters of its repair."""

    def judged(rows: Iterator[tuple], counts: Counter) -> Iterator[tuple[str, str]]:
        last_turn = last = None
        for _, turn, role, fault in rows:
            counts[fault] += 1
            if last is not None and last + role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            if turn is not None and turn != last_turn:  # turns between two neighbours are missing
                counts["gaps"] += turn - last_turn - 1 if last_turn is not None else 0
                last_turn = turn
            last = role[:1]
            yield last, fault

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            for conversation, rows in groupby(values(batches), itemgetter(0)):
                counts: Counter = Counter()
                cost, audit = cheapest_edits(judged(rows, counts))
                yield conversation, *(counts[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")), cost, audit

        found = plans()
        while some := list(islice(found, 1000)):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*some), kinds)], names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = marked.schema["conv_id"].dataType.simpleString()
    kinds = [pa.string() if kind == "string" else None, *[pa.int64()] * 6, pa.string()]
    return map_batches(in_order(marked.drop("text")).select("conv_id", "turn", "role", "fault"), plan,
                       f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:-1]) + ", audit string")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, role, text)`` of the repaired turns; each conversation stands in one partition, in order."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, last, letters = None, "", iter("")

        def follow(role: str) -> str:
            nonlocal last
            last = NEXT[last] if role is None else role[:1]
            return ROLES[last] if role is None else role

        for batch in chain(batches, [None]):
            out: list[tuple] = []
            for conv, role, text, audit in values([batch]) if batch else [(None, None, None, "")]:
                if audit is not None:  # a plan stands before its rows; the one before it may end in inserted turns
                    out += [(conversation, follow(None), "") for _ in letters]
                    conversation, last, letters = conv, "", iter(audit)
                    continue
                while (letter := next(letters)) == "I":
                    out.append((conv, follow(None), ""))
                if letter != "D":
                    out.append((conv, follow(role if letter == "K" else None), text))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (id_type, pa.string(), pa.string()))],
                                      ["conv_id", "role", "text"])

    kind = marked.schema["conv_id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int64()
    both = marked.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return map_batches(in_order(both, F.col("audit").isNull()).select("conv_id", "role", "text", "audit"), apply,
                       f"conv_id {kind}, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of conversations given as ``(conv_id, turn, role, text)``; ids are whole numbers or strings.

    The first fault of a row counts: ``blank`` (white space only), ``duplicate`` (role and text stood earlier in the
    conversation) or ``truncated`` (its last character is none of ``. ! ?``). Blank and duplicate rows must go. Plans have
    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``: missing turn numbers, rows with each fault, neighbours
    whose roles may not follow each other, and the repair. A NULL role or text counts as empty, NULL turns come first,
    and rows with a NULL id are one conversation.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).withColumn("digest", F.md5("text"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    bare = F.rtrim("text", F.lit(SPACE))
    marked = rows.withColumn("seen", F.row_number().over(earlier)).withColumn("fault", (
        F.when(bare == "", "blank").when(F.col("seen") > 1, "duplicate")
        .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")))
    plans = repair_plans(marked).checkpoint()
    return plans, repaired_turns(marked, plans)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every ``conv_id`` in ``conversations``, with a digest of its repaired turns, also for those without rows."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in groupby(values(batches), itemgetter(0)):
            digest, join = hashlib.sha256(), ""
            for _, role, text in rows:
                digest.update(f"{join}{role}:{text}".encode())
                join = "\n"
            yield pa.record_batch([pa.array([conversation], id_type), pa.array([digest.hexdigest()])],
                                  ["conv_id", "repaired_sha256"])

    plans, repaired = repair_conversations(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int64()
    hashed = map_batches(repaired, digests, f"conv_id {kind}, repaired_sha256 string")
    every = (conversations.select("conv_id").distinct().unionByName(plans, allowMissingColumns=True)
             .unionByName(hashed, allowMissingColumns=True))
    numbers = [c for c in plans.columns if c not in ("conv_id", "audit")]
    return every.groupBy("conv_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in numbers), F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
