"""Licence detection in texts by ordered signature rules behind a keyword filter."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.llm.license_rules import Rule, rules
from vitreo.llm.tasks import map_batches

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# Phrases that always count, wherever their words stand one after the other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


class Found(NamedTuple):
    start: int
    end: int
    label: str
    weight: float


@lru_cache(maxsize=1)
def signature_rules() -> dict[str, list[tuple[int, Rule]]]:
    """The rules by keyword, each with its priority."""
    by_keyword: dict[str, list[tuple[int, Rule]]] = {}
    for priority, rule in enumerate(rules()):
        by_keyword.setdefault(rule.keyword, []).append((priority, rule))
    return by_keyword


def places(text: str, phrase: str) -> list[int]:
    """Where the phrase starts in words with one space between, and one at both ends."""
    found, counted, word = [], 0, -1
    at = text.find(f" {phrase} ")
    while at >= 0:
        word += text.count(" ", counted, at + 1)
        found.append(word)
        counted = at + 1
        at = text.find(f" {phrase} ", counted)
    return found


def detections(text: str) -> list[Found]:
    """Matches of the rules that no match of equal or higher priority contains.

    ``text`` holds words with one space between. A rule runs only if its keyword occurs.
    """
    kept: list[Found] = []
    starts: list[int] = []
    reach: list[int] = []  # the furthest end of a match that begins at or before each start
    gated = [rule for keyword, group in signature_rules().items() if keyword in text for rule in group]
    for _, rule in sorted(gated, key=lambda ranked: ranked[0]):
        fresh = []
        for match in rule.pattern.finditer(text):  # matches of one rule never overlap
            before = bisect_right(starts, match.start())
            if not before or reach[before - 1] < match.end():
                fresh.append(Found(*match.span(), rule.label, rule.weight))
        if fresh:
            kept = sorted(kept + fresh)
            starts = [found.start for found in kept]
            reach = list(accumulate((found.end for found in kept), max))
    return kept


def scan(raw: bytes) -> tuple:
    """Words, phrase places, first and last place, phrase labels, all labels, score."""
    words = raw.translate(WORDS).split()
    text = b" ".join(words).decode()
    base = {phrase: places(f" {text} ", phrase) for phrase in PHRASES}
    starts = sorted(place for found in base.values() for place in found)
    base_labels = {PHRASES[phrase] for phrase, found in base.items() if found}
    found = detections(text)
    score = max([0.5 * bool(starts), *(f.weight for f in found)])
    return (len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base_labels)), ",".join(sorted(base_labels.union(f.label for f in found))), score)


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences named in every text, one row per row of ``docs``.

    ``n_words`` words; ``n_base`` places of the fixed phrases, the first and last of them by word
    position from 0 (else NULL) and their labels; all labels with those of the signature
    rules; a score from 0 (nothing found) to 1 (a machine-readable tag). A NULL text counts as empty.
    """
    schema = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double")
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(scan(text.as_py().encode()) for text in batch.column(1))) if len(batch) else [[]] * 7
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  [id_column, *(c.split()[0] for c in schema.split(", "))])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return map_batches(rows, run, f"`{id_column}` {kind}, {schema}")
