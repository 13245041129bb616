"""Document quality by ordinal regression on graded ratings.

A rating is one of the ordered grades 0 .. K-1. The chance that a text is rated above grade j is a
logistic function of one score less a threshold for j: one set of weights over hashed words
serves all grades, and the thresholds are kept in order.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitreo.llm.tasks import map_batches, map_groups

WORD = re.compile(r"\w+|[^\w\s]+")
GRADES = 3  # 0 toxic, 1 low quality, 2 good


def grade(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Grade of a rated document; NULL if the ratings do not decide it."""
    return F.when(F.col(toxic) == 1, 0).when(F.col(quality) == 0, 1).when(F.col(quality) == 1, 2)


def words(text: str) -> set[str]:
    """Distinct lower-case words and runs of symbols, and a word for how varied they are."""
    found = WORD.findall(text.lower())
    distinct = set(found)
    return distinct | {f"<variety {8 * np.log1p(len(distinct)) // np.log(len(found) + 2):.0f}>"}


def above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of a grade above 0, 1, ..: one column for each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))


def fit_weights(rows: list[np.ndarray], grades: np.ndarray, size: int, least_telling: float = 4.0, steps: int = 150,
                rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of highest likelihood by gradient steps over all rows.

    A word has a weight only if the mean grade of the texts with it is ``least_telling`` standard
    errors or more from that of all texts; other words would fit chance.
    """
    owner, word = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    texts = np.maximum(np.bincount(word, minlength=size), 1)
    apart = np.bincount(word, (grades - grades.mean())[owner], size) / np.sqrt(texts) / max(grades.std(), 1e-9)
    telling = np.abs(apart)[word] >= least_telling
    owner, word = owner[telling], word[telling]
    values = np.zeros(size + GRADES - 1)  # the weights, the first threshold, logs of the gaps above it
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    low, high = np.arange(GRADES) == grades[:, None], np.arange(1, GRADES + 1) == grades[:, None]
    for step in range(1, steps + 1):
        gaps = np.exp(values[size + 1:])
        thresholds = values[size] + np.r_[0, gaps.cumsum()]
        score = np.bincount(owner, values[word], len(rows))
        chance = np.c_[np.ones(len(rows)), above(score, thresholds), np.zeros(len(rows))]
        first, second = (chance[np.arange(len(rows)), grades + i] for i in (0, 1))
        likely = np.maximum(first - second, 1e-9)
        gradient = np.zeros_like(values)
        gradient[:size] = -np.bincount(word, (1 - first - second)[owner], size) / len(rows) + decay * values[:size]
        at = (low[:, :-1] * (-second * (1 - second) / likely)[:, None]
              + high[:, :-1] * (first * (1 - first) / likely)[:, None]).mean(0)
        gradient[size:] = np.r_[at.sum(), at[::-1].cumsum()[::-1][1:] * gaps]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:size].astype(np.float32), values[size] + np.r_[0, np.exp(values[size + 1:]).cumsum()]


@dataclass
class QualityModel:
    """Weights of hashed words and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def rate(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             least: float = 0.5) -> DataFrame:
        """``docs`` with ``expected_grade``, ``p_good`` and ``keep``, in ``(id_column, ..)`` order.

        ``p_good`` is the chance of the highest grade, and a document is kept from ``least`` on.
        A NULL text is rated as an empty one. Repeated rows are kept.
        """
        weights, thresholds = self.weights, self.thresholds

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: dict[str, float] = {}
            for batch in batches:
                scores = []
                for text in batch.column(1):
                    found = words(text.as_py())
                    if len(known) > 500_000:
                        known = {}
                    for word in found.difference(known):
                        known[word] = float(weights[zlib.crc32(word.encode()) % len(weights)])
                    scores.append(sum(map(known.__getitem__, found)))
                chance = above(np.array(scores, float), thresholds)
                yield pa.record_batch([batch.column(0), chance.sum(1), chance[:, -1], pa.array(chance[:, -1] >= least)],
                                      [id_column, "expected_grade", "p_good", "keep"])

        rows = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        kind = docs.schema[id_column].dataType.simpleString()
        return map_batches(rows, run, f"`{id_column}` {kind}, expected_grade double, p_good double, keep boolean")


def fit_quality_model(docs: DataFrame, ratings: DataFrame, most_rated: int = 8_000, size: int = 2**18) -> QualityModel:
    """Fit on documents ``(doc_id, text)`` with ratings ``(doc_id, grade)``.

    About ``most_rated`` ratings are used at most, chosen by a hash of the id, so the cost of fitting
    does not grow with the corpus, and one task can hold the sample. Only hashes of words
    reach it. Without a rated document all texts count as good.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", "grade").distinct()
    share = min(1.0, most_rated / max(rated.count(), 1))
    sample = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample has about most_rated short rows, whatever the size of the corpus.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique([zlib.crc32(w.encode()) % size for w in words(t.as_py())]).astype(np.int32).tobytes()
                    for t in batch.column(1)]
            yield pa.record_batch([pa.array([1] * len(batch), pa.int32()), batch.column(0), pa.array(rows, pa.binary())],
                                  ["one", "grade", "words"])

    def fit(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(r, np.int32) for r in table.column("words").to_pylist()]
        weights, thresholds = fit_weights(rows, table.column("grade").to_numpy().astype(np.int64), size)
        return pa.table({"weights": [weights.tobytes()], "thresholds": [thresholds.tolist()]})

    rows = map_batches(texts.select("grade", "text"), hashed, "one int, grade int, words binary")
    found = map_groups(rows, "one", fit, "weights binary, thresholds array<double>").first()
    if found is None:
        return QualityModel(np.zeros(size, np.float32), np.full(GRADES - 1, -50.0))
    return QualityModel(np.frombuffer(found.weights, np.float32), np.array(found.thresholds))
