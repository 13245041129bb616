"""Mixing overlapping sources to target weights by a min-cost flow.

A document may belong to several sources. Documents with the same sources are alike to the mix, so they
count as one supply. Words flow from the supplies to the sources' targets; the first pass over a supply is free and
each further pass costs more than the one before, so the cheapest flow repeats as little text as the targets allow. Then each supply's
documents are taken in a seeded order until its flow is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitreo.operators.ranking import running_total


@F.pandas_udf(T.LongType())
def text_size(texts: pd.Series) -> pd.Series:
    """Number of pieces between ASCII white space; 0 for NULL."""
    return texts.map(lambda text: len(text.encode().split()) if text else 0).astype("int64")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, passes: int) -> list[float]:
    """The words wanted from each source: ``share`` times all words, dealt by weight.

    No source gives more than ``passes`` times its size; what it can't give is dealt again among the others.
    """
    left, open_sources, targets = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= passes * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(passes * sizes[s]) if full else unit * weights[s]
            left -= targets[s]
        open_sources = open_sources - full if full else set()
    return targets


def cheapest_flow(supplies: dict[tuple, int], quotas: dict, passes: int) -> dict[tuple, dict]:
    """How many words each supply sends to each of its sources' quotas, with the fewest repeats.

    ``supplies`` gives the words of each set of sources. Each step sends words along the cheapest path that is left, which
    may take back words sent earlier, until no quota can be filled further.
    """
    arcs: list[list] = []  # from, to, free words, cost; each arc's reverse follows it

    def arc(start, end, free: int, cost: int) -> None:
        arcs.extend(([start, end, free, cost], [end, start, 0, -cost]))

    for supply, size in supplies.items():
        for cost in range(passes):
            arc("all", ("supply", supply), size, cost)
        for source in supply:
            arc(("supply", supply), ("quota", source), passes * size, 0)
    for source, quota in quotas.items():
        arc(("quota", source), "mix", quota, 0)
    while True:
        costs, via, changed = {"all": 0}, {}, True
        while changed:
            changed = False
            for number, (start, end, free, cost) in enumerate(arcs):
                if free and start in costs and costs[start] + cost < costs.get(end, float("inf")):
                    costs[end], via[end], changed = costs[start] + cost, number, True
        if "mix" not in costs:
            break
        path, node = [], "mix"
        while node != "all":
            path.append(via[node])
            node = arcs[via[node]][0]
        words = min(arcs[number][2] for number in path)
        for number in path:
            arcs[number][2] -= words
            arcs[number ^ 1][2] += words
    flows: dict[tuple, dict] = {supply: {} for supply in supplies}
    for (start, end, _, _), back in zip(arcs[::2], arcs[1::2]):
        if end != "mix" and end[0] == "quota" and back[2]:
            flows[start[1]][end[1]] = back[2]
    return flows


def mix(docs: DataFrame, share: float = 1.0, weights: Sequence[float] = (1,), passes: int = 2, seed: int = 2024,
        id_column: str = "doc_id", size_column: str = "size", sources_column: str = "sources") -> tuple[DataFrame, DataFrame]:
    """Two tables: each document's words in the mix, and each source's target.

    The first, ``(id_column, sources_column, size_column, taken)``, has ``taken`` as the document's size times the passes that the mix makes over
    it, ``passes`` at most. The second, ``(source, source_size, target)``, has one row per source. Sources weigh
    ``weights`` in the order of their names by code point, NULL last, beginning again after the last weight. ``share`` is the size of the mix as a part
    of all words. Taken words differ from a supply's flow by half a document at most. The order of documents depends
    on ``seed`` and ids alone. A document without sources, or whose list is NULL, gives nothing. Only one row for each set
    of sources reaches Spark's driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(size_column).cast("long").alias("size"), F.array_sort(
        F.array_distinct(F.coalesce(F.col(sources_column), F.array().cast("array<string>")))).alias("sources"))
    supplies = {tuple(r.sources): r.words for r in rows.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
    names = sorted({s for supply in supplies for s in supply}, key=lambda s: (s is None, s or ""))
    sizes = [sum(words for supply, words in supplies.items() if name in supply) for name in names]
    # The words of all documents, each once, are shared out.
    every = sum(words for supply, words in supplies.items() if supply)
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))],
                             share * every / max(sum(sizes), 1), passes)
    flows = cheapest_flow(supplies, {n: round(t) for n, t in zip(names, targets)}, passes)
    plan, before = [], 0
    for number, (supply, words) in enumerate(sorted(supplies.items(), key=lambda s: [(n is None, n or "") for n in s[0]])):
        plan.append((list(supply), number, before, words, sum(flows[supply].values())))
        before += words
    plan = F.broadcast(spark.createDataFrame(plan, "sources array<string>, supply int, earlier long, words long, flow long"))
    placed = running_total(rows.join(plan, "sources"), [F.col("supply"), F.xxhash64(F.lit(seed), "id"), F.col("id"), F.col("size")],
                           "size", "start")
    # A pass takes every document whose middle lies before the flow's end.
    middle = F.col("start") - F.col("earlier") + F.col("size") / 2
    times = sum((middle + F.col("words") * n <= F.col("flow")).cast("long") for n in range(passes))
    taken = placed.select(F.col("id").alias(id_column), F.col("sources").alias(sources_column), F.col("size").alias(size_column),
                          (F.col("size") * times).alias("taken"))
    return taken, spark.createDataFrame(list(zip(names, sizes, targets)), "source string, source_size long, target double")
