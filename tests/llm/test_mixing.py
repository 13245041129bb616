"""Source mixing: targets, the cheapest flow against all flows, and what documents give. All rows are made up."""

import itertools
import random
from collections import defaultdict

import pytest

from vitreo.llm.mixing import cheapest_flow, mix, source_targets, text_size


def test_targets_share_by_weight_and_stop_at_two_passes():
    assert source_targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_targets([1, 10, 1000], [5, 2, 1], 1.5, 2) == pytest.approx([2, 20, 1494.5])
    assert source_targets([0, 0], [5, 2], 1.5, 2) == [0, 0] and source_targets([], [], 1.5, 2) == []


def test_flow_is_the_cheapest_of_all():
    draw = random.Random(5)
    for _ in range(30):
        supplies = {s: draw.randint(0, 3) for s in [("a",), ("b",), ("a", "b")]}
        quotas = {"a": draw.randint(0, 7), "b": draw.randint(0, 7)}
        best = (0, 0)
        ways = [range(2 * supplies["a",] + 1), range(2 * supplies["b",] + 1), *[range(2 * supplies["a", "b"] + 1)] * 2]
        for a, b, both_a, both_b in itertools.product(*ways):
            if a + both_a <= quotas["a"] and b + both_b <= quotas["b"] and both_a + both_b <= 2 * supplies["a", "b"]:
                used = zip((a, b, both_a + both_b), supplies.values())
                best = min(best, (-(a + b + both_a + both_b), sum(max(0, words - size) for words, size in used)))
        flows = cheapest_flow(supplies, quotas, 2)
        sent = {s: sum(f.values()) for s, f in flows.items()}
        assert (-sum(sent.values()), sum(max(0, sent[s] - supplies[s]) for s in supplies)) == best
        assert all(sum(f.get(q, 0) for f in flows.values()) <= quotas[q] for q in quotas)


def test_taken_words_come_near_the_targets(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice([["a"], ["b"], ["a", "b"], [None], ["c"], ["c"], ["c"]]), draw.randint(0, 60)) for i in range(900)]
    rows += [(1000, None, 5), (1001, [], 5), (None, ["a"], 7), (None, ["a"], 7)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, sources array<string>, size long, words string")
    taken, targets = mix(docs.repartition(5), share=0.6, weights=(2, 2, 1))
    found = taken.collect()
    assert len(found) == len(rows) and all(r.taken in (0, r.size, 2 * r.size) for r in found)
    wanted, given = {r.source: r.target for r in targets.collect()}, defaultdict(int)
    for r in found:
        given[tuple(r.sources)] += r.taken
    assert given.pop(()) == 0 and list(wanted) == ["a", "b", "c", None]
    assert abs(given["c",] - wanted["c"]) <= 31 and abs(given[None,] - wanted[None]) <= 31
    assert sum(given.values()) == pytest.approx(sum(wanted.values()), abs=31 * 5)
    assert sorted(map(str, found)) == sorted(map(str, mix(docs.repartition(2), share=0.6, weights=(2, 2, 1))[0].collect()))


def test_no_rows_and_sizes(spark):
    docs = spark.createDataFrame([], "doc_id long, sources array<string>, size long")
    assert [t.collect() for t in mix(docs)] == [[], []]
    texts = spark.createDataFrame([(None,), ("",), (" \t\n",), ("One two é\nthree ",)], "text string")
    assert [r[0] for r in texts.select(text_size(texts.text)).collect()] == [0, 0, 0, 3]
