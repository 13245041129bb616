"""Importance weights and draws against a plain loop. All texts are made up."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitreo.llm.importance import draw, importance_weights


def features(text, longest, buckets):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (1, 7), (3, 50)])
def test_weights_and_ranks_equal_a_plain_loop(spark, odd_docs, longest, buckets):
    lined = ["A shared line here\nthen ONE more\n\nA shared line here", "A shared line here", "!?\n\n.", "ends\n", "x\ny\nz\nİ w"]
    docs = odd_docs.select("doc_id", "text", "id").unionByName(
        spark.createDataFrame([(100 + i, t, 0) for i, t in enumerate(lined * 9)], "doc_id long, text string, id long"))
    target = spark.createDataFrame([("shared line passage\nwords one",), (None,), ("",)], "text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    own = {k: features(t, longest, buckets) for k, t in texts.items()}
    corpus = Counter(b for _, bs in own.values() for b in bs)
    wanted = Counter(b for r in target.collect() for b in features(r.text, longest, buckets)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    weight = {k: sum(gain[b] for b in bs) // len(bs) if bs else 0 for k, (_, bs) in own.items()}
    score = {}
    for k in own:
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        score[k] = weight[k] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((k for k in own if own[k][0] >= 3), key=lambda k: (-score[k], k))
    rank = {k: i for i, k in enumerate(able[:len(able) * 40 // 100], 1)}
    found = draw(importance_weights(docs, target, longest, buckets), percent=40, least_words=3).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == {
        k: (len(own[k][1]), weight[k], score[k], rank.get(k)) for k in own}
    assert len(found) == len(own)


def test_no_rows_and_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "three"), (1, None), (1, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    found = {r.doc_id: r.n_features for r in draw(importance_weights(docs, target, longest=1), 50, least_words=1).collect()}
    assert found == {None: 3, 1: 0}
    assert draw(importance_weights(docs.where(F.lit(False)), target), 10).collect() == []
