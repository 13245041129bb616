"""Word vectors from neighbouring terms, against the same table built by a plain loop."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from vitreo.operators.keywords import file_text_vectors, fit_word_vectors
from vitreo.plans import text_jobs as tj


def gains(sentences, least, reach):
    """Positive pointwise mutual information of all terms within ``reach`` places, a term itself included."""
    counts = Counter(t for s in sentences for t in s)
    words = sorted(t for t in counts if counts[t] >= least)
    pairs = Counter((a, b) for s in sentences for i, a in enumerate(s) for b in s[max(0, i - reach):i + reach + 1]
                    if a in words and b in words)
    sums, every = Counter(), sum(pairs.values())
    for (a, _), n in pairs.items():
        sums[a] += n
    return counts, words, np.array([[max(0, math.log(pairs[a, b] * every / sums[a] / sums[b])) if pairs[a, b] else 0
                                     for b in words] for a in words])


def cosines(vectors):
    x = np.array(vectors) / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return x @ x.T


def test_vectors_keep_the_angles_of_the_pair_table(spark, sf001, tmp_path):
    found = {r.term: r for r in tj.keyword_word_vectors(spark, sf001, str(tmp_path)).collect()}
    texts = [r.keywords for r in tj.keyword_rows(spark, sf001).select("keywords").collect()]
    sentences = [[t for t in re.split(r"[\W_]+", text.lower()) if t] for text in texts if text is not None]
    counts, words, table = gains(sentences, 5, 5)
    assert sorted(found) == words and all(found[w].occurrences == counts[w] and len(found[w].vector) == 100 for w in words)
    alike = cosines([found[w].vector for w in words])
    assert len(words) < 100 and np.allclose(alike, cosines(table), atol=1e-6)  # enough values to hold the whole table
    often = [alike[i, j] for i, j in itertools.combinations(range(len(words)), 2)
             if sum(words[i] in s and words[j] in s for s in sentences) > 0.5 * min(counts[words[i]], counts[words[j]]) > 10]
    assert len(often) > 10 and min(often) > np.mean(alike)
    rows = spark.read.parquet(str(tmp_path / "row_vectors"))
    assert rows.count() == len(texts)
    keywords = {(r.id, r.filename, r.loaded_at): r.keywords for r in tj.keyword_rows(spark, sf001).collect()}
    for r in rows.limit(50).collect():
        known = [found[t].vector for t in re.split(r"[\W_]+", (keywords[r.id, r.filename, r.loaded_at] or "").lower()) if t in found]
        assert r.text_vector == (pytest.approx(np.mean(known, axis=0), abs=1e-9) if known else None)


def test_few_values_still_bring_neighbours_together(spark):
    """Made-up keywords of six topics, whose terms never mix."""
    texts = [f"a{t}{i} b{t}{j} c{t}{i}" for t in range(6) for i in range(4) for j in range(4)] * 2
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",), ("rare",)], "keywords string")
    found = fit_word_vectors(rows, vector_size=8).collect()
    alike = cosines([r.vector for r in found])
    same = np.array([[a.term[1] == b.term[1] for b in found] for a in found])
    assert len(found) == 72 and alike[same].min() > alike[~same].max()
    assert fit_word_vectors(rows.limit(0)).collect() == []
    alone = fit_word_vectors(spark.createDataFrame([("one",)] * 5, "keywords string")).collect()
    assert [(r.term, r.occurrences, r.vector) for r in alone] == [("one", 5, [0.0] * 100)]


def test_only_the_files_asked_for_get_vectors_and_none_are_broadcast(spark):
    """Two made-up texts stand for 600 files, so the joined table is far larger than what it is made from."""
    names = [f"{i}_left.png" for i in range(600)]
    exams = spark.createDataFrame([(n, n, "", ("clear lens", "drusen")[i % 2], "", i) for i, n in enumerate(names)],
                                  "filename string, left_fundus string, right_fundus string, left_keywords string, "
                                  "right_keywords string, loaded_at int")
    words = spark.createDataFrame([("lens", [1.0] * 100), ("drusen", [2.0] * 100)], "term string, vector array<double>")
    files = spark.createDataFrame([(n,) for n in [*names[:400], "unknown.png"]], "filename string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")
    try:
        vectors = file_text_vectors(files, exams, words)
        joined = files.join(vectors, "filename", "left")
        found = {r.filename: r.text_vector for r in joined.collect()}
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert found == {n: [1.0 + i % 2] * 100 for i, n in enumerate(names[:400])} | {"unknown.png": None}
    assert vectors.count() == 400
    assert "BroadcastExchange" not in plan
