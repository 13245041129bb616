"""The document operators against brute force and the tokenizer library. All texts are made up."""

import os
import random
import re
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitreo.llm.chunk_dedup import shared_chunks
from vitreo.llm.chunk_encoding import encode_documents
from vitreo.llm.chunks import chunk_places
from vitreo.llm.license_scan import license_scan
from vitreo.llm.repeats import common_strings, kept_bytes, map_spans, repeated_spans, stretches
from vitreo.llm.simhash import simhash_groups
from vitreo.llm.tasks import map_batches
from vitreo.llm.token_counts import token_counts


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_encoding_and_counts_equal_the_library(odd_docs, tokenizer):
    library, texts = Tokenizer.from_file(tokenizer), texts_of(odd_docs)
    ids = {k: library.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    found = encode_documents(odd_docs, tokenizer, bits=6, least=64).collect()
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id]
        assert row.decoded == library.decode(ids[row.doc_id], skip_special_tokens=False)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(odd_docs, tokenizer, batch_bytes=5000).collect()}
    assert counts == {k: (len(t.encode()), len(ids[k])) for k, t in texts.items()}


def test_rows_with_repeated_or_no_ids_are_encoded_by_their_own_text(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    first, second = (" ".join(f"{word}{i} words" for i in range(200)) for word in ("some", "other"))
    rows = [(1, first), (1, first), (1, second), (2, f"{first} {second}"), (None, first), (None, second)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, bits=6, least=64).collect()
    wanted = [(k, np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes()) for k, t in rows]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(k), ids) for k, ids in wanted)


def test_repeated_spans_equal_brute_force(odd_docs):
    seen, length = {}, 50
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in repeated_spans(odd_docs, length).collect()}
    for key, text in sorted(texts_of(odd_docs).items()):
        raw = text.encode()
        covered = np.zeros(len(raw) + 2, int)
        for at in range(len(raw) - length + 1):
            if seen.setdefault(raw[at:at + length], key) < key:
                covered[at + 1:at + 1 + length] = 1
        edges = np.flatnonzero(np.diff(covered))
        assert spans[key] == list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def test_repeated_spans_are_the_same_for_common_strings(odd_docs):
    usual, common = ({r.doc_id: r.spans for r in repeated_spans(odd_docs, 50, sample=m).collect()} for m in (0, 1000))
    assert usual == common and any(usual.values())


def test_a_common_line_brings_few_different_texts_together(spark):
    """Made up: one line in every document, with other words around it."""
    line = "This line stands in every one of the documents, word for word, and more than once."
    draw = random.Random(9)
    words = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)] for _ in range(500)]
    texts = [" ".join(w[:10]) + line + " ".join(w[10:]) for w in words]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def most_under_a_key(common):
        keys = defaultdict(set)
        for text in texts:
            found, digests, _, _ = stretches(text.encode(), 50, common)
            for key, digest in zip(found.tolist(), digests.tolist()):
                keys[key].add(digest)
        return max(map(len, keys.values()))

    bits = common_strings(docs.select(F.col("doc_id").alias("id"), "text"), 500, 1000)
    table = np.unpackbits(np.frombuffer(bits, np.uint8))
    # The line with one or two more letters may be common as well: so many endings exist, however many documents there are.
    assert most_under_a_key(table) < 250 and most_under_a_key(np.zeros_like(table)) > 400
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in repeated_spans(docs, 50).collect()}
    assert found.pop(0) == [] and all(len(s) == 1 and s[0][1] - s[0][0] >= len(line) for s in found.values())


def test_passages_with_nearly_equal_digests_stay(spark):
    # Made up: both hold one rare string, and their digests agree in the upper five bytes.
    texts = ["umafzhknyvgwcnppuecyfqwq00000000000000002039871048", "umafzhknyvgwcnppuecyfqwq00000000000000010689945209"]
    found = repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 50).collect()
    assert [r.spans for r in found] == [[], []]


def test_simhash_groups_equal_brute_force(odd_docs):
    prints = {}
    for key, text in texts_of(odd_docs).items():
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {k: k for k in prints}
    for _ in prints:
        root = {k: min(root[j] for j in prints if (prints[k] ^ prints[j]).bit_count() <= 2) for k in prints}
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash_groups(odd_docs).collect()}
    assert found == {k: (prints[k], root[k]) for k in prints}


def test_shared_chunks_find_passages_and_leave_the_first(odd_docs):
    spans = {r.doc_id: r.spans for r in shared_chunks(odd_docs).collect()}
    assert not any(spans[k] for k in (0, 1, 2, 3, 4, 5, 7, 12, 13))
    assert all(spans[k] for k in (6, 8, 9, 14))


def test_chunks_travel_with_short_digests_that_tell_them_apart(odd_docs):
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    docs = odd_docs.selectExpr("doc_id AS id", "coalesce(text, '') AS text")
    chunks = {(bytes(r.digest), texts[r.id][r.start:r.end]) for r in chunk_places(docs, "bigint", 4, 16, 1024).collect()}
    assert {len(digest) for digest, _ in chunks} == {12}
    assert len({digest for digest, _ in chunks}) == len(chunks) == len({chunk for _, chunk in chunks})


def test_shared_chunks_find_passages_of_fifty_words(spark):
    rng = np.random.default_rng(7)
    words = ["".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(2, 8, 3000)]

    def prose(count):
        return " ".join(rng.choice(words, count))

    rows, pairs = [], 400
    for i in range(pairs):
        passage = prose(rng.integers(51, 61))
        rows += [(i, f"{prose(40)} {passage} {prose(40)}"), (i + pairs, f"{prose(50)} {passage} {prose(30)}")]
    found = shared_chunks(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > 0").count()
    assert found >= 0.99 * pairs


def test_licences(spark):
    texts = ["Licensed under CC BY-NC 4.0. MIT License!", "GNU Lesser General Public License version 3", None, "cc by cc by", "mitlicense",
             "SPDX-License-Identifier: Apache-2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan(docs).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (9, 2, 2, 7)
    assert (rows[0].base_labels, rows[0].labels) == ("cc-by,mit", "cc-by,cc-by-nc,mit")
    assert rows[1].labels == "lgpl-3.0"  # the wider licence inside its name is suppressed
    assert (rows[2].n_words, rows[2].first_word, rows[2].labels, rows[2].score) == (0, None, "", 0.0)
    assert rows[3].n_base == 2 and rows[4].n_base == 0 and rows[5].labels == "apache-2.0"


def test_empty_tables(odd_docs, tokenizer):
    none = odd_docs.where("doc_id < 0")
    for made in (encode_documents(none, tokenizer), token_counts(none, tokenizer), repeated_spans(none),
                 simhash_groups(none), shared_chunks(none), license_scan(none)):
        assert made.collect() == []


def test_workers_give_freed_memory_back(spark):
    def fill(batches):
        many = [bytes(600) for _ in range(400_000)]
        sys.made_last = bytes(600)  # like a cache, it stays above the freed memory
        yield from batches
        del many

    def measure(batches):
        for batch in batches:
            used = int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20
            yield pa.record_batch([pa.array([os.getpid()] * len(batch)), pa.array([used] * len(batch))], ["pid", "used"])

    def workers():
        return {r.pid: r.used for r in map_batches(spark.range(0, 64, 1, 64), measure, "pid long, used long").collect()}

    before = workers()
    map_batches(spark.range(0, 64, 1, 64), fill, "id long").collect()
    assert all(used < before.get(pid, 150) + 120 for pid, used in workers().items())


def test_texts_are_cut_where_their_spans_are_found(spark):
    docs = spark.createDataFrame([(1, "a" * 60), (2, "b" + "a" * 60)], "doc_id long, text string")
    cut = map_spans(docs, lambda texts, spans: [pa.array([kept_bytes(t.as_py().encode(), s).decode() for t, s in zip(texts, spans)])],
                    "text string")
    spans = repeated_spans(docs).collect()
    assert {r.doc_id: r.text for r in cut.collect()} == {r.doc_id: kept_bytes(r.text.encode(), r.spans).decode() for r in spans}
