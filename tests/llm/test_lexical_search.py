"""Ranked search against a plain computation over all documents and items."""

import math
import os
import re
from collections import Counter

import pytest

from fieldops.llm import lexical_search
from fieldops.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def plain(documents, items, top=10):
    docs = [(i, Counter(terms(t))) for i, t in documents]
    n_docs = sum(bool(c) for _, c in docs)
    length = sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    asked = {}
    for item, text in set(items):
        asked.setdefault(item, Counter()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scored = []
        for doc_id, counts in docs:
            m = 25 + 75 * sum(counts.values()) * n_docs // max(1, length)
            score = sum(uses * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t, uses in wanted.items() if t in counts)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        found += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [200_000, 7])
def test_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "BLOCK_SCORES", 4)
    # Made-up rows: nulls, no terms, repeated rows and ids, terms inside longer ones, other scripts.
    documents = [(1, "The cat sat. The CAT"), (2, None), (3, ""), (4, "?! -"), (5, "concatenate cats the"),
                 (6, "Éa éa ÉA x\x00cat"), (6, "Éa éa ÉA x\x00cat"), (None, "the cat"), (7, "the " * 3000),
                 (8, "漢字 the 漢字"), (9, "K cat_the"), (10, "1a a1 1 a")]
    items = [(1, "the cat"), (1, "the cat"), (2, None), (3, "."), (4, "Éa the the"), (None, "a1 cat"),
             (5, "漢字 k"), (1, "sat"), (6, "nowhere")]
    got = best_documents(
        spark.createDataFrame([(*r, 1) for r in documents], "doc_id long, text string, score int"),
        spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int"), top=3)
    assert sorted(map(tuple, got.collect()), key=str) == plain(documents, items, 3)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(documents.limit(0), items).count() == 0
    assert best_documents(documents, items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, folder):
    read = lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))
    documents, items = read("documents"), read("benchmark")
    want = plain([tuple(r) for r in documents.select("doc_id", "text").collect()],
                 [tuple(r) for r in items.select("item_id", "text").collect()])
    assert sorted(map(tuple, best_documents(documents, items).collect()), key=str) == want
