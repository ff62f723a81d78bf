"""Benchmark overlap against a plain search through every window."""

import re

from fieldops.llm.decontaminate import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(text, items):
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall((item or "").translate(LOWER))
        n = min(13, len(own))
        for a in range(len(own) - n + 1 if n else 0):
            for b in range(len(words) - n + 1):
                if words[b:b + n] == own[a:a + n]:
                    hit.update(range(b, b + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_plain_search(spark):
    long = " ".join(f"w{i}" for i in range(20))
    items = [(1, long), (2, "Short É item"), (3, None), (4, "..."), (10, long + " tail"), (5, "a a a")]
    texts = [None, "", long, "x " * 500 + long, f"W0 w1-w2 {long.upper()}!", "short É item", "short é item",
             "a a a a a b a a", " ".join(f"w{i}" for i in range(12)), long, "short É item " * 3]
    docs = [(i, t, i) for i, t in enumerate(texts)] + [(2, long, 0), (None, long, 0)]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string, items int"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert (sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in got)
            == sorted((str(i), *plain(t, items)) for i, t, _ in docs))


def test_empty_tables_and_removal(spark, tmp_path):
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "one two three", "k"), (2, "else", "k"), (None, None, "k")],
                                 "doc_id long, text string, key string")
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "None"]
    assert contamination(docs.limit(0), bench).count() == 0
    assert {r.n_hit for r in contamination(docs, bench.limit(0)).collect()} == {0}
