"""The mix gives every source its target and no document more than its limit."""

import pytest

from fieldops.llm import mixing


def plain_targets(sizes, weights):
    total, capped = sum(sizes), set()
    while True:
        rest = total - sum(3 * sizes[i] for i in capped)
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        target = [3 * s if i in capped else rest * weights[i] / weight for i, s in enumerate(sizes)]
        above = {i for i, t in enumerate(target) if t > 3 * sizes[i] + 1e-9}
        if not above:
            return target
        capped |= above


def test_targets_and_limits(spark):
    docs, n = [], 0
    for source, count, words in (("a", 40, 30), ("b", 200, 97), ("c", 3, 5), ("É", 120, 41), (None, 50, 11)):
        for _ in range(count):
            docs.append((n, "w x " * words, source, 1))
            n += 1
    docs += [(n, None, "a", 1), (n + 1, " \t", "b", 1), (n + 2, "long " * 5000, "b", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    got = mixing.mixed(frame).collect()
    assert len(got) == len(docs)
    assert sorted(r[:5] for r in got) == sorted(r[:5] for r in mixing.mixed(frame).collect())
    source = {d[0]: d[2] for d in docs}
    names = ["a", "b", "c", "É", None]
    sizes = [sum(r.size for r in got if source[r.doc_id] == s) for s in names]
    for name, size, target in zip(names, sizes, plain_targets(sizes, [5, 2, 1, 5, 2])):
        rows = [r for r in got if source[r.doc_id] == name]
        assert {r.source_size for r in rows} == {size}
        assert rows[0].target == pytest.approx(target)
        assert sum(r.taken for r in rows) == round(target)
    assert all(0 <= r.taken <= 3 * r.size for r in got)


def test_schedule_is_even_all_along(spark):
    sizes = spark.createDataFrame([("a", 100_000), ("b", 100_000), ("c", 100_000)], "source string, size long")
    rows = mixing.schedule(mixing.source_targets(sizes)).orderBy("slot").collect()
    for end in range(100, len(rows), 100):
        share = sum(r.source == "a" for r in rows[:end]) / end
        assert abs(share - 5 / 8) < 4 / end + 0.01


def test_empty_table_and_copies(spark):
    frame = spark.createDataFrame([(1, "a b", "s", 7)] * 2 + [(2, "", "s", 7)],
                                  "doc_id long, text string, source string, k1 int")
    assert mixing.mixed(frame.limit(0)).count() == 0
    assert [tuple(r) for r in mixing.mix_documents(spark, frame, "").collect()] == [(1, "a b", "s", 7)] * 2
