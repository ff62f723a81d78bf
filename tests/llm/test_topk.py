"""Nearest vectors against sorting all scores."""

import random

from pyspark.sql import functions as F

from fieldops.llm.topk import nearest


def test_equals_full_sort(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)], i) for i in range(400)]
    rows += [(1000 + i, [0.5] * 6, 0) for i in range(80)]  # many ties
    rows += [(2000, None, 0), (2010, [1.0, None] + [0.0] * 4, 0), (2020, [float("nan")] * 6, 0),
             (2030, [float("inf")] * 6, 0), (None, [1.0] * 6, 0), (2040, [], 0), (2050, [1.0, 2.0], 0), (2051, [3.0, 1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = sorted(tuple(r) for r in nearest(frame, F.col("vec_id") % 10 == 0).collect())
    clean = {}
    for r in frame.collect():
        if r.vec_id is not None and r.embedding and all(x is not None and abs(x) < 1e9 for x in r.embedding):
            clean[r.vec_id] = [int(x * 256 // 1) for x in r.embedding]
    want = []
    for q, v in clean.items():
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in clean.items() if i != q and len(v) == len(w))
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert got == sorted(want)


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
