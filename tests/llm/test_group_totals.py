"""Totals that rows get back from their groups, against grouping in Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fieldops.llm.common import PARTS, broadcast_if_small, with_group_totals


def test_rows_get_the_totals_of_their_group(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(60)}", rng.randrange(-2**63, 2**63)) for _ in range(2000)]
    rows += [(None, 1), (None, 1), ("k0", -PARTS), ("k0", 63), ("k0", -1)]
    frame = spark.createDataFrame(rows, "key string, hash long")
    got = with_group_totals(frame, ["key"], "hash", [F.count("*").alias("n")], "n > 30").collect()
    sizes = Counter(k for k, _ in rows if k is not None)
    want = [(k, h, sizes[k]) for k, h in rows if sizes[k] > 30]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 800
    assert with_group_totals(frame.limit(0), ["key"], "hash", [F.count("*").alias("n")], "n > 0").count() == 0


def test_long_arrays_are_not_broadcast(spark):
    def hinted(frame, items=None):
        return "ResolvedHint" in broadcast_if_small(frame, items)._jdf.queryExecution().analyzed().toString()

    few = spark.range(3).withColumn("items", F.sequence(F.lit(1), F.lit(400_000)))
    assert hinted(few) and not hinted(few, "items")
    assert hinted(few.limit(0), "items")
