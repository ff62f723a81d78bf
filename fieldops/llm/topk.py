"""Exact nearest vectors by inner product, selected with global score histograms.

Vectors are quantised to floor(256 * x).  All candidates are scored against a broadcast block of at
most ``QUERY_BLOCK`` queries at a time.  The first pass counts scores in wide bins for each query and
finds the bin that holds its k-th best score; the next passes count finer bins inside that one until
the k-th score is known exactly.  A last pass returns the candidates at or above it, and ties go to
the smaller id.  Tasks only report bins from their own k-th best score up, which lose nothing, so a
vector that is repeated very often does not enlarge the result.

Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows without
an id.  Vectors are only compared with vectors of the same length.  A query is never its own result;
a query id that occurs with several vectors uses the smallest of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm.common import map_batches, read_table, staged

BEST = 5
QUERY_STEP = 50
QUERY_BLOCK = 10_000
BINS = 1024
_SCORES = 4_000_000
_LOW = -(1 << 62)


def quantised(vectors: DataFrame) -> DataFrame:
    """vec_id and v (array<long>) of the vectors that take part."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
            .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * 256)).alias("v")))


def _scored(batch, queries):
    """Scores (candidates x queries) of one batch, in slices of bounded size, by vector length."""
    ids = np.array(batch.column("vec_id"))
    column = batch.column("v")
    lengths = np.array(column.value_lengths())
    for length in np.unique(lengths):
        asked = queries.get(int(length))
        if asked is None:
            continue
        query_ids, places, matrix = asked
        rows = np.flatnonzero(lengths == length)
        own = np.array(column.take(rows).flatten(), np.float64).reshape(len(rows), length)
        step = max(1, _SCORES // len(query_ids))
        exact = np.abs(own).max() * np.abs(matrix).max() * length < 2 ** 53
        for first in range(0, len(rows), step):
            part = own[first:first + step]
            scores = ((part @ matrix.T).astype(np.int64) if exact
                      else part.astype(np.int64) @ matrix.T.astype(np.int64))
            part_ids = ids[rows[first:first + step]]
            scores[part_ids[:, None] == query_ids[None, :]] = _LOW
            yield part_ids, places, scores


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, axis=0)[-k] if len(scores) > k else scores.min(0)


def _search(candidates: DataFrame, queries: list, k: int) -> DataFrame:
    """The k best candidates of each query row (vec_id, v)."""
    spark = candidates.sparkSession
    grouped: dict[int, tuple] = {}
    for length in {len(q["v"]) for q in queries}:
        own = [(i, q) for i, q in enumerate(queries) if len(q["v"]) == length]
        grouped[length] = (np.array([q["vec_id"] for _, q in own]), np.array([i for i, _ in own]),
                           np.array([q["v"] for _, q in own], np.float64))
    shared = spark.sparkContext.broadcast(grouped)
    most = candidates.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))).first()[0] or 0.0
    limit = min(int(most) + 1, 1 << 61)
    low = np.full(len(queries), -limit, np.int64)
    width = max(1, -(-2 * limit // BINS))
    above = np.zeros(len(queries), np.int64)  # scores beyond the bin under study
    span = np.full(len(queries), 2 * limit + 1, np.int64)

    while True:
        state = spark.sparkContext.broadcast((low, span, width, above))

        def histogram(batch):
            start, wide, size, over = state.value
            found: list[np.ndarray] = []
            for _, places, scores in _scored(batch, shared.value):
                # From the bin of the batch's own k-th best score up; all else cannot matter.
                least = np.maximum(_kth(scores, k), start[places])
                edge = start[places] + (least - start[places]) // size * size
                row, column = np.nonzero((scores >= edge) & (scores < (start + wide)[places]))
                bins = (scores[row, column] - start[places][column]) // size
                found.append(np.stack([places[column], bins]))
            if not found:
                return None
            keys, counts = np.unique(np.concatenate(found, 1), axis=1, return_counts=True)
            return {"query": keys[0], "bin": keys[1], "n": counts}

        counts = (map_batches(candidates, histogram, "query long, bin long, n long")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        known = spark.createDataFrame([(i, int(a)) for i, a in enumerate(above)], "query long, above long")
        falling = Window.partitionBy("query").orderBy(F.desc("bin"))
        upto = F.col("above") + F.sum("n").over(falling)
        chosen = (counts.join(known, "query").withColumn("upto", upto)
                  .withColumn("best", F.when(F.col("upto") >= k, F.col("bin")))
                  .groupBy("query").agg(F.max("best").alias("bin"), F.min("bin").alias("last"),
                                        F.max_by(F.col("upto") - F.col("n"), "best").alias("above"))
                  .collect())
        for r in chosen:
            # Fewer than k candidates in all: everything from the lowest score on is wanted.
            at = r["bin"] if r["bin"] is not None else r["last"]
            low[r["query"]] += at * width
            above[r["query"]] = r["above"] if r["bin"] is not None else 0
            span[r["query"]] = width if r["bin"] is not None else 1
        if width == 1:
            break
        width = max(1, -(-width // BINS))
    found_low = spark.sparkContext.broadcast(low)

    def select(batch):
        rows = []
        for ids, places, scores in _scored(batch, shared.value):
            row, column = np.nonzero((scores >= found_low.value[places]) & (scores > _LOW))
            order = np.lexsort((ids[row], -scores[row, column], column))
            row, column = row[order], column[order]
            rank = np.arange(len(column)) - np.searchsorted(column, column)
            row, column = row[rank < k], column[rank < k]
            rows.append((places[column], ids[row], scores[row, column]))
        if not rows:
            return None
        query, ids, scores = (np.concatenate(c) for c in zip(*rows))
        return {"query": query, "vec_id": ids, "score": scores}

    names = spark.createDataFrame([(i, q["vec_id"]) for i, q in enumerate(queries)], "query long, query_id long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (map_batches(candidates, select, "query long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(names, "query").select("query_id", "rank", "vec_id", "score"))


def nearest(vectors: DataFrame, is_query, k: int = BEST) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best other vectors of each row that is a query."""
    rows = staged(quantised(vectors), "topk-vectors")
    queries = staged(rows.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v")), "topk-queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    result = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for number in range(blocks):
        asked = queries.where(block == number).collect()  # about QUERY_BLOCK vectors
        if asked:
            result = result.unionByName(_search(rows, asked, k))
    return result


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
