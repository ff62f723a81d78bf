"""What earlier work can teach: finished jobs that resemble an open one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.functions.lookups import status_slice
from fieldops.plans.rollups import OPEN_VALUES
from fieldops.session import prepare
from fieldops.sources.tables import Tables

FINISHED_VALUES = ["Completed"]
WORD = r"[\p{L}\p{N}]+"
#: Open and finished jobs that one task compares at a time.
OPEN_JOBS = 20_000
FINISHED_JOBS = 20_000
#: Words counted by matrix product, the most frequent ones of a block; rarer ones have short lists of jobs.
MATRIX_WORDS = 1000
#: Open jobs in one matrix product.
ROWS = 256


def _with_status(jobs: DataFrame, lookup_value: DataFrame, values: list[str]) -> DataFrame:
    status = status_slice(lookup_value, "st", values=values)
    return jobs.join(status, jobs["status_id"] == status["st_lookup_id"], "left_semi")


def most_similar(asked: pa.ChunkedArray, known: pa.ChunkedArray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each list of distinct words in ``asked`` the ``k`` most similar ones in ``known``, earlier ones
    first among equals: both positions and the similarity.

    Every pair is counted, in small numbers that single precision holds exactly.
    """
    def listed(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        sizes = pc.list_value_length(words).to_numpy()
        return pc.list_flatten(words).combine_chunks(), np.repeat(np.arange(len(sizes)), sizes), sizes.astype(np.float32)

    words, owner, sizes = listed(known)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    place = np.empty(len(coded.dictionary), np.int64)  # 0 for the most frequent word
    place[np.argsort(-np.bincount(codes, minlength=len(place)), kind="stable")] = np.arange(len(place))
    codes = place[codes]
    width = min(MATRIX_WORDS, len(place))
    matrix = np.zeros((width, len(sizes)), np.float32)
    matrix[codes[codes < width], owner[codes < width]] = 1
    by_word = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(place)))

    words, asker, asked_sizes = listed(asked)
    found = pc.index_in(words, value_set=coded.dictionary)
    asker = asker[found.is_valid().to_numpy(zero_copy_only=False)]
    found = place[found.drop_null().to_numpy()]
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for first in range(0, len(asked_sizes), ROWS):
        own = asked_sizes[first:first + ROWS, None]
        here = slice(*np.searchsorted(asker, (first, first + ROWS)))
        row, word = asker[here] - first, found[here]
        flags = np.zeros((len(own), width), np.float32)
        flags[row[word < width], word[word < width]] = 1
        counts = flags @ matrix
        for r, w in zip(row[word >= width], word[word >= width]):
            counts[r, owner[by_word[ends[w - 1]:ends[w]]]] += 1
        share = counts / (own + sizes - counts)
        # The k-th best of the groups' maxima is no better than the k-th best of all.
        best = np.maximum.reduceat(share, np.arange(0, len(sizes), 64), axis=1)
        least = np.partition(best, -k, axis=1)[:, -k, None] if best.shape[1] >= k else 0
        job, past = np.nonzero((share >= least) & (counts > 0))
        shared = counts[job, past].astype(float)
        exact = shared / (own[job, 0] + sizes[past] - shared)
        order = np.lexsort((past, -exact, job))
        job, past, exact = job[order], past[order], exact[order]
        top = np.arange(len(job)) - np.searchsorted(job, job) < k
        parts.append((job[top] + first, past[top], exact[top]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def similar_past_jobs(project: DataFrame, lookup_value: DataFrame, k: int = 5) -> DataFrame:
    """For each open job the ``k`` finished jobs of its trade whose scope has most words in common.

    Similarity is the share of common words among all distinct words of both scopes; jobs without a
    common word are left out, and of equally similar ones the newest comes first.  The open jobs of a trade
    are compared with all finished ones in blocks of bounded size, so a trade with most of the jobs is
    spread over many tasks, and every block passes on ``k`` jobs at most.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("scope_of_work"), F.lit(WORD), F.lit(0)))
    jobs = project.where(~F.col("is_deleted")).select("id", "trade_id", "status_id", "created_at", words.alias("words")
                                                 ).where(F.size("words") > 0)
    asked = _with_status(jobs, lookup_value, OPEN_VALUES)
    finished = _with_status(jobs, lookup_value, FINISHED_VALUES)
    blocks = (asked.groupBy("trade_id").agg(F.ceil(F.count("*") / OPEN_JOBS).alias("open_blocks"))
              .join(finished.groupBy("trade_id").agg(F.ceil(F.count("*") / FINISHED_JOBS).alias("past_blocks")), "trade_id"))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        placed = rows.join(blocks, "trade_id").select(
            "trade_id", "id", "created_at", "words", F.pmod(F.xxhash64("id"), f"{own}_blocks").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))
        return placed.toDF(*placed.columns)  # new columns, since both sides are from one table

    def nearest(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by([("created_at", "descending"), ("id", "ascending")])
        job, past, similarity = most_similar(left["words"], right["words"], k)
        return pa.table({"project_id": left["id"].take(job), "past_project_id": right["id"].take(past),
                         "past_created_at": right["created_at"].take(past), "similarity": similarity})

    keys = ["trade_id", "open", "past"]
    found = (spread(asked, "open", "past").groupBy(*keys).cogroup(spread(finished, "past", "open").groupBy(*keys))
             .applyInArrow(nearest, "project_id string, past_project_id string, past_created_at timestamp, similarity double"))
    order = Window.partitionBy("project_id").orderBy(F.desc("similarity"), F.desc("past_created_at"), "past_project_id")
    plans = project.select(F.col("id").alias("past_project_id"), "planned_resolution", "material_parts_needed")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(plans, "past_project_id")
            .select("project_id", "rank", "past_project_id", "similarity", "planned_resolution", "material_parts_needed"))


def run_similar_past_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(prepare(spark), root)
    return similar_past_jobs(t.project, t.lookup_value)
