"""Near-duplicate documents by word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches
``similarity`` percent; linked documents form groups.

1. Every text becomes a set of hashed word shingles and a sketch of ``BINS`` values.  The sketch
   is filled in rounds: each round throws all shingles into hashed bins and a bin keeps the
   smallest value of the first round that reaches it.  After ``BINS`` rounds any bin still empty
   gets a round of its own, so every coordinate is filled, at a cost near one pass for long texts.
2. Documents with the same shingle set are one node from here on.  Nodes that agree on all
   ``ROWS`` values of one of the sketch's bands are candidates; a pair at 80 % similarity is
   missed by all 32 bands with a probability of 5e-8.  Buckets never emit pairs: each member
   points to the bucket's smallest node, and connected candidates form a family.
3. Families are compared on full shingle sets.  A family above ``BLOCK_SHINGLES`` is dealt out
   in blocks so that each pair of blocks meets in one task.

Texts that are null or have no words have an empty set and are linked with nothing.  A text with
fewer words than a shingle is one shingle.  Rows without an id take no part and are kept.
Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.common import broadcast_if_small, map_batches, mix64, read_table, staged
from fieldops.llm.components import connected_components
from fieldops.llm.hashing import LOWER, word_hashes

BINS = 128
ROWS = 4
BLOCK_SHINGLES = 1_000_000
_BIN_BITS = BINS.bit_length() - 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BAND_FACTORS = mix64(np.arange(1, BINS + 1, dtype=np.uint64)).reshape(-1, ROWS) | np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct hashed ``width``-word shingles of a text, ascending; A-Z count as a-z."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not len(words):
        return words
    width = min(width, len(words))
    shingles = words[:len(words) - width + 1]
    for k in range(1, width):
        shingles = shingles * _STEP + words[k:len(words) - width + 1 + k]
    shingles = np.sort(mix64(shingles + np.uint64(width)))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """``BINS`` values of which two sets share a part close to their Jaccard similarity."""
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    # Several rounds at once for short texts: about as many throws as fill all bins.
    batch = min(BINS, max(1, 800 // len(shingles)))
    for first in range(0, BINS, batch):
        rounds = np.arange(first, min(BINS, first + batch), dtype=np.uint64)
        thrown = mix64(shingles + (rounds * _STEP)[:, None])
        # Bin, then round, then value: the smallest of a bin comes first.
        keys = np.sort(((thrown >> np.uint64(64 - _BIN_BITS) << np.uint64(64 - _BIN_BITS))
                        | (rounds << np.uint64(64 - 2 * _BIN_BITS))[:, None]
                        | (thrown & np.uint64((1 << (64 - 2 * _BIN_BITS)) - 1))).ravel())
        bins = (keys >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
        heads = np.flatnonzero(np.diff(bins, prepend=-1))
        heads = heads[~filled[bins[heads]]]
        values[bins[heads]] = keys[heads]
        filled[bins[heads]] = True
        if filled.all():
            return values
    for k in np.flatnonzero(~filled):
        values[k] = mix64(shingles ^ mix64(np.array([BINS + k], np.uint64))).min()
    return values


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the sketch."""
    return mix64((mix64(sketch(shingles)).reshape(-1, ROWS) * _BAND_FACTORS).sum(1)).view(np.int64)


def _set_keys(shingles: np.ndarray) -> tuple[int, int]:
    """Two hashes of the whole set; equal sets are treated as copies."""
    return (int(mix64(shingles + _STEP).sum().view(np.int64)),
            int(mix64(shingles * _STEP).sum().view(np.int64)))


def _fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """Per document its shingle count, set hashes and band hashes (none for empty sets)."""
    def run(batch):
        sets = [shingle_set(t, width) for t in batch.column("text").to_pylist()]
        keys = [_set_keys(s) for s in sets]
        return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
                "k1": [k[0] for k in keys], "k2": [k[1] for k in keys],
                "bands": [band_keys(s) if len(s) else None for s in sets]}

    return staged(map_batches(documents.select("doc_id", "text"), run,
                              "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>"),
                  "neardup-fingerprints")


def _families(nodes: DataFrame) -> DataFrame:
    """(node, component) of the graph that links each bucket's members to its smallest node."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = (members.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("top"))
               .where("b <> top").drop("top"))
    links = members.join(buckets, "band").select(F.col("node").alias("a"), "b")
    return connected_components(links)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set of its group (links: Jaccard >= ``percent``).

    Exact: each set is compared with all sets not yet in its group by counting the shingles
    they share.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(int(ids.max()) + 1, np.int32)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    root = np.full(len(sets), -1)
    waiting, waiting_ids, waiting_starts = np.arange(len(sets)), ids, starts
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue:
            x = queue.pop()
            open_now = root[waiting] < 0
            if not open_now.any():
                break
            if open_now.sum() < 0.7 * len(waiting):
                waiting_ids = waiting_ids[np.repeat(open_now, sizes[waiting])]
                waiting = waiting[open_now]
                waiting_starts = np.concatenate(([0], np.cumsum(sizes[waiting])[:-1]))
                open_now = np.ones(len(waiting), bool)
            own = ids[starts[x]:starts[x] + sizes[x]]
            present[own] = 1
            shared = np.add.reduceat(present.take(waiting_ids), waiting_starts)
            present[own] = 0
            union = sizes[x] + sizes[waiting] - shared
            new = waiting[open_now & (100 * shared >= percent * union)]
            root[new] = first
            queue.extend(new.tolist())
    return root


def _links(documents: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between nodes, as one star for each group and task."""
    families = _families(nodes)
    sized = staged(nodes.select("node", "k1", "k2", "n_shingles").join(families, "node"),
                   "neardup-candidates")
    blocks = (sized.groupBy("component")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    tagged = (sized.join(blocks, "component")
              .select(F.col("node").alias("doc_id"), "k1", "k2", "component", "blocks"))
    texts = documents.select("doc_id", "text").join(broadcast_if_small(staged(
        tagged, "neardup-families")), "doc_id")

    def shingles(batch):
        sets = [shingle_set(t, width) for t in batch.column("text").to_pylist()]
        # An id may occur with several texts; only the one that became the node counts.
        same = [i for i, (s, *k) in enumerate(zip(sets, batch.column("k1").to_pylist(),
                                                  batch.column("k2").to_pylist()))
                if _set_keys(s) == tuple(k)]
        rows = batch.take(pa.array(same, pa.int64()))
        return {"node": rows.column("doc_id"), "component": rows.column("component"),
                "blocks": rows.column("blocks"), "shingles": [sets[i].tobytes() for i in same]}

    sets = map_batches(texts, shingles, "node long, component long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array(block)))
    dealt = (sets.withColumn("other", F.explode(others))
             .select("node", "shingles", "component", F.least(block, "other").alias("i"),
                     F.greatest(block, "other").alias("j")))

    def compare(groups: Iterator[pa.RecordBatch] | pa.Table) -> pa.Table:
        rows = dict(zip(groups.column("node").to_pylist(), groups.column("shingles").to_pylist()))
        names = np.array(sorted(rows))
        root = linked_groups([np.frombuffer(rows[n], np.uint64) for n in names.tolist()], percent)
        far = root != np.arange(len(root))
        return pa.table({"a": names[far], "b": names[root[far]]})

    return dealt.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """Per row of ``documents`` with an id: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id that links lead to, the document itself included;
    ``kept`` marks the document of that id.
    """
    documents = documents.where(F.col("doc_id").isNotNull())
    prints = _fingerprints(documents, width)
    nodes = staged(prints.where("n_shingles > 0").groupBy("k1", "k2").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "neardup-nodes")
    groups = connected_components(_links(documents, nodes, width, similarity))
    moved = (nodes.select("k1", "k2", "node", "copies").join(groups, "node", "left")
             .where("copies > 1 or component <> node")
             .select("k1", "k2", F.coalesce("component", "node").alias("component_id")))
    return (prints.drop("bands").join(moved, ["k1", "k2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"))
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(read_table(spark, root, "documents"), width=2)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, with all columns.

    Five-word shingles, 80 % similarity.  Of repeated rows of one id a single row stays.
    """
    groups = staged(near_duplicates(documents), "neardup-groups")
    dropped = groups.where("not kept").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    rest = documents.join(broadcast_if_small(dropped), "doc_id", "left_anti")
    repeated = broadcast_if_small(staged(repeated, "neardup-repeated"))
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (rest.join(repeated, "doc_id", "left_anti").unionByName(once)
            .select(*documents.columns))
