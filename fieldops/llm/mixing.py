"""Mixing sources to target weights on a low-discrepancy schedule.

The documents of a source form a stream in hashed order, cut into blocks of ``BLOCK_WORDS`` words.
A schedule of slots decides which source gives the next block: slot t maps the fractional part of
t times the golden ratio through the cumulative targets, so every stretch of the schedule is close
to the target weights.  The slots of a source are ranked and joined with its blocks in turn; a
source that must give more than it has starts again.  The last slot of a source is cut to its
target, so each source gives its target to the word.

Targets share the size of the whole corpus by weight.  None exceeds ``MAX_REPEATS`` times its
source's size; the excess goes to the others by weight.  Sizes are numbers of words.  Texts that are
null or blank have size 0 and give nothing.  Rows without a source form a source of their own, last
in order.  Reruns give the same mix; equal rows may swap their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm.common import broadcast_if_small, map_batches, read_table, staged

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 256
_GOLDEN = 0.6180339887498949
_ORDER_GROUPS = 4096
_SLOT_GROUP = 65536


def sized(documents: DataFrame) -> DataFrame:
    """doc_id, source, two content hashes and the number of words of every document."""
    rows = documents.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("k1"),
                            F.xxhash64("text", "doc_id").alias("k2"), "text")

    def run(batch):
        return ({c: batch.column(c) for c in ("doc_id", "source", "k1", "k2")}
                | {"size": [len((t or "").encode("utf-8", "surrogatepass").split())
                            for t in batch.column("text").to_pylist()]})

    return staged(map_batches(rows, run, "doc_id long, source string, k1 long, k2 long, size long"),
                  "mixing-sizes")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: source, source_size, target (double) and quota (whole words).

    The windows here run over one row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("most", MAX_REPEATS * F.col("source_size"))
               .withColumn("level", F.col("most") / F.col("weight")))
    # Sources in the order in which they reach their limit: once the common level of the rest is
    # not above a source's own, no later source is limited either.
    rising = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy())
    share = (everything - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("share", share)
    common = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(
        Window.partitionBy())["share"]
    return staged(sources.withColumn("common", common)
                  .withColumn("target", F.least(F.col("most").cast("double"),
                                                F.col("common") * F.col("weight")))
                  .select("source", "source_size", "target", F.round("target").cast("long").alias("quota")),
                  "mixing-targets")


def _streamed(sizes: DataFrame) -> DataFrame:
    """Documents with their first word's position in their source's stream."""
    rows = sizes.withColumn("part", F.shiftrightunsigned("k1", 64 - _ORDER_GROUPS.bit_length() + 1))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("source", "part").orderBy("k1", "k2")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("start", F.col("offset") + F.col("before"))
            .drop("s", "p", "part", "offset", "before"))


def _ceil_div(value: Column, by: Column | int) -> Column:
    return F.ceil(value / by).cast("long")


def schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: slot, source, block and words (how many words of the block)."""
    blocks = _ceil_div(F.col("source_size"), BLOCK_WORDS)
    passes = F.floor(F.col("quota") / F.col("source_size"))
    rest = F.col("quota") - passes * F.col("source_size")
    sources = (targets.where("quota > 0").withColumn("blocks", blocks).withColumn("rest", rest)
               .withColumn("slots", (passes * F.col("blocks") + _ceil_div(F.col("rest"), BLOCK_WORDS))))
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    sources = staged(sources.withColumn("high", F.sum("slots").over(upto))
                     .withColumn("low", F.col("high") - F.col("slots")), "mixing-slots")
    total, count = sources.agg(F.coalesce(F.max("high"), F.lit(0)), F.count("*")).first()
    # Slots find their source by cells of the unit interval, so that the join has a key.
    cells = max(1, min(total, 4 * count))
    cell = lambda at: F.floor(at * cells / max(total, 1)).cast("long")
    spread = sources.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1e-6))))
    points = (sources.sparkSession.range(total).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") * _GOLDEN) % 1.0 * total)
              .withColumn("cell", cell(F.col("point"))))
    placed = (points.join(broadcast_if_small(spread), "cell")
              .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
              .select("slot", "source", F.floor(F.col("slot") / _SLOT_GROUP).alias("part")))
    counts = placed.groupBy("source", "part").count()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    ranked = (placed.withColumn("own", F.row_number().over(
                  Window.partitionBy("source", "part").orderBy("slot")) - 1)
              .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .select("slot", "source", (F.col("offset") + F.col("own")).alias("rank")))
    # The schedule misses a source's number of slots by a few at most: those follow at its end.
    given = counts.groupBy("source").agg(F.sum("count").alias("given")).withColumnRenamed("source", "s")
    late = (sources.join(given, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
            .select("source", F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"))
            .select((F.col("rank") + total).alias("slot"), "source", "rank"))
    facts = sources.select(F.col("source").alias("s"), "slots", "blocks", "rest", "source_size")
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0)
    return (ranked.unionByName(late).join(facts, F.col("source").eqNullSafe(F.col("s")))
            .where("rank < slots").withColumn("block", F.col("rank") % F.col("blocks"))
            .select("slot", "source", "block", F.when(
                last, F.col("rest") - F.col("block") * BLOCK_WORDS).otherwise(F.lit(BLOCK_WORDS)).alias("words")))


def mixed(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken and the content hashes k1 and k2."""
    sizes = sized(documents)
    targets = source_targets(sizes)
    rows = staged(_streamed(sizes), "mixing-streams")
    end = F.col("start") + F.col("size")
    block = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))
    pieces = (rows.where("size > 0").select("source", "start", "size", block.alias("block"))
              .withColumn("first", F.greatest(F.col("start") - F.col("block") * BLOCK_WORDS, F.lit(0)))
              .withColumn("last", F.least(end - F.col("block") * BLOCK_WORDS, F.lit(BLOCK_WORDS))))
    # How often each block is taken whole, and how many words of it by a slot that is cut.
    uses = (schedule(targets).groupBy(F.col("source").alias("s"), F.col("block").alias("b"))
            .agg(F.count_if(F.col("words") == BLOCK_WORDS).alias("whole"),
                 F.coalesce(F.sum(F.when(F.col("words") < BLOCK_WORDS, F.col("words"))), F.lit(0)).alias("cut")))
    words = (F.col("whole") * (F.col("last") - F.col("first"))
             + F.greatest(F.least("last", "cut") - F.col("first"), F.lit(0)))
    taken = (pieces.join(uses, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
             .groupBy(F.col("source").alias("s"), F.col("start").alias("at")).agg(F.sum(words).alias("taken")))
    known = targets.select(F.col("source").alias("t"), "source_size", "target")
    return (rows.join(taken, F.col("source").eqNullSafe(F.col("s")) & (F.col("start") == F.col("at"))
                      & (F.col("size") > 0), "left")
            .join(broadcast_if_small(known), F.col("source").eqNullSafe(F.col("t")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "k1", "k2"))


def run_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixed(read_table(spark, root, "documents")).drop("k1", "k2")


def mix_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns.

    Documents stay whole: the one at which a source's target ends is taken if at least half of it
    is inside.
    """
    uses = staged(mixed(documents).groupBy("k1", "k2").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("_times"))
        .where("_times > 0"), "mixing-uses")
    rows = documents.select(F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2"),
                            F.struct(*documents.columns).alias("_row"))
    return (rows.join(broadcast_if_small(uses), ["k1", "k2"])
            .select("_row", F.explode(F.sequence(F.lit(1), "_times"))).select("_row.*"))
