"""Finding and removing training text that repeats benchmark items.

Benchmark texts are cut into n-grams of ``WINDOW`` consecutive words; an item with fewer words is
one n-gram.  They form a hash set, keyed by their longest word, that is broadcast while it is
small enough.  Every position of every document is looked up there, and the document's window
around a hit is verified word by word.  Everything runs in Spark's own expressions.

Texts that are null have no words.  Repeated rows are judged one by one, and rows without an id
as well.  Items without an id or without words match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.common import broadcast_if_small, read_table

WINDOW = 13
#: A document is contaminated from one hit word in twenty on.
HIT_SHARE = 20
#: What stands between words of digits, small letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows with their key (the longest word), its place in the window and the ids of
    the items that hold the window."""
    items = (benchmark.where(F.col("item_id").isNotNull())
             .select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
             .withColumn("n", F.least(F.size("words"), F.lit(WINDOW))))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w), -i, w.alias("key"))))
    return (items.select("item_id", F.explode(F.transform(
                starts, lambda i: F.slice("words", i, F.col("n")))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items"))
            .withColumn("key", longest["key"])
            .withColumn("place", F.array_position("window", F.col("key")).cast("int")))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside matching windows), the sorted ids of the
    matching items, contaminated, and two content hashes that name the row."""
    windows = benchmark_windows(benchmark)
    # Each document starts with an empty word, which stands for the document itself.
    itself = windows.sparkSession.range(1).select(
        F.array(F.lit("")).alias("window"), F.array().cast(windows.schema["items"].dataType).alias("items"),
        F.lit("").alias("key"), F.lit(1).alias("place"))
    scanned = (documents.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2"),
        F.concat(F.array(F.lit("")), words(F.col("text"))).alias("words"))
        .select("doc_id", "k1", "k2", "words", F.posexplode("words").alias("at", "key")))
    start, length = F.col("at") - F.col("place") + 1, F.size("window")
    found = (scanned.join(broadcast_if_small(windows.unionByName(itself)), "key")
             .where((start >= 0) & (F.get("words", start) == F.col("window")[0])
                    & (F.get("words", start + length - 1) == F.get("window", length - 1)))
             .where(F.slice("words", start + 1, length) == F.col("window"))
             .select("doc_id", "k1", "k2", (F.size("words") - 1).alias("n_words"),
                     start.alias("start"), length.alias("length"), "items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    hits = F.collect_set(F.when(F.col("start") > 0, F.struct("start", "length")))
    return (found.groupBy("doc_id", "k1", "k2")
            .agg(F.max("n_words").cast("long").alias("n_words"), hits.alias("hits"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
                 F.count_if(F.col("start") == 0).cast("int").alias("copies"))
            .withColumn("n_hit", F.size(covered).cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "n_words", "n_hit",
                    F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"),
                    "contaminated", "k1", "k2"))


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of every document with the benchmark, with a digest of the matching items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = contamination(documents, read_table(spark, root, "benchmark"))
    bad = found.where("contaminated").select("k1", "k2").distinct()
    keys = documents.withColumns({"_k1": F.xxhash64("doc_id", "text"),
                                  "_k2": F.xxhash64("text", "doc_id")})
    return keys.join(bad, (keys["_k1"] == bad["k1"]) & (keys["_k2"] == bad["k2"]),
                     "left_anti").select(*documents.columns)
