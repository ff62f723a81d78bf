"""Exact many-term substring search through an n-gram candidate join.

Answering a whole table of search terms by testing every term against every text is a
cross product.  Instead:

1. Each term is split into its *literal runs* (the characters between unescaped wildcards).
   Any text matching the term contains every run, hence every n-gram of every run.
2. Each term keys on one gram, the one that fewest other terms have.
3. The corpus is read once.  The distinct n-grams of each lower-cased text, for the gram sizes the
   terms use, look up the terms keyed on them in a broadcast table, and the term's real pattern is
   tested while the text is at hand, so the result is exact and no text or gram is shuffled.
4. Every task passes on the first matches of each term only.

Terms whose literal runs are all shorter than 3 characters use 2- or 1-grams.  Terms with no
literal character at all (only ``%`` and ``_``) match every text at least as long as their
``_`` count; those are answered from per-length top-k lists without any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.patterns import ESCAPE
from fieldops.session import written

MAX_GRAM = 3
#: Terms in one broadcast table; more of them are looked up in several passes over the texts.
BROADCAST_TERMS = 200_000


def literal_runs(term: str | None) -> list[str]:
    """Lower-cased literal runs of a search term (escapes resolved, wildcards split)."""
    if term is None:
        return []
    runs, cur = [], []
    chars = term.lower()
    i = 0
    while i < len(chars):
        c = chars[i]
        if c == ESCAPE and i + 1 < len(chars):
            cur.append(chars[i + 1])
            i += 2
            continue
        if c in "%_" or c == ESCAPE:
            if cur:
                runs.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    if cur:
        runs.append("".join(cur))
    return runs


def literal_runs_col(term: Column) -> Column:
    """Column form of :func:`literal_runs`: a left fold over the term's characters that
    tracks the current run and whether the previous character was an unused escape."""
    chars = F.split(F.lower(term), "")
    init = F.struct(
        F.array().cast("array<string>").alias("runs"), F.lit("").alias("cur"),
        F.lit(False).alias("esc"),
    )

    def close(acc):
        return F.when(acc["cur"] != "", F.array_append(acc["runs"], acc["cur"])).otherwise(
            acc["runs"])

    def step(acc, c):
        return (
            F.when(acc["esc"], F.struct(acc["runs"].alias("runs"),
                                        F.concat(acc["cur"], c).alias("cur"),
                                        F.lit(False).alias("esc")))
            .when(c == ESCAPE, F.struct(acc["runs"].alias("runs"), acc["cur"].alias("cur"),
                                        F.lit(True).alias("esc")))
            .when(c.isin("%", "_"), F.struct(close(acc).alias("runs"), F.lit("").alias("cur"),
                                             F.lit(False).alias("esc")))
            .otherwise(F.struct(acc["runs"].alias("runs"), F.concat(acc["cur"], c).alias("cur"),
                                F.lit(False).alias("esc")))
        )

    return F.aggregate(chars, init, step, close)


def grams_of(text: Column, n: int) -> Column:
    """Distinct character n-grams of ``text`` (empty when the text is shorter than ``n``).

    One regex pass with a zero-width lookahead captures the ``n`` characters starting at
    every position, so the cost is linear in the text length.  (A per-position ``substring``
    inside a lambda would rescan the text, and re-evaluate any expression the text was
    derived from, for every position.)
    """
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1))


def many_term_matches(terms: DataFrame, corpus: DataFrame, limit: int,
                      order_cols: list[str]) -> DataFrame:
    """Top ``limit`` corpus rows per term, ordered by ``order_cols``.

    ``terms`` has ``term``, ``pattern`` (LIKE pattern, non-null) and ``runs`` (literal runs).
    ``corpus`` has ``text`` and the order columns.
    Returns ``term``, ``rank`` and the order columns.
    """
    longest = F.aggregate(F.col("runs"), F.lit(0), lambda acc, r: F.greatest(acc, F.char_length(r)))
    terms = written(terms.withColumn("n", F.least(longest, F.lit(MAX_GRAM))), "search-terms")
    grams = F.array_distinct(F.flatten(F.array(*[_run_grams(F.col("runs"), F.col("n"), n)
                                                 for n in range(1, MAX_GRAM + 1)])))
    term_grams = terms.where(F.col("n") > 0).select("term", "pattern", F.explode(grams).alias("gram"))
    sharing = term_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sharing"))
    plain = F.when(~F.col("term").rlike(r"[%_\\]"), F.lower("term"))
    keyed = (term_grams.join(sharing, "gram").groupBy("term", "pattern")
             .agg(F.min_by("gram", F.struct("sharing", "gram")).alias("gram")).withColumn("plain", plain))
    counts = {r["n"]: r["count"] for r in terms.where(F.col("n") > 0).groupBy("n").count().collect()}
    texts = corpus.select(*order_cols, F.lower("text").alias("ltext"))
    text_grams = texts.select("*", F.explode(F.flatten(F.array(*[
        grams_of(F.col("ltext"), n) for n in sorted(counts) or [MAX_GRAM]]))).alias("gram"))
    contained = F.when(F.col("plain").isNotNull(), F.contains("ltext", "plain")).otherwise(
        F.like("ltext", F.col("pattern"), F.lit(ESCAPE)))
    parts = max(1, -(-sum(counts.values()) // BROADCAST_TERMS))
    found = reduce(DataFrame.unionByName, (
        text_grams.join(F.broadcast(keyed.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part)), "gram")
        .where(contained).select("term", *order_cols) for part in range(parts)))
    in_order = Window.partitionBy("term").orderBy(*order_cols)
    by_grams = (found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= limit)
                .select("term", F.col("rank").cast("int").alias("rank"), *order_cols))
    return by_grams.unionByName(_wildcard_only(terms, corpus, limit, order_cols))


def _run_grams(runs: Column, chosen: Column, n: int) -> Column:
    """The n-grams of every run when the term's gram size ``chosen`` is ``n``, else []."""
    grams = F.flatten(F.transform(runs, lambda r: grams_of(r, n)))
    return F.when(chosen == n, grams).otherwise(F.array().cast("array<string>"))


def _wildcard_only(terms: DataFrame, corpus: DataFrame, limit: int,
                   order_cols: list[str]) -> DataFrame:
    """Terms made only of ``%`` and ``_``: the first ``limit`` texts of at least ``u``
    characters, ``u`` being the term's ``_`` count.

    The distinct ``u`` values form a small sorted array (a scalar subquery).  Each text gets
    the level of the largest ``u`` it satisfies; the top ``limit`` texts per level are kept,
    and the answer for level ``i`` is the top ``limit`` of all kept texts at level ``>= i``.
    """
    wild = terms.where(F.col("n") == 0).withColumn(
        "u", F.char_length(F.regexp_replace(F.lower("term"), "[^_]", ""))
    )
    levels = wild.agg(F.array_sort(F.collect_set("u")).alias("levels")).scalar()
    docs = corpus.where(F.col("text").isNotNull()).select(
        *order_cols, F.char_length(F.lower("text")).alias("len")
    )
    docs = docs.withColumn("_levels", levels)
    docs = docs.withColumn("level", F.size(F.filter("_levels", lambda x: x <= F.col("len"))))
    docs = docs.where(F.col("level") > 0).drop("_levels")
    w_level = Window.partitionBy("level").orderBy(*order_cols)
    kept = docs.withColumn("r", F.row_number().over(w_level)).where(F.col("r") <= limit)
    spread = kept.select(*order_cols, F.explode(F.sequence(F.lit(1), F.col("level"))).alias("idx"))
    w_idx = Window.partitionBy("idx").orderBy(*order_cols)
    per_idx = spread.withColumn("rank", F.row_number().over(w_idx)).where(F.col("rank") <= limit)
    wild = wild.withColumn("idx", F.array_position(levels, F.col("u")).cast("int"))
    return wild.join(per_idx, "idx").select(
        "term", F.col("rank").cast("int").alias("rank"), *order_cols
    )
