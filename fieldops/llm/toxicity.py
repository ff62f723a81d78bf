"""Toxicity scores from a linear classifier over character n-grams.

Each distinct n-gram of a text is one feature.  Its value is the naive Bayes log-count ratio
of the n-gram between toxic and clean training texts, so the linear model starts from features
that already lean the right way.  Training reads a bounded number of labelled rows
(``TRAIN_TOXIC`` and ``TRAIN_CLEAN``); the intercept is then set back to the share of toxic texts
among all labels, so a score means the same however large the tables are.  Scoring reads every
text to its end.

Texts that are null or shorter than an n-gram have no features and get the model's base score.
Label rows with a null id or a label other than 0 and 1 are ignored; a document labelled both
ways counts as toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.common import map_batches, mix64, read_table, staged

GRAM = 5
BUCKET_BITS = 20
TRAIN_TOXIC = 3000
TRAIN_CLEAN = 6000
FEATURES = 6000
MIN_DOCUMENTS = 5
HELD_OUT_FOLDS = 5


@dataclass(frozen=True)
class Model:
    """``weights`` by n-gram bucket (zero: not a feature) and the intercept ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        grams = gram_buckets(text)
        total = self.bias + float(self.weights[grams[self.weights[grams] != 0]].sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(total, -500, 500))))


def _buckets(text: str | None) -> np.ndarray:
    """The bucket of the n-gram at every position of the lower-cased text."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes) - GRAM + 1
    if n < 1:
        return np.empty(0, np.int32)
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += codes[k:n + k]
    return (mix64(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def gram_buckets(text: str | None) -> np.ndarray:
    """The distinct n-gram buckets of a text, ascending."""
    return np.unique(_buckets(text))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: one id in ``HELD_OUT_FOLDS``."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def _training_rows(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """(toxic, grams) of a bounded, repeatable choice of labelled documents, and the log-odds by
    which all labels are more toxic than that choice."""
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    shift = float(np.log(max(1.0, sizes.get(1, 0) / TRAIN_TOXIC))
                  - np.log(max(1.0, sizes.get(0, 0) / TRAIN_CLEAN)))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.where("toxic = 1").orderBy(*order).limit(TRAIN_TOXIC)
              .unionByName(known.where("toxic = 0").orderBy(*order).limit(TRAIN_CLEAN)))
    # At most TRAIN_TOXIC + TRAIN_CLEAN pairs of numbers, so the broadcast is bounded.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def grams(batch):
        return {"toxic": batch.column("toxic"),
                "grams": [gram_buckets(t).tobytes() for t in batch.column("text").to_pylist()]}

    return staged(map_batches(rows.select("toxic", "text"), grams, "toxic int, grams binary"),
                  "toxicity-grams"), shift


def _ratios(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most telling buckets and their log-count ratios."""
    def count(batch):
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for toxic, grams in zip(batch.column("toxic").to_pylist(),
                                batch.column("grams").to_pylist()):
            counts[toxic, np.frombuffer(grams, np.int32)] += 1
        seen = np.flatnonzero(counts.sum(0))
        return {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    total = F.col("clean") + F.col("toxic")
    ratio = (F.log((F.col("toxic") + 1) / (sizes.get(1, 0) + 2))
             - F.log((F.col("clean") + 1) / (sizes.get(0, 0) + 2)))
    best = (map_batches(rows, count, "bucket int, clean long, toxic long")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(total >= MIN_DOCUMENTS)
            .select("bucket", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(total)).alias("tells"))
            .orderBy(F.desc("tells"), "bucket").limit(FEATURES).collect())
    return (np.array([r["bucket"] for r in best], np.int64),
            np.array([r["ratio"] for r in best], np.float64))


def _fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray,
         width: int, steps: int = 200, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression by Adam over (row, column, value) entries; the last weight is the
    intercept."""
    weights, mean, square = (np.zeros(width + 1) for _ in range(3))
    for step in range(1, steps + 1):
        logits = np.bincount(rows, values * weights[columns], len(target)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - target) / len(target)
        slope = np.append(np.bincount(columns, values * error[rows], width), error.sum())
        slope[:-1] += ridge * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on labelled documents outside the held-out fold.

    Without any usable label every text scores 0 (clean).
    """
    rows, shift = _training_rows(documents, labels)
    buckets, ratios = _ratios(rows)
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    slot[buckets] = np.arange(len(buckets))

    def select(batch):
        found = [slot[np.frombuffer(g, np.int32)] for g in batch.column("grams").to_pylist()]
        return {"toxic": batch.column("toxic"), "slots": [f[f >= 0].tobytes() for f in found]}

    examples = map_batches(rows, select, "toxic int, slots binary").collect()
    examples.sort(key=lambda r: (r["toxic"], bytes(r["slots"])))
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not any(r["toxic"] for r in examples):
        return Model(weights, -500.0)
    slots = [np.frombuffer(r["slots"], np.int32) for r in examples]
    columns = np.concatenate(slots)
    fitted = _fit(np.repeat(np.arange(len(slots)), [len(s) for s in slots]), columns,
                  ratios[columns], np.array([r["toxic"] for r in examples], np.float64),
                  len(buckets))
    weights[buckets] = fitted[:-1] * ratios
    return Model(weights, float(fitted[-1]) + shift)


def score(documents: DataFrame, model: Model, keep: list[str], name: str = "score") -> DataFrame:
    """``documents`` cut to the columns ``keep``, with a column ``name`` from 0 to 1 for each text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in documents.select(*keep).schema)

    def run(batch):
        rate = shared.value.score
        return ({c: batch.column(c) for c in keep}
                | {name: [rate(t) for t in batch.column("_scored_text").to_pylist()]})

    return map_batches(documents.select(*keep, F.col("text").alias("_scored_text")), run,
                       f"{schema}, `{name}` double")


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    documents = read_table(spark, root, "documents")
    model = train(documents, read_table(spark, root, "labels"))
    return score(documents, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    model = train(documents, read_table(spark, root, "labels"))
    scored = score(documents, model, documents.columns, "_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")
