"""The best documents for each item of a fixed set, ranked by the terms they share.

One automaton (Aho-Corasick) finds all terms of all items in a single pass over a document's text, so no
index of the documents is built.  A blank on either side guards each term against being found inside
a longer one, and the number that the automaton reports leads to the items holding the term.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.  A document
scores, for every term of the item (repeats included), weight * ((10**9 * tf) div (1000 * tf + 8 * m)):

* weight: floor(1000 * ln((2 * N + 2) / (2 * df + 1))) for N documents with terms, df of which hold this one
* m: 25 + (75 * n * N) div L for a document of n terms, with L terms in all documents

Null and empty texts hold no terms; such items find nothing.  Rows of ``items`` that share an id form one
item: equal rows count once and the terms of different texts add up.  Repeated document rows are documents of
their own.  Equal scores are ordered by doc_id, null first.  Columns other than those named are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm.common import map_batches, prepare_workers, read_table, staged

TOP = 10
#: Items are searched in blocks of about so many item terms; executors hold a block in memory.
BLOCK_TERMS = 200_000
#: Scores held at once: documents times items.
BLOCK_SCORES = 2_000_000
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of terms mapped to themselves (A-Z to a-z), all others to blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_automata: dict[str, object] = {}
_NO_ID = -2 ** 63  # stands for a null doc_id, which sorts first


def item_terms(items: DataFrame) -> DataFrame:
    """How often each item holds each of its terms: item_id, term, uses."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (items.select("item_id", "text").distinct()
            .select("item_id", F.explode(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0))).alias("term"))
            .groupBy("item_id", "term").agg(F.count("*").alias("uses")))


def _automaton(key: str, terms: list[str]):
    """The automaton of ``terms``, built once per Python worker."""
    import ahocorasick

    if key not in _automata:
        _automata.clear()
        found = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        _automata[key] = found
    return _automata[key]


def term_counts(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Per document: ``n`` (its terms), and ``found`` and ``tf``: which of ``terms`` it holds, how often."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)
    key = hashlib.sha256(" ".join(terms).encode()).hexdigest()

    def count(batch: pa.RecordBatch) -> dict:
        automaton = _automaton(key, shared.value)
        sizes, found, times = [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            plain = (text or b"").translate(_FOLD)
            sizes.append(len(plain.split()))
            held = Counter(map(itemgetter(1), automaton.iter(f" {plain.decode()} ")))
            found.append(np.fromiter(held.keys(), "<i4", len(held)).tobytes())
            times.append(np.fromiter(held.values(), "<i8", len(held)).tobytes())
        return {"doc_id": batch.column("doc_id"), "n": sizes, "found": found, "tf": times}

    return map_batches(documents.select("doc_id", "text"), count, "doc_id long, n long, found binary, tf binary")


def _document_frequencies(counts: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""
    def add_up(batch: pa.RecordBatch) -> dict:
        held = np.bincount(np.frombuffer(b"".join(batch.column("found").to_pylist()), "<i4"))
        return {"term": np.flatnonzero(held), "documents": held[held > 0]}

    sums = np.zeros(terms, np.int64)
    for row in (map_batches(counts.select("found"), add_up, "term int, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator()):
        sums[row["term"]] = row["documents"]
    return sums


class Scorer:
    """Scores batches of documents for all items of a block and keeps the best of each item."""

    def __init__(self, weights: np.ndarray, postings: np.ndarray, items: int, documents: int, all_terms: int,
                 top: int):
        self._weights, self._items, self._top = weights, items, top
        self._documents, self._all_terms = documents, all_terms
        terms, self._holder, self._uses = postings  # sorted by term
        self._first = np.searchsorted(terms, np.arange(len(weights) + 1))
        self._best = np.empty((3, 0), np.int64)  # item, score, doc_id
        self._least = np.ones(items, np.int64)

    def add(self, ids: np.ndarray, sizes: list[int], found: list[bytes], times: list[bytes]) -> None:
        step = max(1, BLOCK_SCORES // self._items)
        for at in range(0, len(ids), step):
            part = slice(at, at + step)
            self._add(ids[part], sizes[part], found[part], times[part])

    def _add(self, ids, sizes, found, times) -> None:
        row = np.repeat(np.arange(len(ids)), [len(f) // 4 for f in found])
        term, tf = np.frombuffer(b"".join(found), "<i4"), np.frombuffer(b"".join(times), "<i8")
        length = np.array([25 + 75 * n * self._documents // max(1, self._all_terms) for n in sizes], np.int64)
        value = self._weights[term] * (10 ** 9 * tf // (1000 * tf + 8 * length[row]))
        holders = self._first[term + 1] - self._first[term]
        use = np.arange(holders.sum()) + np.repeat(self._first[term] - np.cumsum(holders) + holders, holders)
        scores = np.zeros(len(ids) * self._items, np.int64)
        np.add.at(scores, np.repeat(row * self._items, holders) + self._holder[use],
                  np.repeat(value, holders) * self._uses[use])
        row, item = np.nonzero(scores.reshape(len(ids), self._items) >= self._least)
        both = np.hstack((self._best, [item, scores[row * self._items + item], ids[row]]))
        both = both[:, np.lexsort((both[2], -both[1], both[0]))]
        place = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        self._best = both[:, place < self._top]
        last = both[:, place == self._top - 1]
        self._least[last[0]] = last[1]

    def best(self) -> np.ndarray:
        return self._best


def _block_matches(documents: DataFrame, postings: list, top: int) -> DataFrame:
    """Every task's best documents for the items of one block: item_id, doc_id, score."""
    spark = documents.sparkSession
    terms = sorted({r["term"] for r in postings})
    ids = list({r["item_id"]: None for r in postings})
    term_number, item_number = ({v: i for i, v in enumerate(values)} for values in (terms, ids))
    counts = staged(term_counts(documents, terms), "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    held = _document_frequencies(counts, len(terms))
    n_documents = total["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    table = np.array(sorted((term_number[r["term"]], item_number[r["item_id"]], r["uses"]) for r in postings), np.int64).T
    shared = spark.sparkContext.broadcast((weights, table, len(ids), n_documents, total["terms"] or 0, top))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            keys = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            scorer.add(keys, *(batch.column(c).to_pylist() for c in ("n", "found", "tf")))
        item, points, keys = scorer.best()
        yield pa.RecordBatch.from_arrays([
            pa.array([ids[i] for i in item], pa.int64()), pa.array(keys, pa.int64(), mask=keys == _NO_ID),
            pa.array(points, pa.int64())], names=["item_id", "doc_id", "score"])

    prepare_workers(spark)
    return counts.mapInArrow(score, "item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest scores above 0 for each item (item_id, text)."""
    terms = staged(item_terms(items), "item-terms")
    blocks = math.ceil(terms.count() / BLOCK_TERMS)
    found = documents.sparkSession.range(0).selectExpr("id AS item_id", "id AS doc_id", "id AS score")
    for block in range(blocks):
        postings = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if postings:
            found = found.unionByName(_block_matches(documents, postings, top))
    order = [F.desc("score"), F.asc_nulls_first("doc_id")]
    best = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(256)))
    for keys in (["item_id", "part"], ["item_id"]):  # many tasks report each item
        best = (best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                .where(F.col("rank") <= top))
    return best.select("item_id", "rank", "doc_id", "score")


def run_best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
