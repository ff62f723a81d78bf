"""Removing every byte that lies in a long string which also starts elsewhere in the corpus.

A string of ``LENGTH`` bytes is repeated if it starts at two places of any documents, the same
document included.  Texts are UTF-8 bytes and strings never cross documents.

1. Every string has an anchor: the smallest hashed ``GRAM`` in it (the last one of equals).  Equal
   strings have equal anchors at equal places, so only strings with a repeated anchor can repeat.
   The strings that share an anchor form a run.  Copies inside a longer copy have whole runs in
   common, and those are settled by counting.
2. What is left of the runs, at the edges of copies and around edits, is cut into pieces of
   ``PIECE`` strings, placed relative to the anchor.  The bytes that all strings of a piece share
   are its core.  Pieces whose core is unique end here, and equal pieces are settled by counting.
3. The others are written as short strings - the bytes before the core, one symbol for the core, the
   bytes behind it - and each task sorts all their suffixes (:mod:`fieldops.llm.suffix_array`).
   Strings that repeat are neighbours in that order.  A core with more than ``MOST_PIECES`` different
   surroundings, a passage quoted very often, is instead decided by counting its strings' hashes, so
   that no task has to hold it.

Null texts are empty and nothing is removed from texts shorter than ``LENGTH``.  Repeated rows are
copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.common import broadcast_if_small, map_batches, mix64, read_table, staged, with_group_totals
from fieldops.llm.hashing import prefix_sums, range_hashes
from fieldops.llm.suffix_array import suffix_array

LENGTH = 400
GRAM = 32
PIECE = 32
MOST_PIECES = 2000
SYMBOLS = 200_000
_POSITION_BITS = 28
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _combined(hashes: np.ndarray, *numbers: np.ndarray) -> np.ndarray:
    for number in numbers:
        hashes = mix64(hashes * _FACTOR + number.astype(np.uint64))
    return hashes


def _data(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def runs(sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first string, last string, anchor's hash) of the runs of one text."""
    size = len(sums) - 1
    count, width = size - length + 1, length - GRAM + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    at = np.arange(size - GRAM + 1)
    grams = range_hashes(sums, at, at + GRAM)
    last = np.uint64((1 << _POSITION_BITS) - 1)
    # The smaller hash wins, then the later position.
    keys = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | (last - at.astype(np.uint64))
    blocks = -(-len(keys) // width) + 1
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    best = np.minimum(ahead[:count], behind[width - 1:width - 1 + count])
    anchors = (last - (best & last)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return anchors[first], first, np.append(first[1:], count) - 1, grams[anchors[first]]


def _row_key():
    return F.xxhash64("doc_id", "text").alias("row")


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def run(batch):
        columns: list[tuple] = []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
            sums = prefix_sums(_data(text))
            anchor, first, last, gram = runs(sums, length)
            whole = _combined(range_hashes(sums, first, last + length), anchor - first, last - first)
            columns.append((np.full(len(anchor), row), anchor, first, last, gram.view(np.int64), whole.view(np.int64)))
        return dict(zip(("row", "anchor", "first", "last", "gram", "whole"), map(np.concatenate, zip(*columns))))

    return staged(map_batches(documents.select(_row_key(), "text"), run,
                              "row long, anchor int, first int, last int, gram long, whole long"), "passage-runs")


def _pieces(documents: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The pieces of all runs that go on: their place, core, whole, and the bytes around the core."""
    per_row = staged(open_runs.groupBy("row").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list(F.col("anchor") - F.col("last")).alias("near"),
        F.collect_list(F.col("anchor") - F.col("first")).alias("far")), "passage-open-runs")
    # Ids fit a broadcast for longer than the arrays do; then only texts with open runs are shuffled.
    texts = (documents.select(_row_key(), "text").join(broadcast_if_small(per_row.select("row")), "row", "left_semi")
             .join(broadcast_if_small(per_row, "anchors"), "row"))

    def run(batch):
        found = []
        for row, text, anchors, near, far in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "anchors", "near", "far"))):
            data = _data(text)
            sums, size = prefix_sums(data), len(data)
            anchors, near, far = np.array(anchors), np.array(near) // PIECE, np.array(far) // PIECE
            counts = far - near + 1
            anchor = np.repeat(anchors, counts)
            number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - near, counts)
            core = anchor - number * PIECE  # its first byte is the start of the piece's last string
            core_end = core - PIECE + 1 + length
            start, end = np.maximum(core - PIECE + 1, 0), np.minimum(core + length, size)
            gram = range_hashes(sums, anchor, anchor + GRAM)
            cores = _combined(range_hashes(sums, core, core_end), gram, number)
            wholes = _combined(range_hashes(sums, start, end), gram, number, core - start, end - core)
            raw = data.tobytes()
            found.append((np.full(len(core), row), core, cores.view(np.int64), wholes.view(np.int64),
                          [raw[a:b] for a, b in zip(start.tolist(), core.tolist())],
                          [raw[a:b] for a, b in zip(core_end.tolist(), end.tolist())]))
        names = ("row", "at", "core", "whole", "before", "behind")
        columns = list(zip(*found))
        return dict(zip(names, [*map(np.concatenate, columns[:4]), *([x for c in part for x in c] for part in columns[4:])]))

    return staged(map_batches(texts, run, "row long, at int, core long, whole long, before binary, behind binary"),
                  "passage-pieces")


def repeated_strings(pieces: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
    """For pieces (core, bytes before, bytes behind) which of their strings occur in two pieces.

    Strings are numbered by how many bytes they hold before the core.
    """
    width = 2 * PIECE
    table = np.zeros((len(pieces), width), np.int64)
    table[:, :] = -1 - np.arange(table.size).reshape(table.shape)  # symbols that occur only once
    names = {core: i for i, core in enumerate(dict.fromkeys(p[0] for p in pieces))}
    for i, (core, before, behind) in enumerate(pieces):
        table[i, PIECE - 1 - len(before):PIECE - 1] = np.frombuffer(before, np.uint8)
        table[i, PIECE - 1] = 256 + names[core]
        table[i, PIECE:PIECE + len(behind)] = np.frombuffer(behind, np.uint8)
    symbols = table.ravel()
    order = suffix_array(symbols)
    order = order[order % width < PIECE]
    strings = np.lib.stride_tricks.sliding_window_view(symbols, PIECE)
    same = np.zeros(len(order) + 1, bool)
    for first in range(0, len(order) - 1, 100_000):
        part = order[first:first + 100_001]
        same[first + 1:first + len(part)] = (strings[part[:-1]] == strings[part[1:]]).all(1)
    found = np.zeros(len(symbols), bool)
    found[order[same[:-1] | same[1:]]] = True
    return [np.flatnonzero(f[:PIECE][::-1]) for f in found.reshape(table.shape)]


def _edges(pieces: DataFrame, length: int) -> DataFrame:
    """(row, first, last): strings of unsettled pieces that repeat, as the outermost two of each."""
    wholes = pieces.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(
        "row", "at", "before", "behind")).alias("one"))
    kinds = staged(with_group_totals(wholes, ["core"], "whole", [F.count("*").alias("kinds")], "kinds > 1")
                   .select("core", "copies", "kinds", "one.*"), "passage-edges")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def decide(rows: list[tuple]) -> pa.RecordBatch:
            found = [(row, at, strings) for (_, row, at, _, _), strings in zip(
                rows, repeated_strings([(r[0], r[3], r[4]) for r in rows])) if len(strings)]
            return pa.RecordBatch.from_arrays([
                pa.array([f[0] for f in found], pa.int64()),
                pa.array([f[1] - int(f[2][-1]) for f in found], pa.int32()),
                pa.array([f[1] - int(f[2][0]) for f in found], pa.int32())], names=["row", "first", "last"])

        for batch in batches:
            for piece in zip(*(c.to_pylist() for c in batch.columns)):
                if len(waiting) * 2 * PIECE >= SYMBOLS and piece[0] != waiting[-1][0]:
                    yield decide(waiting)
                    waiting = []
                waiting.append(piece)
        if waiting:
            yield decide(waiting)

    columns = ["core", "row", "at", "before", "behind"]
    # Few bytes but much work: a fixed number of tasks keeps Spark from putting them together.
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_out = (kinds.where(F.col("kinds") <= MOST_PIECES).select(*columns).repartition(tasks, "core")
                  .sortWithinPartitions("core").mapInArrow(sort, "row long, first int, last int"))
    # Very common cores: every string is its core with the bytes it takes from both sides.
    taken = F.explode(F.sequence(F.lit(0), F.lit(PIECE - 1))).alias("taken")
    strings = (kinds.where(F.col("kinds") > MOST_PIECES).select(*columns, taken)
               .where((F.length("before") >= F.col("taken")) & (F.length("behind") >= PIECE - 1 - F.col("taken")))
               .select("row", (F.col("at") - F.col("taken")).alias("first"), F.xxhash64(
                   "core", "taken", F.expr("right(hex(before), 2 * taken)"),
                   F.expr(f"left(hex(behind), 2 * ({PIECE - 1} - taken))")).alias("string")))
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    common = strings.join(repeated, "string").select("row", "first", F.col("first").alias("last"))
    return sorted_out.unionByName(common)


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, spans): for documents with repeated strings, named by a hash of id and text, the byte
    spans (start, end) to remove; spans may overlap."""
    found = _runs(documents, length)
    repeated = staged(
        with_group_totals(found, ["gram"], "row", [F.count("*").alias("n"), F.min("whole").alias("low"),
                                                   F.max("whole").alias("high")], "n > 1")
        .select(*found.columns, (F.col("low") < F.col("high")).alias("differ")), "passage-repeated-runs")
    copied = with_group_totals(repeated, ["gram", "whole"], "row", [F.count("*").alias("copies")], "copies > 1")
    # Of equal runs one goes on if other runs with its anchor may share strings with it.
    going_on = (repeated.where("differ").groupBy("gram", "whole")
                .agg(F.min(F.struct("row", "anchor", "first", "last")).alias("one")).select("one.*"))
    pieces = _pieces(documents, going_on, length)
    settled = with_group_totals(pieces.select("row", "at", "core", "whole", F.length("before").alias("before"),
                                              F.length("behind").alias("behind")),
                                ["core", "whole"], "row", [F.count("*").alias("copies")], "copies > 1")
    inner = settled.select("row", (F.col("at") - F.col("before")).alias("first"),
                           (F.col("at") - PIECE + 1 + F.col("behind")).alias("last")).where("first <= last")
    spans = (copied.select("row", "first", "last").unionByName(inner)
             .unionByName(_edges(pieces, length)))
    return spans.groupBy("row").agg(F.collect_list(F.struct(
        F.col("first").alias("start"), (F.col("last") + length).alias("end"))).alias("spans"))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept`` (the remaining bytes)."""
    spans = staged(repeated_spans(documents, length), "passage-spans")
    rows = documents.select("doc_id", _row_key(), "text").join(broadcast_if_small(spans, "spans"), "row", "left")

    def run(batch):
        found = []
        for text, parts in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data = _data(text)
            change = np.zeros(len(data) + 1, np.int64)
            for part in parts or ():
                change[part["start"]] += 1
                change[part["end"]] -= 1
            removed = np.cumsum(change[:-1]) > 0
            kept = data[~removed].tobytes()
            found.append((len(data), int(removed.sum()), int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()),
                          hashlib.sha256(kept).hexdigest(), kept))
        return ({"doc_id": batch.column("doc_id")}
                | dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), zip(*found))))

    return map_batches(rows, run, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                  "kept_sha256 string, kept binary")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur elsewhere."""
    return without_repeats(read_table(spark, root, "documents")).drop("kept")
