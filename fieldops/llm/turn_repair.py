"""Cheapest repairs of chat transcripts for training, with an audit of every edit.

A transcript is whole if its roles are an optional system turn followed by one or more pairs of a user
and an assistant turn, or if it is empty.  Rows are edited at these costs:

    Keep 0, Rerole to user or assistant 3, Delete 4, Insert an empty user or assistant turn 3

Blank rows (nothing but white space) and duplicates (role and text seen earlier) must be deleted.  A row whose
text does not end in ``.``, ``!`` or ``?`` is truncated and adds 3 unless deleted.  Of all cheapest repairs the
one is taken whose audit, the initials of its edits in order, comes first in ASCII order.

The repair is a cheapest path over nodes (row, role kept last).  An edit letter leads from a node to one other
node, so ranking arcs by their first letter settles every tie between cheapest arcs; pointers along the
best arcs are then doubled to 2, 4, 8, ... edits, which reads out a path without walking it.  Long
transcripts are cut into pieces: each piece first states what it costs to cross it between any two roles, and is
solved once the costs behind it are known.

Rows are ordered by turn (null first), then role, then text (its first 64 characters, then a hash).  Null roles
and texts count as one blank.  A null conv_id is one transcript.  Columns other than the four named are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import prepare_workers, staged

PIECE_ROWS = 20_000
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
_SPACE = " \t\n\x0b\x0c\r"
# The role kept last: none yet, system, user or assistant; then the role that may follow by an insert.
_START, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_FOLLOWER = (_USER, _USER, _ASSISTANT, _USER)
#: Cost of closing a transcript after each state, and the turns that are inserted for it.
_CLOSING = (0, 6, 3, 0)
_TAILS = ("", "IJ", "J", "")
#: Edits in ASCII order.  J and S are I and R with an assistant turn.
_LETTERS = "DIKR"
_ASSISTANT_LETTERS = {"I": "J", "R": "S"}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


def _key(*columns: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws("\n", *columns)))


def _lines(turns: DataFrame) -> DataFrame:
    """Distinct rows with a key of 16 bytes, ``line``."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    said = _key(F.length("role").cast("string"), "role", "text")
    return rows.withColumn("said", said).withColumn(
        "line", _key(*(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("conv_id", "turn")), F.hex("said")))


def _judged(turns: DataFrame) -> DataFrame:
    """Distinct rows without their texts: order, copies, fault and initial of the role."""
    solid = F.rtrim("text", F.lit(_SPACE))
    rows = _lines(turns).select(
        "conv_id", "turn", "role", F.left("text", F.lit(64)).alias("opening"), "said", "line",
        F.when(solid == "", BLANK).when(F.right(solid, F.lit(1)).isin(".", "!", "?"), FINE)
        .otherwise(TRUNCATED).alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    first = (rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn", "line")).alias("first"))
             .select(F.col("first.line").alias("line"), F.lit(True).alias("new")))
    return (rows.join(first, "line", "left")
            .withColumn("fault", F.when(F.col("new").isNull() & (F.col("fault") != BLANK), DUPLICATE)
                        .otherwise(F.col("fault"))))


@functools.lru_cache(maxsize=100_000)
def _row_costs(state: int, fault: int, behind: tuple) -> tuple[tuple, tuple, tuple]:
    """Per role kept before a row: the least cost from here on, the first letter of the best audit and
    the role after it.  ``behind`` has the costs after the row; ``state`` is the row's own role."""
    extra = 3 if fault == TRUNCATED else 0
    arcs = []
    for before in _STATES:
        found = {"D": (4 + behind[before], before)}
        if fault in (FINE, TRUNCATED):
            fits = state == _FOLLOWER[before] or (state, before) == (_SYSTEM, _START)
            if fits:
                found["K"] = (extra + behind[state], state)
            found["R"] = (3 + extra + behind[_FOLLOWER[before]], _FOLLOWER[before])
        arcs.append(found)
    direct = [min(cost for cost, _ in found.values()) for found in arcs]
    costs = []
    for before in _STATES:
        second = _FOLLOWER[before]
        costs.append(min(direct[before], 3 + direct[second], 6 + direct[_FOLLOWER[second]]))
    for before, found in enumerate(arcs):
        found["I"] = (3 + costs[_FOLLOWER[before]], _FOLLOWER[before])
    best = [min((letter, to) for letter, (cost, to) in found.items() if cost == costs[before])
            for before, found in enumerate(arcs)]
    return tuple(costs), tuple(_LETTERS.index(letter) for letter, _ in best), tuple(to for _, to in best)


def _costs_before(states: bytes, faults: bytes, behind: tuple) -> tuple[tuple, list, list]:
    """Costs from the start of a piece on, and each row's best letters and roles after them."""
    offset, letters, roles = 0, [], []
    for state, fault in zip(reversed(states), reversed(faults)):
        least = min(behind)
        offset += least
        behind, letter, role = _row_costs(state, fault, tuple(c - least for c in behind))
        letters.append(letter)
        roles.append(role)
    return tuple(offset + c for c in behind), letters[::-1], roles[::-1]


def _crossing(states: bytes, faults: bytes) -> list[float]:
    """Costs of crossing a piece from any role kept before it to any role kept last in it."""
    ends = [tuple(0.0 if s == end else math.inf for s in _STATES) for end in _STATES]
    columns = [_costs_before(states, faults, end)[0] for end in ends]
    return [columns[after][before] for before in _STATES for after in _STATES]


def _read_out(letters: list, roles: list, entry: int) -> tuple[list[str], int]:
    """Each row's edits on the best path from ``entry``, and the role kept last."""
    rows = len(letters)
    letter = np.array(letters, np.int64)
    role = np.array(roles, np.int64)
    row = np.arange(rows)[:, None] + (letter != _LETTERS.index("I"))
    hop = np.concatenate(((4 * row + role).ravel(), 4 * rows + np.arange(4)))  # nodes behind the last row stay
    path = np.array([entry])
    while path[-1] < 4 * rows:
        path = np.concatenate((path, hop[path]))
        hop = hop[hop]
    path = path[:np.searchsorted(path // 4, rows) + 1]
    taken, after = letter.ravel()[path[:-1]], path[1:] % 4
    edits = "".join(_ASSISTANT_LETTERS.get(_LETTERS[k], _LETTERS[k]) if to == _ASSISTANT else _LETTERS[k]
                    for k, to in zip(taken.tolist(), after.tolist()))
    cuts = np.searchsorted(path[:-1] // 4, np.arange(rows + 1)).tolist()
    return [edits[a:b] for a, b in zip(cuts, cuts[1:])], int(path[-1] % 4)


_PIECE_DDL = ("conv_id long, piece long, whole boolean, lines array<binary>, copies array<long>, states binary, "
              "faults binary, crossing array<double>")
_PIECE_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()), ("lines", pa.list_(pa.binary())),
    ("copies", pa.list_(pa.int64())), ("states", pa.binary()), ("faults", pa.binary()),
    ("crossing", pa.list_(pa.float64()))])


def _pieces(rows: DataFrame) -> DataFrame:
    """Runs of consecutive rows of one transcript.  A piece is ``whole`` if it surely holds all of them."""
    order = ["conv_id", "turn", "role", "opening", "line"]
    prepare_workers(rows.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, run, conversation, begun = TaskContext.get().partitionId() << 32, [], None, False

        def piece(whole: bool) -> pa.RecordBatch:
            lines, roles, faults, copies = zip(*run)
            states = bytes(_INITIALS.get((role or " ")[0], 0) for role in roles)
            faults = bytes(faults)
            values = (conversation, number, whole, lines, copies, states, faults,
                      None if whole else _crossing(states, faults))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _PIECE_SCHEMA)],
                                              schema=_PIECE_SCHEMA)

        for batch in batches:
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if run and (conv_id != conversation or len(run) == PIECE_ROWS):
                    yield piece(begun and conv_id != conversation)
                    begun = conv_id != conversation  # else the next piece goes on with this transcript
                    number, run = number + 1, []
                conversation = conv_id
                run.append(row)
        if run:
            yield piece(False)

    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", "line", "role", "fault", "copies").mapInArrow(cut, _PIECE_DDL))


def _costs_behind(parts: pa.Table) -> pa.Table:
    """For the pieces of one transcript: the costs behind each, from the last to the first."""
    behind, found = _CLOSING, []
    for piece, crossing in sorted(zip(*(parts[c].to_pylist() for c in ("piece", "crossing"))), reverse=True):
        found.append((piece, list(behind), not found))
        behind = tuple(min(crossing[4 * b + a] + behind[a] for a in _STATES) for b in _STATES)
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.list_(pa.float64()), pa.bool_()))],
                    names=["piece", "behind", "last"])


def _entries(parts: pa.Table) -> pa.Table:
    """For the pieces of one transcript: the role kept before each, from the first to the last."""
    leads = {(p, a): b for p, a, b in zip(*(parts[c].to_pylist() for c in ("piece", "entry", "exit")))}
    state, found = _START, []
    for piece in sorted({p for p, _ in leads}):
        found.append((piece, state))
        state = leads[piece, state]
    pieces, states = zip(*found)
    return pa.table({"piece": pa.array(pieces, pa.int64()), "entry": pa.array(states, pa.int32())})


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each piece; of those that are not whole, for every role that may come before."""
    for batch in batches:
        rows = []
        for conv_id, piece, whole, lines, copies, states, faults, behind, last in zip(
                *(c.to_pylist() for c in batch.columns)):
            _, letters, roles = _costs_before(states, faults, tuple(behind or _CLOSING))
            for entry in (_START,) if whole else _STATES:
                edits, end = _read_out(letters, roles, entry)
                edits = [e + "D" * (n - 1) for e, n in zip(edits, copies)]
                if whole or last:
                    edits[-1] += _TAILS[end]
                rows.append((conv_id, piece, whole, entry, end, lines, list(faults), edits))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SOLVED_SCHEMA)],
                                             schema=_SOLVED_SCHEMA)


_SOLVED_DDL = ("conv_id long, piece long, whole boolean, entry int, exit int, lines array<binary>, "
               "faults array<int>, edits array<string>")
_SOLVED_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()), ("entry", pa.int32()),
    ("exit", pa.int32()), ("lines", pa.list_(pa.binary())), ("faults", pa.list_(pa.int32())),
    ("edits", pa.list_(pa.string()))])


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every distinct row of ``turns`` (conv_id, turn, role, text) with its fault and its edits.

    ``edits`` has a letter for each edit made before or on the row and on its repetitions, which
    are deleted: D, I, K, R as above, J for an inserted assistant turn and S for a row that becomes one.
    (piece, place) order the rows of a transcript.
    """
    pieces = staged(_pieces(_judged(turns)), "transcript-pieces")
    parts = pieces.where(~F.col("whole"))
    behind = (parts.select("conv_id", "piece", "crossing").groupBy("conv_id")
              .applyInArrow(_costs_behind, "piece long, behind array<double>, last boolean"))
    solved = staged(pieces.drop("crossing").join(behind, "piece", "left")
                    .select("conv_id", "piece", "whole", "lines", "copies", "states", "faults", "behind", "last")
                    .mapInArrow(_solved, _SOLVED_DDL), "transcript-edits")
    entries = (solved.where(~F.col("whole")).select("conv_id", "piece", "entry", "exit").groupBy("conv_id")
               .applyInArrow(_entries, "piece long, entry int"))
    chosen = solved.where("whole").unionByName(solved.where(~F.col("whole")).join(entries, ["piece", "entry"], "left_semi"))
    edits = chosen.select("piece", F.posexplode(F.arrays_zip("lines", "faults", "edits")).alias("place", "row")).select(
        "piece", "place", F.col("row.lines").alias("line"), F.col("row.faults").alias("fault"), F.col("row.edits").alias("edits"))
    texts = _lines(turns).groupBy("line").agg(*(F.any_value(c).alias(c) for c in ("conv_id", "turn", "role", "text")),
                                              F.count("*").alias("copies"))
    return texts.join(edits, "line").drop("line")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The repaired transcripts row by row: conv_id, piece, place, step (their order), role and text."""
    steps = edited.select("*", F.posexplode(F.split(F.regexp_replace("edits", "D", ""), "")).alias("step", "edit"))
    edit = F.col("edit")
    return steps.where(edit != "").select(
        "conv_id", "piece", "place", "step",
        F.when(edit.isin("I", "R"), "user").when(edit.isin("J", "S"), "assistant").otherwise(F.col("role")).alias("role"),
        F.when(edit.isin("I", "J"), "").otherwise(F.col("text")).alias("text"))


class _Report:
    """Adds up the rows of one transcript."""

    def __init__(self, conv_id: int | None):
        self._id, self._turns, self._last_turn, self._first_turn = conv_id, 0, None, None
        self._faults, self._illegal, self._cost, self._initial = [0] * 4, 0, 0, None
        self._audit, self._hash, self._empty = [], hashlib.sha256(), True

    def add(self, turn, role: str, text: str, copies: int, fault: int, edits: str) -> None:
        if turn is not None and turn != self._last_turn:
            self._turns += 1
            self._first_turn, self._last_turn = turn if self._first_turn is None else self._first_turn, turn
        self._faults[fault] += 1
        self._faults[BLANK if fault == BLANK else DUPLICATE] += copies - 1
        self._illegal += copies - 1 + (self._initial is not None and self._initial + role[:1] not in ("su", "ua", "au"))
        self._initial = role[:1]
        deleted = edits.count("D")
        self._cost += 4 * deleted + 3 * (len(edits) - deleted - edits.count("K"))
        self._cost += 3 * (fault == TRUNCATED and any(e in edits for e in "KRS"))
        self._audit.append(edits.replace("J", "I").replace("S", "R"))
        for edit in edits.replace("D", ""):
            name = role if edit == "K" else "user" if edit in "IR" else "assistant"
            line = f"{name}:{'' if edit in 'IJ' else text}"
            self._hash.update((line if self._empty else "\n" + line).encode())
            self._empty = False

    def row(self) -> tuple:
        gaps = self._last_turn - self._first_turn + 1 - self._turns if self._turns else 0
        return (self._id, gaps, self._faults[BLANK], self._faults[DUPLICATE], self._faults[TRUNCATED], self._illegal,
                self._cost, "".join(self._audit), self._hash.hexdigest())


_REPORT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
               "audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per transcript: its faults, missing turn numbers, role pairs out of order, the cost and audit of its
    repair and a hash of the repaired ``role:text`` lines.  Rows stream through, so texts are never held together."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i > 6 else pa.int64())
                                               for i, c in enumerate(zip(*done))], names=names)

        names = [part.split()[0] for part in _REPORT_DDL.split(", ")]
        last = None
        for batch in batches:
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != last:
                    if current:
                        done.append(current.row())
                    current, last = _Report(conv_id), conv_id
                current.add(*row)
            if done:
                yield flush()
                done.clear()
        if current:
            done.append(current.row())
            yield flush()

    return (edited_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
            .select("conv_id", "turn", "role", "text", "copies", "fault", "edits").mapInArrow(report, _REPORT_DDL))
