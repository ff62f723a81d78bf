"""Transcript repair against a search over all edits."""

import functools
import hashlib
import random
import re

import pytest

from fieldops.llm import turn_repair
from fieldops.llm.turn_repair import edited_turns, repair_report, repaired_turns

WHOLE = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\x0c\r"


def judged(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        solid = text.rstrip(SPACE)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain(rows):
    """Report of one transcript's rows (turn, role, text), trying every edit."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = judged(rows)
    follower = {"": "u", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, last, inserted):
        found = []
        if i == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 2:
            cost, audit, text = best(i, follower[last], inserted + 1)
            name = "user" if follower[last] == "u" else "assistant"
            found.append((cost + 3, "I" + audit, (name + ":",) + text))
        if i < len(rows):
            cost, audit, text = best(i + 1, last, 0)
            found.append((cost + 4, "D" + audit, text))
            _, role, body = rows[i]
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] == follower[last] or (role[:1], last) == ("s", ""):
                    cost, audit, text = best(i + 1, role[0], 0)
                    found.append((cost + extra, "K" + audit, (f"{role}:{body}",) + text))
                cost, audit, text = best(i + 1, follower[last], 0)
                name = "user" if follower[last] == "u" else "assistant"
                found.append((cost + extra + 3, "R" + audit, (f"{name}:{body}",) + text))
        return min(found, default=(10 ** 9, "", ()))

    cost, audit, lines = best(0, "", 0)
    assert WHOLE.fullmatch("".join(line[0] for line in lines))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(seed):
    """Made-up transcripts with all kinds of faults."""
    draw = random.Random(seed)
    rows = []
    for conv_id in [None, *range(60)]:
        turn = draw.randint(0, 3)
        for _ in range(draw.randint(1, 12)):
            turn += draw.choice([0, 1, 1, 1, 2])
            rows.append((conv_id, draw.choice([turn] * 9 + [None]),
                         draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                         draw.choice(["Yes.", "No!", "Why?\n", "and", "", " \n", None, "é", f"{turn}."])))
    return rows + rows[5:9]


@pytest.mark.parametrize("piece_rows", [20_000, 3])
def test_against_all_edits(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(turn_repair, "PIECE_ROWS", piece_rows)
    rows = invented(piece_rows)
    data = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, piece int")
    got = {r[0]: tuple(r)[1:] for r in repair_report(data).collect()}
    want = {}
    for conv_id, *row in rows:
        want.setdefault(conv_id, []).append(tuple(row))
    assert got == {k: plain(v) for k, v in want.items()}
    lines = {}
    for r in repaired_turns(edited_turns(data)).orderBy("piece", "place", "step").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv_id, report in got.items():
        assert hashlib.sha256("\n".join(lines.get(conv_id, [])).encode()).hexdigest() == report[-1]


def test_one_long_transcript(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PIECE_ROWS", 20)
    rows = [(7, i, "user" if i % 3 else "assistant", f"{i}." if i % 7 else f"{i}") for i in range(200)]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [tuple(r)[1:] for r in repair_report(data).collect()] == [plain([r[1:] for r in rows])]


def test_empty_table(spark):
    data = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(data).count() == 0
