"""Finished jobs that resemble open ones, on small made-up tables."""

import random

import pyarrow as pa

from fieldops.plans import history
from tables import table, ts

STATUSES = [{"id": v, "source_table": "status", "value": v} for v in ("Open", "In Progress", "Completed", "Delayed")]


def jobs(spark, rows):
    names = ("id", "trade_id", "status_id", "scope_of_work", "created_at")
    return table(spark, "project", [dict(zip(names, r)) for r in rows], {"is_deleted": False})


def test_ties_case_and_blocks(spark, monkeypatch):
    old, new = ts("2024-01-01"), ts("2024-02-01")
    project = jobs(spark, [
        ("o1", "t1", "Open", "Fix the SINK, the sink!", old), ("o2", "t1", "In Progress", "...", old),
        ("o3", "t2", "Open", "fix", old), ("o4", None, "Open", "fix", old),
        ("f1", "t1", "Completed", "sink the fix", old), ("f2", "t1", "Completed", "Fix; the; Sink", new),
        ("f3", "t1", "Completed", "the sink fix", new), ("f4", "t1", "Completed", "fix a door", new),
        ("f5", "t1", "Completed", "", new), ("f6", "t1", "Delayed", "fix the sink", new)])
    lookups = table(spark, "lookup_value", STATUSES)
    want = [("o1", 1, "f2", 1.0), ("o1", 2, "f3", 1.0), ("o1", 3, "f1", 1.0), ("o1", 4, "f4", 0.2)]
    columns = ("project_id", "rank", "past_project_id", "similarity")
    assert sorted(history.similar_past_jobs(project, lookups).select(*columns).collect()) == want
    monkeypatch.setattr(history, "OPEN_JOBS", 1)
    monkeypatch.setattr(history, "FINISHED_JOBS", 2)
    assert sorted(history.similar_past_jobs(project, lookups, k=3).select(*columns).collect()) == want[:3]


def test_most_similar_equals_comparing_sets(monkeypatch):
    monkeypatch.setattr(history, "MATRIX_WORDS", 4)
    monkeypatch.setattr(history, "ROWS", 7)
    rng = random.Random(3)
    asked, known = ([[str(w) for w in {int(rng.expovariate(0.1)) for _ in range(rng.randint(1, 12))}] for _ in range(n)]
                    for n in (40, 700))
    found = history.most_similar(*(pa.chunked_array([pa.array(words)]) for words in (asked, known)), 5)
    want = []
    for i, own in enumerate(map(set, asked)):
        alike = sorted((-len(own & set(words)) / len(own | set(words)), at) for at, words in enumerate(known) if own & set(words))
        want += [(i, at, -share) for share, at in alike[:5]]
    assert list(zip(*(column.tolist() for column in found))) == want
