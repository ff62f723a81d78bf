"""Near-duplicate groups against comparing all pairs of documents."""

import random
import re

import pytest

from fieldops.llm import neardup
from fieldops.llm.components import connected_components

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def plain(rows, width):
    sets = [(i, shingles(t, width)) for i, t in rows]
    component = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if component[i] != component[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return {i: (len(s), component[i], component[i] == i) for i, s in sets}


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 900])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    rng = random.Random(11)
    texts = [None, "", " \t", "One", "one", "two words", "é É", "é é"]
    for _ in range(6):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 120))]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, k1 string")
    got = neardup.near_duplicates(frame, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain(rows, 2)


def test_one_row_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "a"), (5, text, "a"), (3, text + " end", "b"), (None, text, "c"), (7, None, "d"), (8, None, "e")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = neardup.drop_near_duplicates(spark, frame, "")
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "8", "None"]
    assert neardup.near_duplicates(frame.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(200, 300), (9, 9), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(71)} | {200: 200, 300: 200}
