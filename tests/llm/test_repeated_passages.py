"""Removed bytes against looking up every string of a small corpus."""

import hashlib
import random
from collections import Counter

import pytest

from fieldops.llm import repeated_passages


def plain(texts, length):
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1))
    for data in datas:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield len(data), sum(gone), sum(1 for p in bytes(gone).split(b"\0") if p), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most", [repeated_passages.MOST_PIECES, 3])
def test_equals_plain_lookup(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", most)
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(6))
    fresh = lambda n: "".join(word() for _ in range(n // 6))
    passage, page = fresh(700), fresh(3000)
    texts = [None, "", "short", page, page, "a" * 1000, "ab" * 450, fresh(500) + passage[:399], passage + fresh(90)]
    texts += [fresh(rng.randrange(400)) + passage[rng.randrange(200):rng.randrange(450, 700)] + fresh(rng.randrange(400))
              for _ in range(40)]
    for _ in range(25):  # near copies with a few edits
        copy = list(page)
        for _ in range(rng.randrange(1, 8)):
            copy[rng.randrange(len(copy))] = "X"
        texts.append("".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, page, "x"), (None, fresh(600), "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = repeated_passages.without_repeats(frame).collect()
    want = [(r[0], *w) for r, w in zip(rows, plain([r[1] for r in rows], 400))]
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))


def test_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
