"""Packed sequences hold every id once, within all limits and with little padding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldops.llm import packing
from fieldops.llm.packing import Example, Limits, pack_documents, packed, sequence_segments


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 64), Limits(64, 8, 20), Limits(50, 5, 1)])
def test_limits_hold_and_nothing_is_lost(limits, monkeypatch):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 50)
    draw = random.Random(1)
    sizes = [draw.choice([1, 1, 7, 30, 63, 64, 65, 500]) for _ in range(400)]
    rows = [Example(i, np.arange(n, dtype="<u4").tobytes(), draw.randint(0, n)) for i, n in enumerate(sizes)]
    silent = [r.silent for r in rows]
    seen = {i: [] for i in range(len(sizes))}
    for s in packed(iter(rows), limits):
        assert 0 < sum(n for _, _, n in s.segments) <= limits.tokens
        assert len(s.segments) <= limits.segments
        loss = sum(max(0, a + n - max(a, silent[e.doc_id])) for e, a, n in s.segments)
        assert loss == s.loss_tokens <= limits.loss_tokens
        for e, a, n in s.segments:
            assert n > 0
            seen[e.doc_id].append((a, a + n))
    for i, size in enumerate(sizes):
        parts = sorted(seen[i])
        assert parts[0][0] == 0 and parts[-1][1] == size
        assert all(a[1] == b[0] for a, b in zip(parts, parts[1:]))


def test_documents_against_the_tokenizer(spark):
    # Made-up texts: markers, runs of white space, contractions, other scripts, control characters.
    texts = [None, "", " ", "  two  blanks \n\n next", "I'll say 'tis don't. x  y", "<|endoftext|> x", "é́ ½ ²3",
             "한글 ​ ﻿漢字 \U0001f600!", "a\x00b \x1cc\x85d \t e", "word " * 5000, "trailing ", "\n lead",
             " ᠎ x   y", "_under_ score's '", "ʼn ß ǆ"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(9, texts[9], 7), (None, "no id", 7)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start long"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces = {}
    sequences = got.collect()
    for s in sequences:
        ids, at = np.frombuffer(s.ids, "<u4"), 0
        for doc_id, start, length, total in zip(s.doc_ids, s.starts, s.lengths, s.doc_tokens):
            pieces.setdefault(doc_id, []).append((start, ids[at:at + length].tolist(), total))
            at += length
        assert at == len(ids) <= 1024
    for doc_id, text, _ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        parts = sorted(pieces[doc_id])
        copies = sum(r[0] == doc_id for r in rows)
        assert {p[2] for p in parts} == {len(want)}
        assert sum(len(p[1]) for p in parts) == copies * len(want)
        for start, ids, _ in parts:
            assert ids == want[start:start + len(ids)]
    rows = sequence_segments(got).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) == sum(len(s.starts) for s in sequences)


def test_prompts_bear_no_loss(spark):
    # Made-up instruction rows.
    data = spark.createDataFrame([(1, "Name a colour.", "Red")], "doc_id long, ask string, text string")
    row, = pack_documents(data, prompt="ask").collect()
    assert 0 < row.loss_tokens < len(row.ids) // 4


def test_little_padding_and_empty_tables(spark):
    data = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    got = [len(r.ids) // 4 for r in pack_documents(data.coalesce(1)).select("ids").collect()]
    assert sum(1024 - n for n in got) < 1024
    assert pack_documents(data.limit(0)).count() == 0
