"""Token files against the tokenizer itself, over odd texts."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from fieldops.llm.token_files import END_ID, TOKENIZER_FILE, read_token_files, write_token_files


def test_round_trip(spark, tmp_path):
    # Made-up texts: markers, contractions, accents apart from their letters, other scripts.
    texts = ["", None, " \n", "Hello, world!! it's I'LL", "<|endoftext|> x", "<|ENDOFTEXT|>", "é ́ É",
             "aжb İ ﬁ ½ 123,4", "한글 하 ​﻿", "word " * 30_000, "Hello, world!! it's I'LL",
             "a\x00b\x85c\xa0d\x1ce", "don't. 'tis ..., \"q\""]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", "x"), (-5, "first", "x")]
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string"), folder)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    got = read_token_files(spark, folder).orderBy("start").collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in want]
    start = 0
    for r, (_, text, _) in zip(got, want):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    few = read_token_files(spark, folder, doc_ids=[4, 9]).collect()
    assert {r.doc_id: bytes(r.ids) for r in few} == {r.doc_id: bytes(r.ids) for r in got if r.doc_id in (4, 9)}


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert read_token_files(spark, folder).count() == 0
