"""The whole pipeline over the smallest tables and the tables with odd rows."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_to_token_files(spark, folder):
    got = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = got.orderBy("start").collect()
    assert rows and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
