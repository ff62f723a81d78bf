"""From raw documents to token files for language-model training.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; it is written as Parquet
and read again as the next stage's ``docs``.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldops.llm.common import read_table, staged
from fieldops.llm.decontaminate import drop_contaminated
from fieldops.llm.mixing import mix_documents
from fieldops.llm.neardup import drop_near_duplicates
from fieldops.llm.token_files import write_corpus_tokens
from fieldops.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_documents),
    ("token files", write_corpus_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
