"""Writing table versions and appends in the layout that :class:`~fieldops.sources.tables.Tables`
reads (``<root>/<table>.parquet``).

Parquet folders have no in-place update.  A changed table is written whole under a new root; appends
add one folder per batch to the table.  Writers never delete anything.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fieldops.sources.tables import table_path


def write_version(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as the whole of ``table`` under ``root``, where it must not exist yet."""
    path = table_path(root, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left Parquet files, be it without rows, at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def append_rows(df: DataFrame, root: str, table: str, batch: str = "0") -> str:
    """Add ``df`` to ``table`` under ``root`` as ``batch``; return the batch's folder.

    A batch that has been written already stays as it is, so a rerun adds no rows.
    """
    path = os.path.join(table_path(root, table), f"batch={batch}")
    if not _is_written(df.sparkSession, path):
        df.write.mode("append").parquet(path)
    return path
