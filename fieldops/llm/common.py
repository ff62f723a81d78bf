"""Helpers shared by the corpus operations: reading tables, staging results, Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.session import scratch_path


BATCH_ROWS = 1000
_LIBRARY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver does, and keep their batches small.

    Texts can be long, so Arrow batches are set to ``BATCH_ROWS`` rows.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", _LIBRARY)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of part files) under ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return a reader of what was written.

    Results used more than once are computed once, and later steps survive lost executors
    because they read files instead of repeating the work.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict] | dict | None],
                schema: str, finish: Callable[[], None] = lambda: None) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it returns columns as a dict (or none).

    ``schema`` is the DDL of the result; the columns are converted to its Arrow types.  ``finish`` is called
    at the end of each task.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))
    prepare_workers(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch) if batch.num_rows else None
            if columns is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in target], schema=target)
        finish()

    return df.mapInArrow(run, schema)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that all their bits depend on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Rows of a few numbers each that fit a broadcast: some tens of megabytes.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, items: str | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; else Spark shuffles the join.

    If rows hold an array ``items``, its elements are counted instead.  Counting runs ``df``, so it should
    be cheap to read again.
    """
    if items is None:
        counted = df.limit(BROADCAST_ROWS + 1).count()
    else:
        counted = df.agg(F.sum(F.size(items))).first()[0] or 0
    return F.broadcast(df) if counted <= BROADCAST_ROWS else df


#: Into how many tasks a group of rows is dealt at most.
PARTS = 64


def with_group_totals(rows: DataFrame, keys: list[str], spread: str, totals: list[Column], where: str) -> DataFrame:
    """``rows`` with ``totals`` over all rows of equal ``keys``, if these totals satisfy ``where``.

    No task gets a whole group, as it would from a window: totals are aggregated before the shuffle, and
    the rows meet them in up to ``PARTS`` parts of a group.  ``spread`` is a column of hashes that differ
    within a group.
    """
    dealt = rows.withColumn("part", F.pmod(spread, F.lit(PARTS)).cast("int"))
    groups = (dealt.groupBy(*keys).agg(*totals, F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
              .where(where))
    seen = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit("parts", i) == 1)
    return dealt.join(groups.withColumn("part", F.explode(seen)).drop("parts"), [*keys, "part"]).drop("part")
