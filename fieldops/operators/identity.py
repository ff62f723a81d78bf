"""Dense, stable sequence numbers without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task.  Instead rows are
split into buckets, numbered within their bucket, and each bucket is shifted by the number
of rows in all earlier buckets.  The bucket table has at most ``buckets`` rows, so its running
sum is cheap.  Numbers are deterministic for the same input, so a recomputed task after an
executor loss produces the same values.

* :func:`ordered_sequence` keeps the global order of ``order_cols`` (buckets are ranges of a
  dense integer key such as a request sequence); use it where numbers must rise with the key.
* :func:`hashed_sequence` only promises uniqueness (buckets are hash ranges), for ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.session import stage

DEFAULT_BUCKETS = 1024


def _apply_offsets(df: DataFrame, bucket: Column, order_cols: list, start: Column | int,
                   out_col: str) -> DataFrame:
    tagged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(
        sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
        .select("_bucket", "_offset")
    )
    first = F.lit(start) if isinstance(start, int) else start
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(out_col, (first + F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def ordered_sequence(df: DataFrame, key: str, start: Column | int = 1, out_col: str = "seq",
                     bucket_width: int = 100_000) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending order of the integer column ``key``.

    Buckets are ``key div bucket_width``; with a dense key (1..n) every bucket holds at most
    ``bucket_width`` rows and there are n / bucket_width of them.
    """
    bucket = F.floor(F.col(key) / F.lit(bucket_width)).cast("bigint")
    return _apply_offsets(df, bucket, [F.col(key)], start, out_col)


def hashed_sequence(df: DataFrame, key_cols: list[str], start: Column | int = 1,
                    out_col: str = "seq", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Unique numbers ``start .. start + n - 1``, bucketed by a hash of ``key_cols``."""
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(buckets))
    return _apply_offsets(df, bucket, [F.col(c) for c in key_cols], start, out_col)


def rank_by(df: DataFrame, order_cols: list[str], out_col: str = "request_seq",
            buckets: int | None = None) -> DataFrame:
    """Global rank ``1..n`` by ``order_cols`` (ascending) without a single-partition window.

    Rows are range-partitioned into ``buckets`` (default: the session's shuffle partitions)
    by the sort keys (Spark samples the key distribution), ranked inside each bucket and
    shifted by earlier buckets' sizes.  The bucketed rows are stored first: sizes and ranks
    must come from the same buckets, and a second shuffle would sample other bounds.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(df.repartitionByRange(buckets, *order_cols).withColumn(
        "_bucket", F.spark_partition_id()))
    return _apply_offsets(ranged, F.col("_bucket"), [F.col(c) for c in order_cols], 1, out_col)
