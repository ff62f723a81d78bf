"""Keyset (cursor) paging, newest first.

A page keeps the rows whose ``(ts, id)`` is lexicographically below the cursor, sorts them by
both keys descending and returns the first ``size``.  Every returned row carries
``total_count`` (rows kept before the limit) and the next cursor (the last returned row's key).
Following next cursors until an empty page returns every kept row exactly once.

Plan shape: the limit is a ``TakeOrderedAndProject`` (a partial top-k in every task, so no
task ever holds more than ``size`` rows per partition); the count is a scalar subquery over a
partial aggregate; the next cursor is computed over the ``size`` returned rows only.  Nothing
sends the whole input to one partition.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CURSOR_ID = "ffffffff-ffff-ffff-ffff-ffffffffffff"
DEFAULT_PAGE_SIZE = 10
UUID_TEXT = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)


def parse_instant(value: str | dt.datetime | None) -> dt.datetime | None:
    """Read an ISO-8601 instant; text without a zone is UTC.  Malformed text raises."""
    if value is None or isinstance(value, dt.datetime):
        if isinstance(value, dt.datetime) and value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value
    text = value.strip()
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed


def instant_col(value: str | dt.datetime | None) -> Column:
    """A timestamp literal of ``value``, or the current time when it is None."""
    parsed = parse_instant(value)
    if parsed is None:
        return F.current_timestamp()
    return F.lit(parsed).cast("timestamp")


def before_cursor(ts: Column, key: Column, cursor_ts: Column, cursor_id: Column) -> Column:
    """``(ts, key) < (cursor_ts, cursor_id)``, written as an OR so scans can use it."""
    return (ts < cursor_ts) | ((ts == cursor_ts) & (key < cursor_id))


def cursor_bounds(cursor_ts=None, cursor_id=None, as_of=None) -> tuple[Column, Column]:
    """The two cursor halves; each defaults on its own (to ``as_of`` and the all-f id).  An id
    that is no UUID is an error."""
    if cursor_id is not None and not UUID_TEXT.fullmatch(cursor_id):
        raise ValueError(f"malformed cursor id: {cursor_id!r}")
    ts = instant_col(cursor_ts if cursor_ts is not None else as_of)
    key = F.lit(cursor_id.lower() if cursor_id is not None else DEFAULT_CURSOR_ID)
    return ts, key


def keyset_page(df: DataFrame, size: int = DEFAULT_PAGE_SIZE, cursor_ts=None, cursor_id=None,
                as_of=None, ts_col: str = "created_at", id_col: str = "id") -> DataFrame:
    """One newest-first page of ``df`` with ``total_count`` and the next cursor on each row."""
    if size is None or size < 0:
        raise ValueError("page size must be a non-negative integer")
    c_ts, c_id = cursor_bounds(cursor_ts, cursor_id, as_of)
    kept = df.where(before_cursor(F.col(ts_col), F.col(id_col), c_ts, c_id))
    total = kept.select(F.count(F.lit(1))).scalar()
    order = [F.col(ts_col).desc(), F.col(id_col).desc()]
    page = kept.orderBy(*order).limit(size)
    last = F.min(F.struct(F.col(ts_col), F.col(id_col))).over(Window.partitionBy())
    return (
        page.withColumn("_last", last)
        .select(
            *df.columns,
            total.cast("bigint").alias("total_count"),
            F.col("_last")[ts_col].alias("next_cursor_ts"),
            F.col("_last")[id_col].alias("next_cursor_id"),
        )
        .orderBy(*order)
    )


def first_pages_by_parent(df: DataFrame, parent_col: str, size: int = DEFAULT_PAGE_SIZE,
                          as_of=None, ts_col: str = "created_at", id_col: str = "id") -> DataFrame:
    """The first page of every parent in one pass: ``rank``, ``total_count`` and cursor.

    The top ``size`` rows per parent come from ``row_number() <= size``, which Spark plans as
    a group limit applied before and after the shuffle, so a parent holding a large share of
    the rows sends at most ``size`` rows per task.  Counts are a partial aggregate.
    """
    c_ts, c_id = cursor_bounds(None, None, as_of)
    kept = df.where(before_cursor(F.col(ts_col), F.col(id_col), c_ts, c_id))
    w = Window.partitionBy(parent_col).orderBy(F.col(ts_col).desc(), F.col(id_col).desc())
    top = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)
    last = F.min(F.struct(F.col(ts_col), F.col(id_col))).over(Window.partitionBy(parent_col))
    top = top.withColumn("_last", last)
    counts = kept.groupBy(parent_col).agg(F.count(F.lit(1)).alias("total_count"))
    return top.join(counts, parent_col).select(
        *df.columns,
        F.col("rank").cast("int").alias("rank"),
        F.col("total_count").cast("bigint").alias("total_count"),
        F.col("_last")[ts_col].alias("next_cursor_ts"),
        F.col("_last")[id_col].alias("next_cursor_id"),
    )
