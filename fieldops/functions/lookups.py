"""Slices of the lookup table.

``lookup_value`` is the union of the seven small lookup lists (statuses, priorities, types,
trades, client types, pay terms and states).  Its size is fixed by the application, not by
the amount of business data, so every slice here is safe to broadcast into a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_slice(lookup_value: DataFrame, prefix: str, source_table: str) -> DataFrame:
    """(``{prefix}_lookup_id``, ``{prefix}_value``, ``{prefix}_color``) of one lookup list."""
    return F.broadcast(
        lookup_value.where(F.col("source_table") == source_table).select(
            F.col("id").alias(f"{prefix}_lookup_id"),
            F.col("value").alias(f"{prefix}_value"),
            F.col("color").alias(f"{prefix}_color"),
        )
    )


def status_slice(lookup_value: DataFrame, prefix: str = "status", category: str | None = None,
                 values: list[str] | None = None) -> DataFrame:
    """Status rows, optionally of one ``category`` and limited to some ``values``."""
    rows = lookup_value.where(F.col("source_table") == "status")
    if category is not None:
        rows = rows.where(F.col("category") == category)
    if values is not None:
        rows = rows.where(F.col("value").isin(values))
    return F.broadcast(
        rows.select(
            F.col("id").alias(f"{prefix}_lookup_id"),
            F.col("category").alias(f"{prefix}_category"),
            F.col("value").alias(f"{prefix}_value"),
            F.col("color").alias(f"{prefix}_color"),
        )
    )


def attach(df: DataFrame, key: str, slice_df: DataFrame, prefix: str, how: str = "inner") -> DataFrame:
    """Join a lookup slice built with ``prefix`` onto ``df`` by the id column ``key``."""
    joined = df.join(slice_df, df[key] == slice_df[f"{prefix}_lookup_id"], how)
    return joined.drop(f"{prefix}_lookup_id")


def status_id_of(lookup_value: DataFrame, category: str, value: str) -> DataFrame:
    """A one-column frame (``status_id``) holding the id of status ``category``/``value``."""
    return F.broadcast(
        lookup_value.where(
            (F.col("source_table") == "status")
            & (F.col("category") == category)
            & (F.col("value") == value)
        ).select(F.min("id").alias("status_id"))
    )
