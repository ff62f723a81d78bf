"""Building small tables under the declared schemas for hand-made cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fieldops.sources.tables import schema_of

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _value(field_type, value):
    if value is None:
        return None
    if isinstance(field_type, T.StructType):
        return tuple(_value(f.dataType, value.get(f.name)) for f in field_type.fields)
    if isinstance(field_type, T.ArrayType):
        return [_value(field_type.elementType, v) for v in value]
    return value


def table(spark, name: str, rows: list[dict], defaults: dict | None = None):
    """A DataFrame of ``rows`` (dicts; absent columns null) with table ``name``'s schema."""
    schema = schema_of(name)
    base = defaults or {}
    data = []
    for r in rows:
        merged = {**base, **r}
        data.append(tuple(_value(f.dataType, merged.get(f.name)) for f in schema.fields))
    return spark.createDataFrame(data, schema)
