"""Stable identifiers.

New rows get ids derived from what the request is (table, batch and request key) instead of
random numbers, so a rerun of the same batch produces the same ids.  The id is the MD5 of
that key shaped as a canonical lower-case UUID version 4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(*parts: Column | str) -> Column:
    """A lower-case UUIDv4-shaped id hashed from ``parts`` (null parts count as empty)."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")).cast("string")
            for p in parts]
    h = F.md5(F.concat_ws("\u0001", *cols))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 8))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def token_from(secret: str, *parts: Column | str) -> Column:
    """A 64-hex-digit token from ``parts`` that only the holder of ``secret`` can compute."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")).cast("string")
            for p in parts]
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat_ws("\u0001", F.lit(secret), *cols), 256)), 256)
