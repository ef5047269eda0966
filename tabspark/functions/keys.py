"""Seeded, order-independent randomness derived from row keys.

A split or fold must not depend on partitioning or row order, so instead of
``rand()`` every random choice hashes ``seed:key`` with MD5 and reads the first
15 hex digits as a non-negative 60-bit integer.  The same value is available in
DuckDB as ``('0x' || substr(md5(seed || ':' || key), 1, 15))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """Non-negative 60-bit hash of ``seed:key1:key2...``; keys are cast to text."""
    parts: list[Column] = [F.lit(str(seed))]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, *keys: Column | str) -> Column:
    """A value in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(float(2 ** 60))


def hash_sql(seed: int | str, key_sql: str) -> str:
    """The DuckDB spelling of :func:`seeded_hash` for one key expression."""
    return f"('0x' || substr(md5('{seed}' || ':' || CAST({key_sql} AS VARCHAR)), 1, 15))::BIGINT"
