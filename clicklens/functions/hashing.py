"""Seeded hashes that make sampling reproducible on any data layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: str, key: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 text ``seed + ':' + key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def hash_fraction(seed: str, key: Column) -> Column:
    """The first 8 hex digits of :func:`seeded_md5` as an unsigned integer over 2**32, in [0, 1)."""
    head = F.substring(seeded_md5(seed, key), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2**32))
