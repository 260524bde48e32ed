"""Seeded, layout-independent pseudo-random numbers from a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_unit(key: Column | str, seed: int | str = 0) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>:<key>') as an unsigned int / 2^32.

    The value depends only on the seed and the key, so splits and samples built on it are the same
    on any partitioning and survive task retries.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
