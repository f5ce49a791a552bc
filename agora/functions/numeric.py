"""Numeric column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round half up to ``digits`` decimals.

    ``round`` on a double rounds the exact binary value, so 1.005 becomes 1.0; adding
    a tiny epsilon before flooring makes values that print as a half round up,
    which is what a report reader expects.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)


def hash_fraction(key: Column | str, seed: int | str = 0) -> Column:
    """A repeatable number in [0, 1) from a key.

    The first eight hex digits of MD5(seed ':' key), read as an unsigned 32-bit
    integer and divided by 2^32.  The value depends only on the key, never on
    partitioning or row order, so samples and splits are reproducible anywhere
    (including outside Spark).
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)
