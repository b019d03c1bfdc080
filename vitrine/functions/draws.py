"""Reproducible random draws.

``rand(seed)`` depends on how rows fall into partitions, so a retried or
re-partitioned job would draw differently.  Instead every draw hashes its own
inputs: ``seeded_hash(seed, tag, *keys)`` is the first eight hex digits of the
MD5 of the ``|``-joined arguments, read as an unsigned 32-bit number.  The same
seed, tag and keys always give the same value, on any partitioning and in any
SQL engine that has ``md5``.  Use one tag per kind of draw.

``fast_uniform_int`` uses Spark's xxhash64 instead, for draws made once per
row of a large output where MD5 would dominate the cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 1 << 32


def _text(value: Column | str | int) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def seeded_hash(seed: int, tag: str, *keys: Column | str | int) -> Column:
    """A 32-bit draw in [0, 2**32) determined by seed, tag and keys."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[_text(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_int(lo: int, hi: int, seed: int, tag: str, *keys: Column | str | int) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    span = hi - lo + 1
    return (F.lit(lo) + seeded_hash(seed, tag, *keys) % F.lit(span)).cast("bigint")


def fast_uniform_int(lo: int, hi: int, seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform integer in [lo, hi] from Spark's native xxhash64.

    For draws made once per output row of a large job: several times
    cheaper than the MD5 draw and equally independent of partitioning, but
    only Spark computes it.
    """
    span = hi - lo + 1
    mixed = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (F.lit(lo) + F.pmod(mixed, F.lit(span))).cast("bigint")


def uniform_cents(lo: float, hi: float, seed: int, tag: str, *keys: Column | str | int) -> Column:
    """A uniform amount in [lo, hi] in whole cents, as a double."""
    lo_c, hi_c = round(lo * 100), round(hi * 100)
    cents = uniform_int(lo_c, hi_c, seed, tag, *keys)
    return (cents / F.lit(100.0)).cast("double")
