"""Join-key helpers for outer joins over keys that are often null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in keys for rows without a key: enough that null-key rows spread over
# every shuffle partition of a large cluster.
NULL_KEY_SPREAD = 4096


def spread_null_key(key: Column, *salt: Column, spread: int = NULL_KEY_SPREAD) -> Column:
    """The join key, with a null replaced by one of ``spread`` negative stand-ins picked by
    hashing ``salt``.

    In an outer join every null key hashes to the same shuffle partition; the
    stand-ins spread those rows instead.  The join condition must also require
    the original key to be non-null, so a stand-in never matches a real key.
    """
    return F.coalesce(key, -1 - F.pmod(F.xxhash64(*salt), F.lit(spread)))
