"""Deterministic hash bucketing of users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName

# Spark seeds XXH64 with 42 and uses each argument's hash as the seed for the next. This value
# hashes to 0, so the next argument is hashed with seed 0, matching other systems.
_ZERO_HASH_INPUT = -365884300664092260


def hash_bucket(id_col: ColumnOrName, num_buckets: int) -> Column:
    """Return the unsigned XXH64 hash (seed 0) of an integer id, modulo ``num_buckets``.

    The hash covers the id's little-endian bytes and so depends on the column type: the same id
    can map to different buckets as a 32-bit and as a 64-bit integer.
    """
    signed_hash = F.xxhash64(F.lit(_ZERO_HASH_INPUT), id_col)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")
