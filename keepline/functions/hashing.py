"""Deterministic hashing and sampling. Values depend only on a row's key, so they survive retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    isnull,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from keepline.settings import SEED


def seeded_digest(key: Column, seed: int | str = SEED) -> Column:
    """Return the hex MD5 of '<seed>:<key>', which any SQL engine can reproduce."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def seeded_bucket(key: Column, num_buckets: int, seed: int | str = SEED) -> Column:
    """Hash the key to a bucket from 0 to `num_buckets` - 1, using the first 32 bits of its digest."""
    return (
        conv(substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("bigint")
        % num_buckets
    ).cast("int")


def seeded_uniform(salt: str, *keys: Column, seed: int = SEED) -> Column:
    """Return a uniform pseudorandom value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *keys), 11) / float(2**53)


def row_fingerprint(
    columns: Sequence[Column | str], prefix: str = "_fingerprint"
) -> dict[str, Column]:
    """Return two named 64-bit hashes that identify a row. Nulls are skipped, so add null flags for nullable columns.

    Across a trillion distinct rows, the probability of any collision on both hashes is about 1 in 10**15.
    """
    return {f"{prefix}_{salt}": xxhash64(lit(salt), *columns) for salt in (1, 2)}


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the column names and row contents, independent of row order."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return md5(
        concat_ws(",", lit(",".join(columns)), F.sum(row_hash.cast("decimal(28, 0)")))
    )
