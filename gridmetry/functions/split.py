"""Reproducible day split for the peak model.

``randomSplit`` draws per partition, so the same days land in a different
split when the data is partitioned differently.  Here each date gets a fixed
bucket from a multiplicative hash of its yyyymmdd number:

    bucket = ((yyyymmdd + seed) * 2654435761 mod 2^32) mod 100

computed in 64-bit integers.  The split depends on nothing but the date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetry.functions.calendar import yyyymmdd

# Knuth's multiplicative hashing constant (2^32 / golden ratio).
HASH_MULTIPLIER = 2654435761
HASH_MODULUS = 2**32
BUCKETS = 100


def day_bucket(d: str | Column = "date", seed: int = 42) -> Column:
    """Bucket 0-99 of a date."""
    h = F.pmod((yyyymmdd(d) + F.lit(seed)) * F.lit(HASH_MULTIPLIER), F.lit(HASH_MODULUS))
    return F.pmod(h, F.lit(BUCKETS)).cast("int")


def split_of(bucket: str | Column, train_share: float = 0.8) -> Column:
    """'train' when the bucket is below ``train_share`` * 100, else 'test'."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    cut = int(round(train_share * BUCKETS))
    return F.when(b < cut, F.lit("train")).otherwise(F.lit("test"))
