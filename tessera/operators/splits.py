"""Random and key-hash splits and samples.

A split is a column computed in the same pass as the rest of the row, so
both sides are written by one scan (partitioned by the split column) and
every row lands in exactly one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def random_split_column(train_share: float = 0.8, seed: int = 42) -> Column:
    """'train' for about ``train_share`` of rows, else 'test', seeded."""
    return F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def hash_split_column(key: Column, train_percent: int = 80) -> Column:
    """Repeatable split from a key: 'train' when xxhash64(key) mod 100 is
    below ``train_percent``. Independent of partitioning."""
    bucket = F.pmod(F.xxhash64(key), F.lit(100))
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A sample without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
