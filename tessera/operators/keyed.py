"""Key-value operations: reductions, gathering, counting and co-location.

Every reduction goes through built-in aggregates, which Spark splits into a
partial aggregate before the shuffle and a final one after it, so a hot key
costs one partial row per partition rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_keys(df: DataFrame, key: str) -> DataFrame:
    """The key of every pair, duplicates kept."""
    return df.select(key)


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def reduce_by_key_with_total(
    df: DataFrame, key: str, value: str, prefix: str
) -> DataFrame:
    """Sum, minimum and maximum of ``value`` per key, plus one row with a
    NULL key holding the same three over everything (a rollup)."""
    return df.rollup(key).agg(
        F.sum(value).alias(f"{prefix}_sum"),
        F.min(value).alias(f"{prefix}_min"),
        F.max(value).alias(f"{prefix}_max"),
    )


def gather_sorted(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """All values of each key as one ascending list, repeats kept.

    Repeats are first collapsed to (value, times) pairs by a partial
    aggregate, so only distinct values per key cross the shuffle and the
    gathered list is bounded by the number of distinct values (for
    ratings, the catalogue), not by how many rows a hot key has. The list
    is expanded again only in the output row.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_times"))
    gathered = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_times").alias("n")))).alias("_pairs")
    )
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return gathered.select(key, expanded.alias(name))


def distinct_count(df: DataFrame, column: str) -> F.Column:
    """Aggregate expression: distinct values of ``column``, NULL counted as one."""
    has_null = F.max(F.col(column).isNull().cast("int"))
    return F.count_distinct(column) + has_null


def colocate_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows so that all rows of one key share a partition."""
    if partitions is None:
        return df.repartition(key)
    return df.repartition(partitions, key)
