"""Join shapes used by the jobs.

Join strategy is left to Catalyst and adaptive execution: a dimension whose
file size is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast on
the strength of that size check, and anything larger is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_inner(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Equi-join; repeated keys multiply."""
    return left.join(right, key, "inner")


def join_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keep every left row; unmatched rows get NULL right columns."""
    return left.join(right, key, "left")


def join_right_via_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Right outer join of a large fact table to a dimension, without
    shuffling the facts: an inner join (the dimension can be broadcast),
    plus the dimension rows whose key no fact uses, found by an anti join
    against the facts' distinct keys (a partial aggregate, at most one row
    per dimension key). Fact columns are NULL in the added rows."""
    matched = facts.join(dim, key, "inner")
    used_keys = facts.select(key).distinct()
    unmatched = dim.join(used_keys, key, "left_anti")
    fact_only = [c for c in facts.columns if c != key]
    filler = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_only]
    unmatched = unmatched.select(key, *filler, *[c for c in dim.columns if c != key])
    return matched.unionByName(unmatched)


def lookup_by_keys(df: DataFrame, keys: DataFrame | list, key: str) -> DataFrame:
    """Rows whose ``key`` is in a list or a table of keys. Each row comes
    back once however often its key is listed; NULL keys match nothing."""
    if isinstance(keys, list):
        wanted = [k for k in keys if k is not None]
        return df.filter(F.col(key).isin(wanted))
    # Distinct keys first: a key listed many times becomes one row before
    # the join, so it cannot skew the join's partitions.
    return df.join(keys.select(key).distinct(), key, "left_semi")
