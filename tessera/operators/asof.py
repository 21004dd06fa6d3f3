"""As-of joins: what a growing value was at given moments.

The moments asked for are few against the events. They are gathered into one sorted
array a key, in which each event finds the first moment that it counts for; events
then reduce to one row a moment on their own side of the shuffle. So neither a hot key
nor a long history gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_below(ascending: Column, value: Column) -> Column:
    """How many elements of an ascending array are less than ``value``, by binary search."""
    steps = F.sequence(F.floor(F.log2(F.size(ascending))).cast("int"), F.lit(0))
    return F.aggregate(
        F.transform(steps, lambda s: F.pow(F.lit(2), s).cast("int")), F.lit(0),
        lambda found, step: F.when(F.get(ascending, found + step - 1) < value, found + step).otherwise(found),
    )


def largest_until(
    moments: DataFrame, events: DataFrame, keys: list[str], moment: str, time: str, value: str, name: str
) -> DataFrame:
    """``moments`` with the largest ``value`` among the events of the same ``keys`` whose ``time``
    is not later than ``moment``, as ``name`` (null if there is none). Repeated moments stay."""
    asked = moments.groupBy(*keys).agg(F.sort_array(F.collect_set(moment)).alias("_moments"))
    placed = events.select(*keys, time, value).join(asked, keys).select(
        *keys, value, F.get("_moments", count_below(F.col("_moments"), F.col(time))).alias(moment)
    )
    # Events after the last moment have none.
    newest = placed.filter(F.col(moment).isNotNull()).groupBy(*keys, moment).agg(F.max(value).alias(name))
    so_far = Window.partitionBy(*keys).orderBy(moment)
    answers = asked.select(*keys, F.explode("_moments").alias(moment)).join(newest, [*keys, moment], "left")
    return moments.join(answers.withColumn(name, F.max(name).over(so_far)), [*keys, moment], "left")
