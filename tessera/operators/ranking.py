"""Global ordering: positions over a whole table and top-k reports.

A window with ORDER BY but no PARTITION BY would move every row into one
task. ``with_position`` instead range-sorts the table across partitions,
counts the rows of each sorted partition (one small row per partition) and
adds each partition's running offset, as a distributed zip-with-index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... in the order of ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is repeatable. The sorted rows are checkpointed to the shared
    checkpoint folder, so both passes over them (partition counts, then
    numbering) see identical partitions even if an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    # One row per partition: the number of rows before it in sort order.
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_part",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_offset"),
        )
    )
    # The id is (partition << 33) + index within the partition.
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + local_index + F.lit(1)
    )
    return numbered.drop("_part", "_row_id", "_offset")


def with_next(df: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
    """Add the next row's ``order`` within ``group`` as ``name``, null for the last row.

    Rows are unique by ``group`` and ``order``. Neighbours are found by position in one sort of
    the table, so a group of any size is spread over many tasks, which a window would not do.
    """
    numbered = with_position(df, [*map(F.col, group), F.col(order)], "_position")
    following = numbered.select(*group, F.col(order).alias(name), (F.col("_position") - 1).alias("_position"))
    return numbered.join(following, [*group, "_position"], "left").drop("_position")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``name``.

    Each partition keeps only its own best ``k`` rows before they are
    merged (a take-ordered plan), so only ``k`` rows per partition move.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
