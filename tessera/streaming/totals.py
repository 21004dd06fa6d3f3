"""Publish the running totals of a stream as small tables, one per micro-batch.

The totals are a stateful aggregation whose state (one row per key) lives in
the checkpoint. After each micro-batch the whole state goes to a new folder,
and readers take the newest finished one. A run removes its own older folders,
so their number does not grow with the batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.session import session_conf
from tessera.sources.files import file_system

#: Newest tables that a run keeps, so that a reader can finish the one it has begun.
KEPT = 5
_PREFIX = "batch-"


def start_totals(
    totals: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True, state_partitions: int = 8
) -> StreamingQuery:
    """Publish all rows of the aggregation ``totals`` after each micro-batch.

    A batch replayed after a failure is published again from the same state,
    so nothing is added twice. Partial aggregates reduce each input partition
    to one row per key before the shuffle, so a few state partitions (fixed at
    the first start and kept in the checkpoint) serve any input volume.
    """
    spark = totals.sparkSession
    mine: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink_dir}/{_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(folder)
        mine.append(folder)
        while len(mine) > KEPT:
            fs, path = file_system(spark, sink_dir)
            fs.delete(path(mine.pop(0)), True)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(state_partitions)}):
        return writer.start()


def read_totals(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """The newest finished table under ``sink_dir``; before the first batch, no rows."""
    fs, path = file_system(spark, sink_dir)
    found = fs.listStatus(path(sink_dir)) if fs.exists(path(sink_dir)) else []
    names = sorted((name for status in found if (name := status.getPath().getName()).startswith(_PREFIX)), reverse=True)
    for name in names:
        if fs.exists(path(f"{sink_dir}/{name}/_SUCCESS")):
            return spark.read.schema(schema).parquet(f"{sink_dir}/{name}")
    return spark.createDataFrame([], schema)
