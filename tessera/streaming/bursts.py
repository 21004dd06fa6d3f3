"""Bursts of payments to one recipient: payments that follow each other closely.

A late payment can lengthen a burst or join two, at any time. So no burst is kept as
stream state: each batch is booked in the payment ledger, and the bursts of the dates
it touches are computed again from there. Payments of one second count as one row
first, which bounds what a busy recipient adds to a task by the seconds of a day. Each
date is published as a new version, of which readers take the newest finished one. They
also join the bursts that pass midnight.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.files import file_system, read_sink
from tessera.streaming.ledger import book_batch, booked_columns, in_partitions, read_ledger

BURST_SCHEMA = (
    "recipient string, burst_start timestamp, burst_end timestamp, payments bigint, amount_sum decimal(38,0), "
    "at_edge boolean, version string, paid_date date"
)
BURST_COLUMNS = ["recipient", "burst_start", "burst_end", "payments", "amount_sum"]
#: Replaced versions of dates that a run keeps, so that readers can finish.
KEPT = 20


def _joined(rows: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """Rows of ``BURST_COLUMNS`` joined where one starts at most the gap after the one before it ended."""
    order = Window.partitionBy(*keys).orderBy("burst_start")
    since = F.unix_micros("burst_start") - F.unix_micros(F.lag("burst_end").over(order))
    opens = F.when(since <= int(gap_seconds * 1_000_000), 0).otherwise(1)
    numbered = rows.withColumn("_opens", opens).withColumn("_burst", F.sum("_opens").over(order))
    return numbered.groupBy(*keys, "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("payments").alias("payments"), F.sum("amount_sum").cast("decimal(38,0)").alias("amount_sum"),
    )


def daily_bursts(payments: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """Bursts within each payment date. ``at_edge`` marks a recipient's first and last one of a date."""
    seconds = payments.groupBy("paid_date", "recipient", F.col("paid_at").alias("burst_start")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast("decimal(28,0)")).alias("amount_sum")
    ).withColumn("burst_end", F.col("burst_start"))
    day = Window.partitionBy("paid_date", "recipient")

    def at(column: str, end: Column) -> Column:
        return F.col(column) == end.over(day)

    return _joined(seconds, ["paid_date", "recipient"], gap_seconds).withColumn(
        "at_edge", at("burst_start", F.min("burst_start")) | at("burst_end", F.max("burst_end"))
    ).drop("_burst")


def start_bursts(
    messages: DataFrame, folder: str, checkpoint_dir: str, gap_seconds: float = 60, available_now: bool = True
) -> StreamingQuery:
    """Book a payment stream in ``folder``/ledger and publish corrected bursts in ``folder``/bursts
    after each batch; read them with ``current_bursts``. Unusable messages go to ``folder``/quarantine."""
    spark = messages.sparkSession
    published: dict = {}
    replaced: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        dates = book_batch(booked_columns(batch), batch_id, f"{folder}/ledger", f"{folder}/quarantine")
        if dates == []:
            return
        payments = in_partitions(read_ledger(spark, f"{folder}/ledger"), "paid_date", dates)
        version = f"{folder}/bursts/version={batch_id:012d}-{uuid.uuid4().hex[:12]}"
        daily_bursts(payments, gap_seconds).hint("rebalance", "paid_date").write.partitionBy("paid_date").parquet(version)
        for date in dates or []:
            path = f"{version}/paid_date={date}"
            if date in published:
                replaced.append(published[date])
            published[date] = path
        fs, make = file_system(spark, folder)
        while len(replaced) > KEPT:  # all written by this run
            fs.delete(make(replaced.pop(0)), True)

    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def current_bursts(spark: SparkSession, folder: str, gap_seconds: float = 60) -> DataFrame:
    """Latest bursts of every recipient, one that passes midnight as one."""
    fs, path = file_system(spark, folder)
    root = f"{folder}/bursts"
    versions = [status.getPath().getName() for status in fs.listStatus(path(root))] if fs.exists(path(root)) else []
    finished = [v.removeprefix("version=") for v in versions if fs.exists(path(f"{root}/{v}/_SUCCESS"))]
    rows = read_sink(spark, root, BURST_SCHEMA).filter(F.col("version").isin(finished))
    newest = rows.groupBy("paid_date").agg(F.max("version").alias("version"))
    bursts = rows.join(newest, ["paid_date", "version"])
    # At most two bursts a recipient and date can go on in another date.
    across = _joined(bursts.filter("at_edge"), ["recipient"], gap_seconds)
    return bursts.filter("not at_edge").select(*BURST_COLUMNS).unionByName(across.select(*BURST_COLUMNS))
