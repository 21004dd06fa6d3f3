"""Book each payment of a message stream once, in a table partitioned by payment date.

Messages may be delivered many times, in any order and across batches and restarts.
What was booked is therefore looked up in the ledger itself rather than in stream
state, which would grow with every payment ever seen. Equal messages name the same
date, so a batch is compared with the dates it touches only. The same look-up makes a
batch that is run again after a failure add only what is missing, even where a part of
it was already written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import SEOUL, instant_from_local
from tessera.functions.messages import (
    FRAUD_TOPIC,
    SUSPICIOUS_RECIPIENTS,
    SUSPICIOUS_TYPES,
    decode_payments,
)
from tessera.sources.files import read_sink

LEDGER_COLUMNS = ["paid_date", "paid_at", "payment_type", "amount", "recipient", "suspicious"]
LEDGER_SCHEMA = (
    "paid_at timestamp, payment_type string, amount bigint, recipient string, suspicious boolean, "
    "digest binary, paid_date date"
)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, value binary, batch bigint"

#: Partitions that are named one by one when looking for stored rows; beyond, all are searched.
NAMED_PARTITIONS = 1000


def booked_columns(
    messages: DataFrame, recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS,
    types: tuple[str, ...] = SUSPICIOUS_TYPES, zone: str = SEOUL,
) -> DataFrame:
    """Messages with the ledger's columns and ``usable``.

    A message is usable if the fraud rule can judge it, DATE and TIME form a valid time
    in ``zone``, AMOUNT is a 64-bit JSON integer, and PAYMENT_TYPE and TO are each a
    string or null. ``digest`` identifies its bytes.
    """
    decoded = decode_payments(
        messages.select("topic", "partition", "offset", "value"),
        ["p_reason", "p_route", "p_date_str", "p_time_str", "p_amount_int", "p_plain_texts", "p_type", "p_to"],
        recipients, types,
    )
    paid_at = instant_from_local(F.col("p_date_str"), F.col("p_time_str"), zone)
    usable: Column = (
        F.col("p_reason").isNull() & F.col("paid_at").isNotNull() & F.col("p_amount_int").isNotNull() & F.col("p_plain_texts")
    )
    return decoded.withColumn("paid_at", paid_at).select(
        "topic", "partition", "offset", "value", "paid_at",
        F.when(F.col("paid_at").isNotNull(), F.to_date("p_date_str", "MM/dd/yyyy")).alias("paid_date"),
        F.col("p_type").alias("payment_type"), F.col("p_amount_int").alias("amount"), F.col("p_to").alias("recipient"),
        (F.col("p_route") == FRAUD_TOPIC).alias("suspicious"), F.unhex(F.sha2("value", 256)).alias("digest"),
        usable.alias("usable"),
    )


def append_missing(rows: DataFrame, path: str, schema: str, keys: list[str], partition: str) -> list | None:
    """Append the rows whose ``keys`` the table at ``path`` lacks in their ``partition``.

    ``rows`` hold each key once. Only the partitions they fall in are read. A large
    partition is written by several tasks, small ones by one each. Returns the values of
    ``partition`` that occur, or None if they are more than ``NAMED_PARTITIONS``.
    """
    touched = [r[0] for r in rows.select(partition).distinct().limit(NAMED_PARTITIONS + 1).collect()]
    if not touched:
        return touched
    named = touched if len(touched) <= NAMED_PARTITIONS else None
    stored = in_partitions(read_sink(rows.sparkSession, path, schema), partition, named)
    missing = rows.join(stored.select(partition, *keys), [partition, *keys], "left_anti")
    missing.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)
    return named


def in_partitions(table: DataFrame, partition: str, named: list | None) -> DataFrame:
    """The rows in the named partitions, or all rows for None."""
    return table if named is None else table.filter(F.col(partition).isin(named))


def book_batch(decoded: DataFrame, batch_id: int, ledger_dir: str, quarantine_dir: str) -> list | None:
    """Book one batch of ``booked_columns``; returns the payment dates in it, None for very many."""
    decoded = decoded.persist()  # each message is parsed once
    try:
        unusable = decoded.filter("not usable").select(
            "topic", "partition", "offset", "value", F.lit(batch_id).cast("bigint").alias("batch")
        )
        append_missing(unusable, quarantine_dir, QUARANTINE_SCHEMA, ["topic", "partition", "offset"], "batch")
        payments = decoded.filter("usable").dropDuplicates(["digest"])
        return append_missing(payments.select("digest", *LEDGER_COLUMNS), ledger_dir, LEDGER_SCHEMA, ["digest"], "paid_date")
    finally:
        decoded.unpersist()


def start_ledger(
    messages: DataFrame, ledger_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True,
    recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS, types: tuple[str, ...] = SUSPICIOUS_TYPES, zone: str = SEOUL,
) -> StreamingQuery:
    """Book usable payments and quarantine the other messages with their original bytes.

    Messages with the same bytes are one payment. The quarantine keeps every delivery.
    """

    def book(batch: DataFrame, batch_id: int) -> None:
        book_batch(booked_columns(batch, recipients, types, zone), batch_id, ledger_dir, quarantine_dir)

    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(book)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every booked payment."""
    return read_sink(spark, ledger_dir, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Every message that could not be booked, as it was delivered."""
    return read_sink(spark, quarantine_dir, QUARANTINE_SCHEMA).drop("batch")
