"""Payment stream jobs: route, render, total and replay payment messages.

Sources have the columns of a message topic (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``). A directory of
Parquet files with those columns stands in for a topic here; a Kafka topic
can be read with :func:`kafka_source` where the Kafka connector is on the
class path (that path is not exercised by the tests).

All routes leave one query through one sink, partitioned by route, so a
message is committed to exactly one route in one place. File sinks are
exactly-once; running totals are published whole, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import SEOUL, instant_from_local
from tessera.functions.messages import (
    ENCODED_COLUMNS,
    FRAUD_ALERT_PREFIX,
    FRAUD_TOPIC,
    LEGIT_TOPIC,
    LINE_COLUMNS,
    REJECTED,
    SUSPICIOUS_RECIPIENTS,
    SUSPICIOUS_TYPES,
    accept_repeated_keys,
    decode_payments,
    decoded_encoding,
    decoded_line,
)
from tessera.streaming.totals import read_totals, start_totals

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
ROUTED_SCHEMA = "partition int, offset bigint, value binary, route string"
ACTIVITY_SCHEMA = "window_start timestamp, route string, messages bigint, amount_sum bigint"
TOTALS_SCHEMA = "payment_type string, messages bigint, amount_sum bigint, amount_missing bigint"


def file_source(
    spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A directory (or file) of Parquet messages read as a stream."""
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: directories as they are, a
    single file as a glob that matches only that file. The check goes
    through the path's own Hadoop file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def kafka_source(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a stream (needs the Kafka connector; untested here)."""
    accept_repeated_keys(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def route_messages(
    messages: DataFrame,
    recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS,
    types: tuple[str, ...] = SUSPICIOUS_TYPES,
) -> DataFrame:
    """(partition, offset, value, route): each message with the topic it
    belongs to — fraud, legit, or the 'rejected' quarantine. The value is
    forwarded as the original bytes."""
    decoded = decode_payments(messages.select("partition", "offset", "value"), ["p_route"], recipients, types)
    return decoded.select("partition", "offset", "value", F.col("p_route").alias("route"))


def _start(df: DataFrame, sink_dir: str, checkpoint_dir: str, partition_by=None, available_now=True) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def start_router(
    messages: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True,
    recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS, types: tuple[str, ...] = SUSPICIOUS_TYPES,
) -> StreamingQuery:
    """Route a message stream into ``sink_dir/route=<topic>`` folders."""
    return _start(route_messages(messages, recipients, types), sink_dir, checkpoint_dir, ["route"], available_now)


def start_kafka_router(
    messages: DataFrame, servers: str, checkpoint_dir: str, rejected_topic: str = "payments_rejected",
    recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS, types: tuple[str, ...] = SUSPICIOUS_TYPES,
) -> StreamingQuery:
    """Route to Kafka topics in one query, via the ``topic`` column (needs
    the Kafka connector; untested here)."""
    routed = route_messages(messages, recipients, types).select(
        F.when(F.col("route") == "rejected", F.lit(rejected_topic)).otherwise(F.col("route")).alias("topic"),
        "value",
    )
    return (
        routed.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def routed_topic(spark: SparkSession, router_sink: str, topic: str) -> DataFrame:
    """One route of the router's output read as a stream. Reading the sink
    root honours its commit log, so only committed files are seen."""
    return file_source(spark, router_sink, schema=ROUTED_SCHEMA).filter(F.col("route") == topic)


def render_lines(routed: DataFrame, alert: bool) -> DataFrame:
    """Each routed message as a text line (an alert line for fraud)."""
    decoded = decode_payments(routed.select("partition", "offset", "value"), LINE_COLUMNS)
    line = F.concat(F.lit(FRAUD_ALERT_PREFIX), decoded_line()) if alert else decoded_line()
    return decoded.select("partition", "offset", line.alias("line"))


def start_line_renderer(
    spark: SparkSession, router_sink: str, topic: str, sink_dir: str, checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Render each message of ``topic`` as a text line (alerts for fraud)."""
    lines = render_lines(routed_topic(spark, router_sink, topic), alert=topic == FRAUD_TOPIC)
    return _start(lines, sink_dir, checkpoint_dir, None, available_now)


def start_encoder(
    messages: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Reshape arriving payments into five-field messages stamped with the
    broker time in Seoul; messages without PAYMENT_TYPE, AMOUNT and TO are
    skipped."""
    decoded = decode_payments(
        messages.select("partition", "offset", "value", "timestamp"), ["p_reason", "p_has_amount", *ENCODED_COLUMNS]
    )
    usable = F.col("p_reason").isNull() & F.col("p_has_amount")
    encoded = decoded.filter(usable).select(
        "partition", "offset", decoded_encoding(F.col("timestamp")).alias("value")
    )
    return _start(encoded, sink_dir, checkpoint_dir, None, available_now)


def trace_rows(messages: DataFrame) -> DataFrame:
    """Fraud flag, payment type and recipient of each routable message."""
    decoded = decode_payments(messages.select("partition", "offset", "value"), ["p_route", "p_type", "p_to"])
    return decoded.filter(F.col("p_route") != REJECTED).select(
        "partition", "offset", (F.col("p_route") == FRAUD_TOPIC).alias("suspicious"),
        F.col("p_type").alias("payment_type"), F.col("p_to").alias("recipient"),
    )


def start_trace(messages: DataFrame, sink: str = "console", query_name: str | None = None) -> StreamingQuery:
    """Show passing payments as (suspicious, type, recipient) on the
    console, or keep them in an in-memory table named ``query_name`` for
    small checks (``sink="memory"``; not fault tolerant)."""
    writer = trace_rows(messages).writeStream.format(sink).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_replica(messages: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """A named reader: copy (partition, offset, value) of every message to
    a sink. Its checkpoint is its stored position; the file sink commits
    each batch once, so a restart neither skips nor repeats messages."""
    return _start(messages.select("partition", "offset", "value"), sink_dir, checkpoint_dir, None, available_now)


def payment_amounts(messages: DataFrame) -> DataFrame:
    """Routable messages as (payment_type, is_amount, amount)."""
    decoded = decode_payments(messages.select("value"), ["p_reason", "p_type", "p_is_amount", "p_amount_int"])
    return decoded.filter(F.col("p_reason").isNull()).select(
        F.col("p_type").alias("payment_type"),
        F.col("p_is_amount").alias("is_amount"),
        F.col("p_amount_int").alias("amount"),
    )


def running_totals(messages: DataFrame) -> DataFrame:
    """Message count, integer amount sum and count of non-integer amounts
    per payment type; as a stream this is a stateful aggregation whose
    state (one row per type) lives in the checkpoint."""
    return payment_amounts(messages).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_sum"),
        F.sum(F.when(F.col("is_amount"), 0).otherwise(1)).cast("bigint").alias("amount_missing"),
    )


def start_running_totals(
    messages: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True, state_partitions: int = 8
) -> StreamingQuery:
    """Keep the totals per payment type current; read them with ``current_totals``."""
    return start_totals(running_totals(messages), sink_dir, checkpoint_dir, available_now, state_partitions)


def current_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest published totals of every payment type."""
    return read_totals(spark, sink_dir, TOTALS_SCHEMA)


def activity_windows(messages: DataFrame, length: str = "10 minutes", zone: str = SEOUL) -> DataFrame:
    """Messages and their integer amounts per window of ``length`` and route.

    A message counts in the window that holds the time stamped inside it, whenever it
    arrives. Messages that cannot be routed or hold no valid time are left out. The rows
    grow with the time that payments cover, not with their number, so as a stream the
    aggregation keeps every window open for corrections.
    """
    decoded = decode_payments(messages.select("value"), ["p_route", "p_date_str", "p_time_str", "p_amount_int"])
    timed = decoded.filter(F.col("p_route") != REJECTED).select(
        F.col("p_route").alias("route"), F.col("p_amount_int").alias("amount"),
        instant_from_local(F.col("p_date_str"), F.col("p_time_str"), zone).alias("event_time"),
    )
    counted = timed.filter(F.col("event_time").isNotNull()).groupBy(F.window("event_time", length), "route").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_sum")
    )
    return counted.select(F.col("window.start").alias("window_start"), "route", "messages", "amount_sum")


def start_activity(
    messages: DataFrame, sink_dir: str, checkpoint_dir: str, length: str = "10 minutes", available_now: bool = True,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Publish the activity windows after each batch; read them with ``current_activity``."""
    return start_totals(activity_windows(messages, length), sink_dir, checkpoint_dir, available_now, state_partitions)


def current_activity(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest published activity windows."""
    return read_totals(spark, sink_dir, ACTIVITY_SCHEMA)


__all__ = [
    "FRAUD_TOPIC", "LEGIT_TOPIC", "MESSAGE_SCHEMA", "ROUTED_SCHEMA", "file_source", "kafka_source",
    "route_messages", "start_router", "start_kafka_router", "routed_topic", "render_lines",
    "start_line_renderer", "start_encoder", "trace_rows", "start_trace", "start_replica", "payment_amounts", "running_totals",
    "start_running_totals", "current_totals", "activity_windows", "start_activity", "current_activity",
]
