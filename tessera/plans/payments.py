"""Payment messages: fraud routing, rendered lines and topic reports.

Messages are UTF-8 JSON with DATE, TIME (Seoul wall time), PAYMENT_TYPE,
AMOUNT and TO. A message is fraud when TO is 'stranger' or PAYMENT_TYPE is
비트코인 (bitcoin); unreadable messages, or ones lacking TO or PAYMENT_TYPE,
go to a reject quarantine instead of stopping the job.

The routing and rendering jobs run as Structured Streaming queries over the
message table; the reports are batch aggregations over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import SEOUL, instant_from_local, micros_between
from tessera.functions.messages import (
    ENCODED_COLUMNS,
    FRAUD_TOPIC,
    LEGIT_TOPIC,
    REJECTED,
    accept_repeated_keys,
    decode_payments,
    decoded_encoding,
)
from tessera.operators.asof import largest_until
from tessera.session import run_dir, table_path
from tessera.sources.files import read_parquet, read_sink
from tessera.streaming import bursts, ledger
from tessera.streaming import payments as streams


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment message table (topic columns)."""
    return read_parquet(spark, table_path(data_dir, "payment_messages"))


def decoded(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The message table with every value parsed once into the named decoded ``columns``."""
    accept_repeated_keys(spark)
    return decode_payments(load_messages(spark, data_dir), columns)


# ---------------------------------------------------------- stream jobs

def run_router(spark: SparkSession, source_path: str, out_dir: str, **rule: tuple[str, ...]) -> str:
    """Route every message under ``source_path`` into ``out_dir/routes``
    and wait until all available input is processed. Returns the sink.
    ``rule`` may name other suspicious ``recipients`` and ``types``."""
    sink = f"{out_dir}/routes"
    query = streams.start_router(
        streams.file_source(spark, source_path), sink, f"{out_dir}/checkpoints/router", **rule
    )
    query.awaitTermination()
    return sink


def payment_fraud_routing(spark: SparkSession, data_dir: str, **rule: tuple[str, ...]) -> DataFrame:
    """Every message with its route: fraud_payments, legit_payments or
    rejected, from one checkpointed streaming query."""
    out = run_dir(spark, "payment_fraud_routing")
    sink = run_router(spark, table_path(data_dir, "payment_messages"), out, **rule)
    return read_sink(spark, sink, streams.ROUTED_SCHEMA).select("partition", "offset", "route", "value")


def _rendered(spark: SparkSession, data_dir: str, topic: str, job: str) -> DataFrame:
    out = run_dir(spark, job)
    sink = run_router(spark, table_path(data_dir, "payment_messages"), out)
    lines = f"{out}/lines"
    query = streams.start_line_renderer(spark, sink, topic, lines, f"{out}/checkpoints/lines")
    query.awaitTermination()
    return read_sink(spark, lines, "partition int, offset bigint, line string")


def payment_legit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each legit payment as ``[type] date time << to - amount >>``."""
    return _rendered(spark, data_dir, LEGIT_TOPIC, "payment_legit_lines")


def payment_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fraud-routed payment as an alert line."""
    return _rendered(spark, data_dir, FRAUD_TOPIC, "payment_fraud_alerts")


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct usable payment, booked from the stream into a table partitioned by payment date."""
    out = run_dir(spark, "payment_ledger")
    source = streams.file_source(spark, table_path(data_dir, "payment_messages"))
    ledger.start_ledger(source, f"{out}/ledger", f"{out}/quarantine", f"{out}/checkpoints/ledger").awaitTermination()
    return ledger.read_ledger(spark, f"{out}/ledger")


def payment_activity_windows(spark: SparkSession, data_dir: str, length: str = "10 minutes") -> DataFrame:
    """Payments and amounts per time window and route, kept current by a stream for a live chart."""
    out = run_dir(spark, "payment_activity_windows")
    source = streams.file_source(spark, table_path(data_dir, "payment_messages"))
    streams.start_activity(source, f"{out}/windows", f"{out}/checkpoints/windows", length).awaitTermination()
    return streams.current_activity(spark, f"{out}/windows")


def payment_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Bursts of payments to one recipient, kept current by a stream that books the payments first."""
    out = run_dir(spark, "payment_bursts")
    source = streams.file_source(spark, table_path(data_dir, "payment_messages"))
    bursts.start_bursts(source, out, f"{out}/checkpoints/bursts", gap_seconds).awaitTermination()
    return bursts.current_bursts(spark, out, gap_seconds)


# -------------------------------------------------------------- reports

def payment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the router cannot decide on, with the reason."""
    messages = decoded(spark, data_dir, "p_reason")
    return messages.filter(F.col("p_reason").isNotNull()).select(
        "partition", "offset", "value", F.col("p_reason").alias("reason")
    )


def _routable(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return decoded(spark, data_dir, "p_route", *columns).filter(F.col("p_route") != REJECTED)


def payment_trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud flag, payment type and recipient of each routable message."""
    return _routable(spark, data_dir, "p_type", "p_to").select(
        "partition",
        "offset",
        (F.col("p_route") == FRAUD_TOPIC).alias("suspicious"),
        F.col("p_type").alias("payment_type"),
        F.col("p_to").alias("recipient"),
    )


def fraud_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routable messages, fraud-routed ones and their share per payment type."""
    routable = _routable(spark, data_dir, "p_type").select(
        F.col("p_type").alias("payment_type"), (F.col("p_route") == FRAUD_TOPIC).cast("int").alias("f")
    )
    return routable.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("f").cast("bigint").alias("fraud")
    ).withColumn("fraud_share", F.col("fraud") / F.col("messages"))


def payment_message_encode(spark: SparkSession, data_dir: str, zone: str = SEOUL) -> DataFrame:
    """Five-field messages stamped with the broker time in Seoul, for every
    message that is an object with PAYMENT_TYPE, AMOUNT and TO."""
    messages = decoded(spark, data_dir, "p_reason", "p_has_amount", *ENCODED_COLUMNS)
    usable = F.col("p_reason").isNull() & F.col("p_has_amount")
    return messages.filter(usable).select(
        "partition", "offset", decoded_encoding(F.col("timestamp"), zone).alias("value")
    )


def payment_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct value: its first delivery and the copy count.
    A partial aggregate per value runs before the shuffle, so a value
    delivered many times moves as one row per partition."""
    messages = load_messages(spark, data_dir)
    first = F.min_by(
        F.struct("partition", "offset", "timestamp"), F.struct("timestamp", "partition", "offset")
    )
    grouped = messages.groupBy("value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        "_first.partition", "_first.offset", "_first.timestamp", "value", "copies"
    )


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: count, offset range, first and last broker time, offset gaps."""
    messages = load_messages(spark, data_dir)
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ).withColumn("offset_gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))


def payment_arrival_delay(
    spark: SparkSession, data_dir: str, threshold_seconds: float = 60, zone: str = SEOUL
) -> DataFrame:
    """Messages that reached the topic more than ``threshold_seconds``
    after the Seoul date and time stamped inside them."""
    messages = decoded(spark, data_dir, "p_date_str", "p_time_str")
    timed = messages.select(
        "partition", "offset", "timestamp",
        instant_from_local(F.col("p_date_str"), F.col("p_time_str"), zone).alias("event_time"),
    )
    delayed = timed.filter(F.col("event_time").isNotNull()).withColumn(
        "delay_seconds", micros_between(F.col("timestamp"), F.col("event_time"))
    )
    return delayed.filter(F.col("delay_seconds") > threshold_seconds).select(
        "partition", "offset", "event_time", "timestamp", "delay_seconds"
    )


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader group and topic partition: latest committed position, log
    end (one past the largest offset) and the lag between them. The log is
    reduced to one row per topic partition before the join."""
    commits = read_parquet(spark, table_path(data_dir, "consumer_offsets"))
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("current_offset")
    )
    ends = load_messages(spark, data_dir).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset")
    )
    joined = latest.join(ends, ["topic", "partition"], "left")
    return joined.select(
        "group_id", "topic", "partition", "current_offset", "log_end_offset",
        (F.col("log_end_offset") - F.col("current_offset")).alias("lag"),
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reader group was behind at every commit: the log end at that time and the lag."""
    commits = read_parquet(spark, table_path(data_dir, "consumer_offsets"))
    dated = largest_until(
        commits, load_messages(spark, data_dir), ["topic", "partition"], "committed_at", "timestamp", "offset", "_newest"
    )
    log_end = F.col("_newest") + 1
    return dated.select(
        "group_id", "topic", "partition", "committed_at", "committed_offset",
        log_end.alias("log_end_offset"), (log_end - F.col("committed_offset")).alias("lag"),
    )


def payment_recipient_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stamped payment date (the DATE field, Seoul calendar day) and
    recipient: routable payments, those routed to fraud, and the sum of
    integer amounts. Redeliveries count each time; a DATE that is not a
    valid MM/dd/yyyy date gives a NULL day."""
    date_text = F.col("p_date")
    day = F.when(
        date_text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(date_text, F.lit("MM/dd/yyyy"))
    ).cast("date")
    routable = _routable(spark, data_dir, "p_date", "p_to", "p_amount_int").select(
        day.alias("payment_date"), F.col("p_to").alias("recipient"),
        (F.col("p_route") == FRAUD_TOPIC).cast("int").alias("f"), F.col("p_amount_int").alias("amount"),
    )
    return routable.groupBy("payment_date", "recipient").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("f").cast("bigint").alias("fraud"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_sum"),
    )


# ------------------------------------------------------------ DuckDB SQL

_ROUTED = """
WITH m AS (SELECT partition, "offset", value, timestamp, decode(value) AS s FROM payment_messages),
j AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM m),
r AS (
  SELECT *,
    CASE WHEN o IS NULL THEN 'not_json_object'
         WHEN json_type(o, '$.TO') IS NULL OR json_type(o, '$.PAYMENT_TYPE') IS NULL THEN 'missing_key'
    END AS reason,
    CASE WHEN o IS NULL OR json_type(o, '$.TO') IS NULL OR json_type(o, '$.PAYMENT_TYPE') IS NULL THEN 'rejected'
         WHEN coalesce(json_extract_string(o, '$.TO') = 'stranger', false)
           OR coalesce(json_extract_string(o, '$.PAYMENT_TYPE') = '비트코인', false) THEN 'fraud_payments'
         ELSE 'legit_payments' END AS route
  FROM j
)
"""

_LINE = """'[' || coalesce(json_extract_string(o, '$.PAYMENT_TYPE'), 'None') || '] '
  || coalesce(json_extract_string(o, '$.DATE'), 'None') || ' ' || coalesce(json_extract_string(o, '$.TIME'), 'None')
  || ' << ' || coalesce(json_extract_string(o, '$.TO'), 'None') || ' - '
  || coalesce(json_extract_string(o, '$.AMOUNT'), 'None') || ' >>'"""

# Route of every message.
PAYMENT_FRAUD_ROUTING_SQL = _ROUTED + 'SELECT partition, "offset", route, value FROM r'

# Rendered legit payments.
PAYMENT_LEGIT_LINES_SQL = _ROUTED + f"""SELECT partition, "offset", {_LINE} AS line FROM r WHERE route = 'legit_payments'"""

# Rendered fraud alerts.
PAYMENT_FRAUD_ALERTS_SQL = _ROUTED + f"""SELECT partition, "offset", '이상거래 - ' || {_LINE} AS line FROM r WHERE route = 'fraud_payments'"""

# Rejected messages with the reason.
PAYMENT_REJECTS_SQL = _ROUTED + 'SELECT partition, "offset", value, reason FROM r WHERE reason IS NOT NULL'

# Flag, type and recipient of routable messages.
PAYMENT_TRACE_LINES_SQL = _ROUTED + """
SELECT partition, "offset", route = 'fraud_payments' AS suspicious,
       json_extract_string(o, '$.PAYMENT_TYPE') AS payment_type, json_extract_string(o, '$.TO') AS recipient
FROM r WHERE route <> 'rejected'
"""

# Fraud share per payment type.
FRAUD_SHARE_BY_TYPE_SQL = _ROUTED + """
SELECT json_extract_string(o, '$.PAYMENT_TYPE') AS payment_type, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(CASE WHEN route = 'fraud_payments' THEN 1 ELSE 0 END) AS BIGINT) AS fraud,
       sum(CASE WHEN route = 'fraud_payments' THEN 1 ELSE 0 END) / count(*) AS fraud_share
FROM r WHERE route <> 'rejected' GROUP BY 1
"""

# Five-field messages with Seoul date and time.
PAYMENT_MESSAGE_ENCODE_SQL = _ROUTED + """,
e AS (SELECT partition, "offset", o, timezone('Asia/Seoul', timestamp) AS local FROM r
      WHERE o IS NOT NULL AND json_type(o, '$.PAYMENT_TYPE') IS NOT NULL
        AND json_type(o, '$.AMOUNT') IS NOT NULL AND json_type(o, '$.TO') IS NOT NULL)
SELECT partition, "offset", encode(CAST(json_object(
  'DATE', strftime(local, '%m/%d/%Y'), 'TIME', strftime(local, '%H:%M:%S'),
  'PAYMENT_TYPE', CASE json_type(o, '$.PAYMENT_TYPE') WHEN 'VARCHAR' THEN to_json(json_extract_string(o, '$.PAYMENT_TYPE')) ELSE json_extract(o, '$.PAYMENT_TYPE') END,
  'AMOUNT', CASE json_type(o, '$.AMOUNT') WHEN 'VARCHAR' THEN to_json(json_extract_string(o, '$.AMOUNT')) ELSE json_extract(o, '$.AMOUNT') END,
  'TO', CASE json_type(o, '$.TO') WHEN 'VARCHAR' THEN to_json(json_extract_string(o, '$.TO')) ELSE json_extract(o, '$.TO') END
) AS VARCHAR)) AS value FROM e
"""

# First delivery and copies of each distinct value.
PAYMENT_REDELIVERY_DEDUP_SQL = """
SELECT partition, "offset", timestamp, value, copies FROM (
  SELECT partition, "offset", timestamp, value,
         row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn,
         CAST(count(*) OVER (PARTITION BY value) AS BIGINT) AS copies
  FROM payment_messages) WHERE rn = 1
"""

# Per topic partition: counts, offset range, times and gaps.
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, partition, CAST(count(*) AS BIGINT) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps
FROM payment_messages GROUP BY topic, partition
"""

_TIMED = _ROUTED + """,
t AS (SELECT *,
        CASE WHEN json_type(o, '$.DATE') = 'VARCHAR' AND json_type(o, '$.TIME') = 'VARCHAR'
              AND regexp_matches(json_extract_string(o, '$.DATE'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
              AND regexp_matches(json_extract_string(o, '$.TIME'), '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN timezone('Asia/Seoul', try_strptime(json_extract_string(o, '$.DATE') || ' ' || json_extract_string(o, '$.TIME'), '%m/%d/%Y %H:%M:%S'))
        END AS event_time
      FROM r WHERE o IS NOT NULL)
"""

# Messages that arrived more than 60 s after their stamped time.
PAYMENT_ARRIVAL_DELAY_SQL = _TIMED + """
SELECT partition, "offset", event_time, timestamp, (epoch_us(timestamp) - epoch_us(event_time)) / 1000000.0 AS delay_seconds
FROM t WHERE event_time IS NOT NULL AND (epoch_us(timestamp) - epoch_us(event_time)) / 1000000.0 > 60
"""

# Each distinct usable payment once.
PAYMENT_LEDGER_SQL = _TIMED + """
SELECT CAST(try_strptime(json_extract_string(o, '$.DATE'), '%m/%d/%Y') AS DATE) AS paid_date, event_time AS paid_at,
       json_extract_string(o, '$.PAYMENT_TYPE') AS payment_type, TRY_CAST(json_extract(o, '$.AMOUNT') AS BIGINT) AS amount,
       json_extract_string(o, '$.TO') AS recipient, route = 'fraud_payments' AS suspicious
FROM (SELECT DISTINCT value, o, route, event_time FROM t)
WHERE route <> 'rejected' AND event_time IS NOT NULL AND json_type(o, '$.AMOUNT') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(json_extract(o, '$.AMOUNT') AS BIGINT) IS NOT NULL
  AND json_type(o, '$.PAYMENT_TYPE') IN ('VARCHAR', 'NULL') AND json_type(o, '$.TO') IN ('VARCHAR', 'NULL')
"""

# Bursts of booked payments to one recipient, at most a minute apart.
PAYMENT_BURSTS_SQL = "WITH ledger AS (" + PAYMENT_LEDGER_SQL + """), g AS (
  SELECT *, CASE WHEN paid_at - lag(paid_at) OVER w <= INTERVAL 60 seconds THEN 0 ELSE 1 END AS opens
  FROM ledger WINDOW w AS (PARTITION BY recipient ORDER BY paid_at)
), n AS (SELECT *, sum(opens) OVER (PARTITION BY recipient ORDER BY paid_at) AS burst FROM g)
SELECT recipient, min(paid_at) AS burst_start, max(paid_at) AS burst_end, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(amount) AS DECIMAL(38, 0)) AS amount_sum
FROM n GROUP BY recipient, burst
"""

# Routable messages and their integer amounts per ten minutes and route.
PAYMENT_ACTIVITY_WINDOWS_SQL = _TIMED + """
SELECT time_bucket(INTERVAL 10 minutes, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, route,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(coalesce(sum(CASE WHEN json_type(o, '$.AMOUNT') IN ('BIGINT', 'UBIGINT')
                              THEN CAST(json_extract(o, '$.AMOUNT') AS BIGINT) END), 0) AS BIGINT) AS amount_sum
FROM t WHERE route <> 'rejected' AND event_time IS NOT NULL GROUP BY 1, 2
"""

# Committed position, log end and lag per reader group and topic partition.
CONSUMER_LAG_REPORT_SQL = """
WITH latest AS (
  SELECT group_id, topic, partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets) WHERE rn = 1
), ends AS (SELECT topic, partition, max("offset") + 1 AS log_end_offset FROM payment_messages GROUP BY 1, 2)
SELECT l.group_id, l.topic, l.partition, l.committed_offset AS current_offset, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l.partition = e.partition
"""

# Log end and lag at the time of every commit.
CONSUMER_LAG_HISTORY_SQL = """
SELECT group_id, topic, partition, committed_at, committed_offset, log_end_offset, log_end_offset - committed_offset AS lag
FROM (SELECT *, (SELECT max(m."offset") + 1 FROM payment_messages m
                 WHERE m.topic = c.topic AND m.partition = c.partition AND m.timestamp <= c.committed_at) AS log_end_offset
      FROM consumer_offsets c)
"""

# Routable payments, fraud and integer amounts per stamped day and recipient.
PAYMENT_RECIPIENT_DAILY_TOTALS_SQL = _ROUTED + """
SELECT CASE WHEN regexp_matches(json_extract_string(o, '$.DATE'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
            THEN CAST(try_strptime(json_extract_string(o, '$.DATE'), '%m/%d/%Y') AS DATE) END AS payment_date,
       json_extract_string(o, '$.TO') AS recipient,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(CASE WHEN route = 'fraud_payments' THEN 1 ELSE 0 END) AS BIGINT) AS fraud,
       CAST(coalesce(sum(CASE WHEN json_type(o, '$.AMOUNT') IN ('BIGINT', 'UBIGINT')
                              THEN CAST(json_extract(o, '$.AMOUNT') AS BIGINT) END), 0) AS BIGINT) AS amount_sum
FROM r WHERE route <> 'rejected' GROUP BY 1, 2
"""
