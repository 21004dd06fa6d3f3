"""Ride rows as messages: publish each CSV data line as a JSON array of its
field strings, and decode such messages back into typed trip columns.

Both run as Structured Streaming queries; the trip topic is stood in for
by a folder of Parquet files with a ``value`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.rides import RIDE_HEADER
from tessera.session import run_dir, table_path
from tessera.sources.files import read_sink
from tessera.streaming.trips import (
    DECODED_COLUMNS,
    LINE_SCHEMA,
    MESSAGE_VALUE_SCHEMA,
    parquet_stream,
    start_row_decoder,
    start_row_publisher,
)


def publish_rows(
    spark: SparkSession, lines_path: str, out: str, keep_header: bool = False, header: str = RIDE_HEADER
) -> str:
    """Publish every line under ``lines_path`` to ``out/trip_rows``."""
    sink = f"{out}/trip_rows"
    query = start_row_publisher(
        parquet_stream(spark, lines_path, LINE_SCHEMA), sink, f"{out}/checkpoints/publish", keep_header, header=header
    )
    query.awaitTermination()
    return sink


def decode_rows(spark: SparkSession, topic_path: str, out: str) -> str:
    """Decode every message under ``topic_path`` into ``out/decoded``."""
    sink = f"{out}/decoded"
    query = start_row_decoder(
        parquet_stream(spark, topic_path, MESSAGE_VALUE_SCHEMA), sink, f"{out}/checkpoints/decode"
    )
    query.awaitTermination()
    return sink


def trip_rows_publish(
    spark: SparkSession, data_dir: str, header: str = RIDE_HEADER, keep_header: bool = False
) -> DataFrame:
    """Every ride data line published as a JSON array of its fields."""
    out = run_dir(spark, "trip_rows_publish")
    sink = publish_rows(spark, table_path(data_dir, "ride_lines"), out, keep_header, header)
    return read_sink(spark, sink, MESSAGE_VALUE_SCHEMA)


def trip_rows_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published ride rows decoded back into typed trip columns."""
    out = run_dir(spark, "trip_rows_decode")
    topic = publish_rows(spark, table_path(data_dir, "ride_lines"), out)
    return read_sink(spark, decode_rows(spark, topic, out), DECODED_COLUMNS)
