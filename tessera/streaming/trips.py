"""Trip stream jobs: running date counts, row publishing and decoding, and
fare scoring and clustering of arriving taxi trips.

Ride lines and trips arrive as files (Parquet or text) in a folder; each
job reads them with the file stream source, keeps its progress in a
checkpoint and writes to a sink that a restart does not duplicate.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import hour_of_day, strict_wall_time, weekday_name
from tessera.functions.messages import decode_string_array, json_string_array
from tessera.functions.text import csv_fields, strip_trailing_cr
from tessera.plans.rides import RIDE_HEADER, classify_ride_lines
from tessera.plans.taxi import TAXI_SCHEMA, keeps
from tessera.streaming.payments import stream_path
from tessera.streaming.totals import read_totals, start_totals

LINE_SCHEMA = "value string"
MESSAGE_VALUE_SCHEMA = "value binary"
COUNTS_SCHEMA = "trip_date date, trips bigint"

CLUSTERED_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, passenger_count int, PULocationID int, DOLocationID int, "
    "trip_distance double, cluster int"
)

DECODED_COLUMNS = (
    "license string, base string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, sr_flag string"
)


def parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder (or single file) of Parquet rows read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")


# ---------------------------------------------------------- date counts

def trip_counts(lines: DataFrame, header: str = RIDE_HEADER) -> DataFrame:
    """Accepted lines per pick-up date (the batch rules of the trip count)."""
    accepted = classify_ride_lines(lines, header).filter(F.col("reason").isNull())
    return accepted.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"))


def start_trip_counts(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, header: str = RIDE_HEADER, available_now: bool = True,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Keep the counts per date current; read them with ``current_trip_counts``."""
    return start_totals(trip_counts(lines, header), sink_dir, checkpoint_dir, available_now, state_partitions)


def current_trip_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest published count of every date, sorted by date."""
    return read_totals(spark, sink_dir, COUNTS_SCHEMA).orderBy("trip_date")


# ------------------------------------------------------ row messages

def ride_rows_to_messages(lines: DataFrame, header: str = RIDE_HEADER, keep_header: bool = False) -> DataFrame:
    """One message per non-empty line: UTF-8 JSON array of the line's CSV
    fields as strings. Header lines are skipped unless ``keep_header``."""
    line = strip_trailing_cr(F.col("value"))
    kept = lines.filter(line != "")
    if not keep_header:
        kept = kept.filter(line != F.lit(header))
    return kept.select(json_string_array(csv_fields(line)).alias("value"))


def start_row_publisher(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, keep_header: bool = False, available_now: bool = True,
    header: str = RIDE_HEADER,
) -> StreamingQuery:
    """Publish arriving ride lines as row messages to a file sink."""
    writer = (
        ride_rows_to_messages(lines, header, keep_header).writeStream.format("parquet")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def decode_ride_rows(messages: DataFrame) -> DataFrame:
    """Typed trip columns from row messages; a missing or unconvertible
    position gives NULL, empty text stays empty."""
    fields = decode_string_array(F.col("value"))
    rows = messages.select(fields.alias("f")).filter(F.size("f") >= 1)
    f = F.col("f")
    return rows.select(
        F.get(f, 0).alias("license"),
        F.get(f, 1).alias("base"),
        strict_wall_time(F.get(f, 2)).alias("pickup_datetime"),
        strict_wall_time(F.get(f, 3)).alias("dropoff_datetime"),
        F.get(f, 4).try_cast("int").alias("PULocationID"),
        F.get(f, 5).try_cast("int").alias("DOLocationID"),
        F.get(f, 6).alias("sr_flag"),
    )


def start_row_decoder(
    messages: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Decode arriving row messages into typed trip columns."""
    writer = (
        decode_ride_rows(messages).writeStream.format("parquet")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


# ------------------------------------------- scoring and clustering trips

def _kept_trips(trips: DataFrame) -> DataFrame:
    """Arriving trips that pass the mart filters: stored columns and the mart's names for them."""
    ts = F.col("tpep_pickup_datetime")
    return trips.filter(keeps()).select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount",
        "passenger_count",
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        hour_of_day(ts).alias("pickup_time"),
        weekday_name(ts).alias("day_of_week"),
    )


def _start_applying(
    trips: DataFrame, model: PipelineModel, columns: list[str], sink_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    writer = (
        model.transform(_kept_trips(trips)).select(*columns).writeStream.format("parquet")
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def start_fare_scoring(
    trips: DataFrame, model: PipelineModel, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Score each arriving trip that passes the mart filters."""
    columns = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount", "prediction"]
    return _start_applying(trips, model, columns, sink_dir, checkpoint_dir, available_now)


def start_trip_clustering(
    trips: DataFrame, model: PipelineModel, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Assign each arriving trip that passes the mart filters to its cluster."""
    columns = ["tpep_pickup_datetime", "passenger_count", "PULocationID", "DOLocationID", "trip_distance", "cluster"]
    return _start_applying(trips, model, columns, sink_dir, checkpoint_dir, available_now)


def run_fare_scoring_stream(
    spark: SparkSession, source_path: str, model_path: str, sink_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Score all trips available under ``source_path`` with the saved model
    and return the sink path once they are processed."""
    trips = parquet_stream(spark, source_path, TAXI_SCHEMA, max_files_per_trigger)
    query = start_fare_scoring(trips, PipelineModel.load(model_path), sink_dir, checkpoint_dir)
    query.awaitTermination()
    return sink_dir


def run_trip_clustering_stream(
    spark: SparkSession, source_path: str, model_path: str, sink_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Assign all trips available under ``source_path`` by the saved clusters; returns the sink path."""
    trips = parquet_stream(spark, source_path, TAXI_SCHEMA, max_files_per_trigger)
    query = start_trip_clustering(trips, PipelineModel.load(model_path), sink_dir, checkpoint_dir)
    query.awaitTermination()
    return sink_dir
