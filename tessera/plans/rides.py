"""For-hire ride lines: trips per pick-up date from raw CSV text.

Each line is split on every comma (quotes are not interpreted, as the
original line counter did); the third field cut at its first space is the
pick-up date. Header lines are dropped wherever they occur, and lines that
give no date are quarantined with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import strict_date
from tessera.functions.text import first_word, split_fields, strip_trailing_cr
from tessera.operators.columns import add_once
from tessera.session import run_dir, table_path
from tessera.sources.files import read_parquet, read_text_csv, write_csv, write_parquet

# Header line of the for-hire trip files.
RIDE_HEADER = (
    "hvfhs_license_num,dispatching_base_num,pickup_datetime,dropoff_datetime,"
    "PULocationID,DOLocationID,SR_Flag"
)

COUNTS_SCHEMA = "trip_date date, trips bigint"


def classify_ride_lines(lines: DataFrame, header: str = RIDE_HEADER) -> DataFrame:
    """Non-header lines with their pick-up date or their reject reason.

    Columns: value (as stored), trip_date (NULL for rejects), reason
    ('empty', 'too_few_fields', 'bad_date', or NULL when accepted). Each
    line is split and its date parsed once, however the result is filtered.
    """
    stripped = add_once(lines, {"_line": strip_trailing_cr(F.col("value"))}, keep=["value"])
    line = F.col("_line")
    fields = split_fields(line)
    trip_date = strict_date(first_word(F.get(fields, 2)))
    reason = (
        F.when(line == "", F.lit("empty"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(trip_date.isNull(), F.lit("bad_date"))
    )
    non_header = stripped.filter(line != F.lit(header))
    return add_once(non_header, {"trip_date": trip_date, "reason": reason}, keep=["value"])


def count_trips_per_date(lines: DataFrame, header: str = RIDE_HEADER) -> DataFrame:
    """(trip_date, reason, lines) in one aggregation: accepted lines per
    date (reason NULL) and rejected lines per reason (date NULL)."""
    classified = classify_ride_lines(lines, header)
    return classified.groupBy("trip_date", "reason").agg(F.count(F.lit(1)).alias("lines"))


def run_daily_trip_counts(
    spark: SparkSession, lines: DataFrame, out_dir: str, header: str = RIDE_HEADER
) -> DataFrame:
    """Count trips per date, export them as CSV with a header and store
    the reject counts per reason. One scan of the lines feeds both."""
    summary_path = f"{out_dir}/summary"
    write_parquet(count_trips_per_date(lines, header), summary_path)
    summary = read_parquet(spark, summary_path)
    counts = (
        summary.filter(F.col("reason").isNull())
        .select("trip_date", F.col("lines").cast("bigint").alias("trips"))
        .orderBy("trip_date")
    )
    # One row per date, so a single sorted CSV part is small.
    write_csv(counts.coalesce(1), f"{out_dir}/trips_by_date", header=True)
    rejects = summary.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.sum("lines").alias("lines")
    )
    write_parquet(rejects, f"{out_dir}/rejects_by_reason")
    return read_text_csv(spark, f"{out_dir}/trips_by_date", COUNTS_SCHEMA, header=True).orderBy(
        "trip_date"
    )


def daily_trip_counts(spark: SparkSession, data_dir: str, header: str = RIDE_HEADER) -> DataFrame:
    """Trips per pick-up calendar date from the ride lines, exported as CSV."""
    lines = read_parquet(spark, table_path(data_dir, "ride_lines"))
    return run_daily_trip_counts(spark, lines, run_dir(spark, "daily_trip_counts"), header)


def ride_line_rejects(spark: SparkSession, data_dir: str, header: str = RIDE_HEADER) -> DataFrame:
    """Every non-header ride line the trip count cannot use, with its reason."""
    lines = read_parquet(spark, table_path(data_dir, "ride_lines"))
    classified = classify_ride_lines(lines, header)
    return classified.filter(F.col("reason").isNotNull()).select("value", "reason")


def pickup_hour(value: Column) -> Column:
    """Hour 0-23 of a ride line's pick-up time: the two digits after the
    date's space; NULL when the time is cut short or not an hour."""
    pickup = F.get(split_fields(strip_trailing_cr(value)), 2)
    digits = F.regexp_extract(pickup, r"^\d{4}-\d{2}-\d{2} (\d{2})(:|$)", 1)
    return F.when((digits != "") & (digits.cast("int") <= 23), digits.cast("int"))


def hourly_ride_counts(spark: SparkSession, data_dir: str, header: str = RIDE_HEADER) -> DataFrame:
    """Trips per pick-up date and hour. Lines are accepted exactly as for the
    daily count; a line whose time is cut short counts under a NULL hour, so
    the hours of a date always add up to its daily count."""
    lines = read_parquet(spark, table_path(data_dir, "ride_lines"))
    accepted = classify_ride_lines(lines, header).filter(F.col("reason").isNull())
    timed = add_once(accepted, {"pickup_hour": pickup_hour(F.col("value"))}, keep=["trip_date"])
    return timed.groupBy("trip_date", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


_LINES = f"""
WITH l AS (SELECT value, regexp_replace(value, '\\r$', '') AS line FROM ride_lines),
nh AS (SELECT value, line, string_split(line, ',') AS parts FROM l WHERE line <> '{RIDE_HEADER}'),
d AS (SELECT value, line, parts,
             CASE WHEN len(parts) >= 3 THEN split_part(parts[3], ' ', 1) END AS dt FROM nh),
c AS (SELECT value, line, parts,
             CASE WHEN regexp_matches(dt, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                  THEN try_cast(dt AS DATE) END AS trip_date FROM d)
"""

# Trips per pick-up date over the ride_lines table.
DAILY_TRIP_COUNTS_SQL = _LINES + """
SELECT trip_date, CAST(count(*) AS BIGINT) AS trips
FROM c WHERE trip_date IS NOT NULL
GROUP BY trip_date ORDER BY trip_date
"""

# Rejected ride lines with their reason.
RIDE_LINE_REJECTS_SQL = _LINES + """
SELECT value,
       CASE WHEN line = '' THEN 'empty'
            WHEN len(parts) < 3 THEN 'too_few_fields'
            ELSE 'bad_date' END AS reason
FROM c WHERE trip_date IS NULL
"""

# Trips per pick-up date and hour; a cut-short time counts under a NULL hour.
HOURLY_RIDE_COUNTS_SQL = _LINES + """
SELECT trip_date,
       CASE WHEN regexp_extract(parts[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2})(:|$)', 1) <> ''
             AND CAST(regexp_extract(parts[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2})(:|$)', 1) AS INTEGER) <= 23
            THEN CAST(regexp_extract(parts[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2})(:|$)', 1) AS INTEGER) END AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trips
FROM c WHERE trip_date IS NOT NULL GROUP BY 1, 2
"""
