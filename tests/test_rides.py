"""Trip counts from raw ride lines: header removal, rejects and the CSV export."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans.rides import RIDE_HEADER, classify_ride_lines, ride_line_rejects, run_daily_trip_counts
from tessera.sources.files import read_text_lines

# Ride lines made up for the tests, truncated and malformed ones included.
LINES = [
    RIDE_HEADER,
    "HV0003,B02848,2020-03-27 10:41:04,2020-03-27 10:43:04,163,165,",
    '"HV0003","B02041",2020-03-01 07:20:57,2020-03-01 07:56:06,100,137,1\r',
    "HV0003,B02848,2020-03-27 11:00:00,2020-03-27 11:10:00,1,2,",
    RIDE_HEADER,
    "",
    "\r",
    "HV0003,B02",
    "HV0003,B02041,2020-03-0",
    "HV0003,B02041,2020-02-30 10:00:00,x,1,2,",
    "HV0003,,2020-03-01 23:59:59",
]


def test_classification_and_reasons(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "value string")
    rows = classify_ride_lines(lines).collect()
    assert len(rows) == len(LINES) - 2  # both header lines dropped
    reasons = sorted((r["reason"] or "ok") for r in rows)
    assert reasons == sorted(["ok"] * 4 + ["empty", "empty", "too_few_fields", "bad_date", "bad_date"])


def test_counts_csv_export_and_law(spark, tmp_path):
    lines = spark.createDataFrame([(x,) for x in LINES], "value string")
    counts = run_daily_trip_counts(spark, lines, str(tmp_path / "run"))
    got = [(r["trip_date"], r["trips"]) for r in counts.collect()]
    assert got == [(dt.date(2020, 3, 1), 2), (dt.date(2020, 3, 27), 2)]
    parts = [p for p in os.listdir(tmp_path / "run" / "trips_by_date") if p.endswith(".csv")]
    with open(tmp_path / "run" / "trips_by_date" / parts[0], encoding="utf-8") as f:
        assert f.readline().strip() == "trip_date,trips"
        exported = [line.strip().split(",") for line in f if line.strip()]
    assert exported == [["2020-03-01", "2"], ["2020-03-27", "2"]]
    rejects = spark.read.parquet(str(tmp_path / "run" / "rejects_by_reason")).agg(F.sum("lines")).first()[0]
    assert sum(t for _, t in got) + rejects == len(LINES) - 2


def test_text_files_give_the_same_counts(spark, tmp_path, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "ride_lines.parquet"))
    text_dir = str(tmp_path / "text")
    table.write.text(text_dir)
    from_text = run_daily_trip_counts(spark, read_text_lines(spark, text_dir), str(tmp_path / "a")).collect()
    from_table = run_daily_trip_counts(spark, table, str(tmp_path / "b")).collect()
    assert from_text == from_table


def test_rejects_plus_counts_cover_all_non_header_lines(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "ride_lines.parquet"))
    non_header = lines.filter(F.regexp_replace("value", "\r$", "") != RIDE_HEADER).count()
    rejected = ride_line_rejects(spark, odd_dir).count()
    accepted = classify_ride_lines(lines).filter(F.col("reason").isNull()).count()
    assert rejected + accepted == non_header


def test_hourly_counts_add_up_to_daily(spark, tmp_path):
    from tessera.plans.rides import hourly_ride_counts

    lines = LINES + ["HV0003,B1,2020-03-27 10:46", "HV0003,B1,2020-03-27 25:00:00,x", "HV0003,B1,2020-03-27"]
    folder = str(tmp_path / "data")
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(f"{folder}/ride_lines.parquet")
    hourly = {(r.trip_date, r.pickup_hour): r.trips for r in hourly_ride_counts(spark, folder).collect()}
    assert hourly[(dt.date(2020, 3, 27), 10)] == 1 + 1
    assert hourly[(dt.date(2020, 3, 27), None)] == 2
    daily = run_daily_trip_counts(spark, spark.read.parquet(f"{folder}/ride_lines.parquet"), str(tmp_path / "d"))
    for row in daily.collect():
        assert sum(n for (d, _), n in hourly.items() if d == row.trip_date) == row.trips
