"""Fare mart rules at their boundaries, the split, and the per-rule report."""

from __future__ import annotations

import datetime as dt
import math
import os


from tessera.plans.taxi import (
    TAXI_SCHEMA,
    build_feature_mart,
    clean_trips,
    fare_quantiles_by_zone,
    load_trips,
    taxi_rejects_by_rule,
)

# Trips made up for the tests, varied one field at a time around the bounds.
OK = dict(passenger_count=1, trip_distance=2.0, total_amount=10.0, ts=dt.datetime(2021, 3, 1, 13, 5))


def _trip(**over):
    v = {**OK, **over}
    return (1, v["ts"], v["ts"], v["passenger_count"], v["trip_distance"], 1, "N", 132, 48, 1,
            1.0, 0.0, 0.5, 0.0, 0.0, 0.3, v["total_amount"], 2.5)


def test_bounds_reject_and_keep(spark):
    rejected = [
        _trip(total_amount=0.0), _trip(total_amount=5000.0), _trip(trip_distance=0.0), _trip(trip_distance=500.0),
        _trip(passenger_count=4), _trip(passenger_count=None), _trip(ts=dt.datetime(2021, 8, 1)),
        _trip(ts=dt.datetime(2020, 12, 31, 23, 59, 59)), _trip(total_amount=None),
    ]
    kept = [_trip(passenger_count=0), _trip(ts=dt.datetime(2021, 1, 1)), _trip(ts=dt.datetime(2021, 7, 31, 23, 59, 59))]
    df = spark.createDataFrame(rejected + kept, TAXI_SCHEMA)
    rows = clean_trips(df).collect()
    assert len(rows) == 3
    assert rows[0].day_of_week == "Monday" and rows[0].pickup_time == 13


def test_split_is_disjoint_and_near_eighty_percent(spark, tmp_path):
    df = spark.createDataFrame([_trip(trip_distance=1.0 + i / 1000) for i in range(20000)], TAXI_SCHEMA)
    mart = build_feature_mart(spark, df, str(tmp_path / "mart"))
    shares = {r.split: r["count"] for r in mart.groupBy("split").count().collect()}
    assert shares["train"] + shares["test"] == 20000
    assert abs(shares["train"] / 20000 - 0.8) < 0.01
    assert sorted(os.listdir(tmp_path / "mart"))[-2:] == ["split=test", "split=train"]


def test_rule_report_law(spark, odd_dir):
    report = {r.rule: r for r in taxi_rejects_by_rule(spark, odd_dir).collect()}
    assert len(report) == 7
    trips = load_trips(spark, odd_dir)
    failing_any = trips.count() - clean_trips(trips).count()
    assert all(r.only_failing <= r.failing for r in report.values())
    assert failing_any >= max(r.failing for r in report.values())


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    approx = {r.PULocationID: r for r in fare_quantiles_by_zone(spark, small_dir).collect()}
    exact = {}
    for r in clean_trips(load_trips(spark, small_dir)).select("pickup_location_id", "total_amount").collect():
        exact.setdefault(r[0], []).append(r[1])
    for zone, values in exact.items():
        values.sort()
        n = len(values)
        got = approx[zone]
        assert got.trips == n and got.p50 <= got.p90
        for q, v in ((0.5, got.p50), (0.9, got.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n
