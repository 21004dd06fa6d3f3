"""Taxi demand: trips expected to start in each zone on each coming day.

Single zones have few trips a day, so what changes with time is learned from all zones
together: the share of each weekday and the straight line that daily trips follow. A
zone's forecast is its share of all past trips times the day's expected total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.taxi import MART_END, MART_START, keeps, load_trips

DEMAND_CUTOFF = "2021-07-01"


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Trips per pick-up zone and date."""
    return trips.groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))


def expected_totals(days: DataFrame, first: str, cutoff: str, end: str) -> DataFrame:
    """(trip_date, expected): trips of all zones from ``cutoff`` to ``end``, by trend and weekday.

    ``days`` hold the trips of each past date; dates without trips count as 0. All
    tables here have one row a date at most.
    """
    spark = days.sparkSession
    weekday = F.dayofweek("trip_date").alias("weekday")

    def dates(start: str, stop: str) -> DataFrame:
        every = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(stop).cast("date"), 1))).alias("trip_date"))
        return every.select("trip_date", F.datediff("trip_date", F.lit(start).cast("date")).alias("n"), weekday)

    past = dates(first, cutoff).join(days, "trip_date", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    mean = past.agg(F.avg("trips")).first()[0]
    weekly = past.groupBy("weekday").agg((F.avg("trips") / F.lit(mean or 1.0)).alias("share"))
    line = past.join(weekly, "weekday").filter("share > 0").select("n", (F.col("trips") / F.col("share")).alias("level")).agg(
        F.regr_slope("level", "n").alias("slope"), F.regr_intercept("level", "n").alias("start")
    ).first()
    level = F.lit(line["start"]) + F.lit(line["slope"]) * (F.col("n") + F.datediff(F.lit(cutoff).cast("date"), F.lit(first).cast("date")))
    coming = dates(cutoff, end).join(weekly, "weekday", "left")
    return coming.select("trip_date", F.greatest(F.coalesce(level, F.lit(mean)) * F.coalesce("share", F.lit(1.0)), F.lit(0.0)).alias("expected"))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEMAND_CUTOFF, start: str = MART_START, end: str = MART_END
) -> DataFrame:
    """Trips that started, and were forecast to start, in each known zone on each day from ``cutoff`` on.

    ``baseline`` is the zone's mean number a day before. Only trips before ``cutoff`` enter
    the baseline and the forecast. Days without trips are included.
    """
    pickups = daily_pickups(load_trips(spark, data_dir).filter(keeps(start, end)))
    before = F.col("trip_date") < F.lit(cutoff).cast("date")
    past = pickups.filter(before)
    total = past.groupBy("trip_date").agg(F.sum("trips").alias("trips"))
    expected = expected_totals(total, start, cutoff, end)
    zones = past.groupBy("PULocationID").agg(F.sum("trips").alias("before"))
    all_trips = zones.agg(F.sum("before")).first()[0] or 1
    days = F.explode(F.sequence(F.lit(cutoff).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
    span = F.datediff(F.lit(cutoff).cast("date"), F.lit(start).cast("date"))
    rows = zones.select("PULocationID", "before", days.alias("trip_date")).join(expected, "trip_date")
    return rows.join(pickups.filter(~before), ["PULocationID", "trip_date"], "left").select(
        "PULocationID", "trip_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        (F.col("before") / span).alias("baseline"), (F.col("before") / F.lit(all_trips) * F.col("expected")).alias("forecast"),
    )
