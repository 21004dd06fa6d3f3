"""Yellow-cab trips: the cleaned fare mart and trip reports.

The mart keeps trips with 0 < total_amount < 5000, 0 < trip_distance < 500,
passenger_count < 4 and a pick-up date in [start, end). A NULL in a tested
column fails that rule. The rules are plain column predicates, so the date
bounds and numeric bounds reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import hour_of_day, weekday_name
from tessera.operators.ranking import top_k
from tessera.operators.splits import random_split_column
from tessera.session import run_dir, table_path
from tessera.sources.files import read_parquet, write_parquet

# Reporting period of the fare mart: 2021-01-01 (inclusive) to 2021-08-01 (exclusive).
MART_START = "2021-01-01"
MART_END = "2021-08-01"

TAXI_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

MART_COLUMNS = [
    "passenger_count", "pickup_location_id", "dropoff_location_id", "trip_distance",
    "pickup_time", "day_of_week", "total_amount",
]


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips read with the declared schema (no inference scan)."""
    return read_parquet(spark, table_path(data_dir, "taxi_trips"), schema=TAXI_SCHEMA)


def mart_rules(start: str = MART_START, end: str = MART_END) -> list[tuple[str, Column]]:
    """(name, passes) for each cleaning rule; ``passes`` is NULL on NULL input."""
    pickup_date = F.to_date("tpep_pickup_datetime")
    return [
        ("total_amount_gt_0", F.col("total_amount") > 0),
        ("total_amount_lt_5000", F.col("total_amount") < 5000),
        ("trip_distance_gt_0", F.col("trip_distance") > 0),
        ("trip_distance_lt_500", F.col("trip_distance") < 500),
        ("passenger_count_lt_4", F.col("passenger_count") < 4),
        ("pickup_on_or_after_start", pickup_date >= F.lit(start).cast("date")),
        ("pickup_before_end", pickup_date < F.lit(end).cast("date")),
    ]


def keeps(start: str = MART_START, end: str = MART_END) -> Column:
    """Filter condition: every rule passes. A NULL input makes the condition
    NULL, which a filter drops like false. The plain conjunction lets Spark
    push each bound into the Parquet scan."""
    cond = None
    for _, passes in mart_rules(start, end):
        cond = passes if cond is None else cond & passes
    return cond


def shape_mart(trips: DataFrame, *more: Column) -> DataFrame:
    """The seven mart columns of (already filtered) trips, and ``more`` columns."""
    ts = F.col("tpep_pickup_datetime")
    return trips.select(
        "passenger_count",
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "trip_distance",
        hour_of_day(ts).alias("pickup_time"),
        weekday_name(ts).alias("day_of_week"),
        "total_amount",
        *more,
    )


def clean_trips(trips: DataFrame, start: str = MART_START, end: str = MART_END) -> DataFrame:
    """Trips the mart keeps, in the mart's seven columns."""
    return shape_mart(trips.filter(keeps(start, end)))


def build_feature_mart(
    spark: SparkSession,
    trips: DataFrame,
    out_dir: str,
    start: str = MART_START,
    end: str = MART_END,
    train_share: float = 0.8,
    seed: int = 42,
) -> DataFrame:
    """Clean trips, draw the random split in the same pass and store the
    train and test datasets (``split=train`` and ``split=test``) under
    ``out_dir``, replacing earlier ones. Returns the stored mart."""
    mart = clean_trips(trips, start, end).withColumn("split", random_split_column(train_share, seed))
    write_parquet(mart, out_dir, partition_by=["split"])
    return read_parquet(spark, out_dir, schema=mart.schema).select(*MART_COLUMNS, "split")


def taxi_feature_mart(
    spark: SparkSession, data_dir: str, start: str = MART_START, end: str = MART_END
) -> DataFrame:
    """The seven-column fare mart with its stored 80/20 train/test split."""
    return build_feature_mart(spark, load_trips(spark, data_dir), run_dir(spark, "taxi_feature_mart"), start, end)


def taxi_rejects_by_rule(
    spark: SparkSession, data_dir: str, start: str = MART_START, end: str = MART_END
) -> DataFrame:
    """Rows failing each rule, and rows failing only that rule, in one pass."""
    trips = load_trips(spark, data_dir)
    rules = mart_rules(start, end)
    fails = [(~F.coalesce(passes, F.lit(False))).cast("int") for _, passes in rules]
    total = sum(fails[1:], fails[0])
    flagged = trips.select(*[f.alias(f"f{i}") for i, f in enumerate(fails)], total.alias("n"))
    sums = flagged.agg(
        *[F.sum(f"f{i}").alias(f"fail{i}") for i in range(len(rules))],
        *[F.sum(F.when(F.col("n") == 1, F.col(f"f{i}")).otherwise(0)).alias(f"only{i}") for i in range(len(rules))],
    )
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.col(f"fail{i}"), F.lit(0)).cast("bigint").alias("failing"),
            F.coalesce(F.col(f"only{i}"), F.lit(0)).cast("bigint").alias("only_failing"),
        )
        for i, (name, _) in enumerate(rules)
    ])
    return sums.select(F.inline(rows))


def hourly_weekday_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per weekday and pick-up hour of cleaned trips."""
    mart = clean_trips(load_trips(spark, data_dir))
    return mart.groupBy("day_of_week", "pickup_time").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def top_zone_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest (pick-up, drop-off) zone pairs over all raw trips."""
    trips = load_trips(spark, data_dir)
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    return top_k(pairs, order, k).select("rank", "PULocationID", "DOLocationID", "trips")


def monthly_zone_revenue(
    spark: SparkSession, data_dir: str, start: str = MART_START, end: str = MART_END
) -> DataFrame:
    """Trips and revenue per pick-up month and zone in [start, end); refunds
    and outliers count."""
    trips = load_trips(spark, data_dir)
    pickup_date = F.to_date("tpep_pickup_datetime")
    in_period = (pickup_date >= F.lit(start).cast("date")) & (pickup_date < F.lit(end).cast("date"))
    return (
        trips.filter(in_period)
        .groupBy(F.trunc(pickup_date, "month").alias("month"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("avg_total_amount", F.col("revenue") / F.col("trips"))
    )


def fare_quantiles_by_zone(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of total_amount per pick-up
    zone over cleaned trips. Each partition keeps a bounded quantile
    summary per zone, so a hot zone costs no more memory than a cold one;
    the rank error is at most 1/accuracy of the zone's trips (0.1% by
    default, so a zone under 1000 trips gets its exact quantile)."""
    mart = clean_trips(load_trips(spark, data_dir))
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (
        mart.groupBy(F.col("pickup_location_id").alias("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("PULocationID", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def zone_pair_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up and drop-off zone pair over cleaned trips: trips, total
    fare, total miles and fare per mile (total fare over total miles), to
    spot routes priced unlike their distance."""
    mart = clean_trips(load_trips(spark, data_dir))
    per_pair = mart.groupBy(
        F.col("pickup_location_id").alias("PULocationID"), F.col("dropoff_location_id").alias("DOLocationID")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_fare"),
        F.sum("trip_distance").alias("total_miles"),
    )
    return per_pair.withColumn("fare_per_mile", F.col("total_fare") / F.col("total_miles"))


def taxi_quality_by_vendor_month(
    spark: SparkSession, data_dir: str, start: str = MART_START, end: str = MART_END
) -> DataFrame:
    """Data-quality counts per vendor (NULL for rows without one) and
    pick-up month over all raw trips: trips, drop-offs before the pick-up,
    pick-ups outside [start, end), refunds (negative total) and trips of
    zero distance. One pass; each count is a sum of a 0/1 flag."""
    trips = load_trips(spark, data_dir)
    pickup = F.col("tpep_pickup_datetime")
    pickup_date = F.to_date(pickup)
    flags = {
        "dropoff_before_pickup": F.col("tpep_dropoff_datetime") < pickup,
        "outside_period": (pickup_date < F.lit(start).cast("date")) | (pickup_date >= F.lit(end).cast("date")),
        "refunds": F.col("total_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
    }
    return trips.groupBy("VendorID", F.trunc(pickup_date, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(F.coalesce(flag, F.lit(False)).cast("long")).alias(name) for name, flag in flags.items()],
    )


_KEPT = """
WITH kept AS (
  SELECT * FROM taxi_trips
  WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 AND trip_distance < 500
    AND passenger_count < 4
    AND CAST(tpep_pickup_datetime AS DATE) >= DATE '2021-01-01'
    AND CAST(tpep_pickup_datetime AS DATE) < DATE '2021-08-01'
)
"""

# Trips, mean fare and mean distance per weekday and hour of cleaned trips.
HOURLY_WEEKDAY_TRIP_PROFILE_SQL = _KEPT + """
SELECT dayname(tpep_pickup_datetime) AS day_of_week, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       CAST(count(*) AS BIGINT) AS trips, avg(total_amount) AS avg_total_amount, avg(trip_distance) AS avg_trip_distance
FROM kept GROUP BY 1, 2
"""

# Ten busiest zone pairs.
TOP_ZONE_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, trips
FROM (SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips FROM taxi_trips GROUP BY 1, 2)
ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 10
"""

# Trips and revenue per month and pick-up zone in the reporting period.
MONTHLY_ZONE_REVENUE_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, PULocationID,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue, sum(total_amount) / count(*) AS avg_total_amount
FROM taxi_trips
WHERE CAST(tpep_pickup_datetime AS DATE) >= DATE '2021-01-01' AND CAST(tpep_pickup_datetime AS DATE) < DATE '2021-08-01'
GROUP BY 1, 2
"""

# Rows failing each cleaning rule, and failing only it.
TAXI_REJECTS_BY_RULE_SQL = """
WITH f AS (
  SELECT CAST(coalesce(NOT (total_amount > 0), true) AS INT) AS f0,
         CAST(coalesce(NOT (total_amount < 5000), true) AS INT) AS f1,
         CAST(coalesce(NOT (trip_distance > 0), true) AS INT) AS f2,
         CAST(coalesce(NOT (trip_distance < 500), true) AS INT) AS f3,
         CAST(coalesce(NOT (passenger_count < 4), true) AS INT) AS f4,
         CAST(coalesce(NOT (CAST(tpep_pickup_datetime AS DATE) >= DATE '2021-01-01'), true) AS INT) AS f5,
         CAST(coalesce(NOT (CAST(tpep_pickup_datetime AS DATE) < DATE '2021-08-01'), true) AS INT) AS f6
  FROM taxi_trips
), n AS (SELECT *, f0 + f1 + f2 + f3 + f4 + f5 + f6 AS n FROM f),
r AS (
  SELECT 'total_amount_gt_0' AS rule, f0 AS f, n FROM n UNION ALL
  SELECT 'total_amount_lt_5000', f1, n FROM n UNION ALL
  SELECT 'trip_distance_gt_0', f2, n FROM n UNION ALL
  SELECT 'trip_distance_lt_500', f3, n FROM n UNION ALL
  SELECT 'passenger_count_lt_4', f4, n FROM n UNION ALL
  SELECT 'pickup_on_or_after_start', f5, n FROM n UNION ALL
  SELECT 'pickup_before_end', f6, n FROM n
)
SELECT rule, CAST(sum(f) AS BIGINT) AS failing, CAST(sum(CASE WHEN n = 1 THEN f ELSE 0 END) AS BIGINT) AS only_failing
FROM r GROUP BY rule
"""

# Fare per mile per zone pair of cleaned trips.
ZONE_PAIR_FARE_PER_MILE_SQL = _KEPT + """
SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS total_fare,
       sum(trip_distance) AS total_miles, sum(total_amount) / sum(trip_distance) AS fare_per_mile
FROM kept GROUP BY 1, 2
"""

# Data-quality counts per vendor and pick-up month.
TAXI_QUALITY_BY_VENDOR_MONTH_SQL = """
SELECT VendorID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 1 ELSE 0 END) AS BIGINT) AS dropoff_before_pickup,
       CAST(sum(CASE WHEN CAST(tpep_pickup_datetime AS DATE) < DATE '2021-01-01'
                       OR CAST(tpep_pickup_datetime AS DATE) >= DATE '2021-08-01' THEN 1 ELSE 0 END) AS BIGINT) AS outside_period,
       CAST(sum(CASE WHEN total_amount < 0 THEN 1 ELSE 0 END) AS BIGINT) AS refunds,
       CAST(sum(CASE WHEN trip_distance = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_distance
FROM taxi_trips GROUP BY 1, 2
"""
