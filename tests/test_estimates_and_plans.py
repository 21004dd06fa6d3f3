"""Approximate distinct counts against exact ones, and plan shapes: filters
reach the Parquet scan and no Python runs outside the registered UDFs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import movies, passengers, payments, taxi


def test_approx_distinct_raters_within_bounds(spark, small_dir):
    est = {r.movieId: r.raters_estimate for r in movies.approx_distinct_raters(spark, small_dir).collect()}
    ratings = movies.load_ratings(spark, small_dir)
    exact = {r.movieId: r.n for r in ratings.groupBy("movieId").agg(F.count_distinct("userId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errors = []
    for movie, n in exact.items():
        assert abs(est[movie] - n) <= (5 if n < 100 else 0.1 * n)
        errors.append(abs(est[movie] - n) / n)
    assert sum(errors) / len(errors) <= 0.02


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_mart_filters_are_pushed_to_the_scan(spark, small_dir):
    plan = _plan(taxi.clean_trips(taxi.load_trips(spark, small_dir)))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    for bound in ("GreaterThan(total_amount,0.0)", "LessThan(total_amount,5000.0)", "LessThan(trip_distance,500.0)",
                  "LessThan(passenger_count,4)", "GreaterThanOrEqual(tpep_pickup_datetime,2021-01-01T00:00)"):
        assert bound in pushed


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(passengers.class_max_age(spark, small_dir))
    assert "ReadSchema: struct<Pclass:int,Age:double>" in plan


def test_no_python_in_routing_and_reports(spark, small_dir):
    for df in (
        payments.payment_trace_lines(spark, small_dir),
        payments.fraud_share_by_type(spark, small_dir),
        taxi.hourly_weekday_trip_profile(spark, small_dir),
        movies.movie_genre_counts(spark, small_dir),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_join_does_not_shuffle_ratings(spark, small_dir):
    lines = movies.join_ratings_movies_right(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [next((i for i, c in enumerate(line) if c.isalpha()), 0) for line in lines]
    whole = [i for i, line in enumerate(lines) if "FileScan" in line and "rating:double" in line]
    assert whole
    for at in whole:  # the scan of whole ratings, not the one of their distinct movies
        above, level = [], depth[at]
        for i in range(at - 1, -1, -1):
            if depth[i] < level:
                above.append(lines[i])
                level = depth[i]
        assert any("BroadcastHashJoin" in line for line in above) and not any("Exchange" in line for line in above), above
