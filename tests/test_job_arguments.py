"""Jobs called with arguments other than their defaults, and model reports on small tables."""

from __future__ import annotations

import json
import os

import pytest

from tessera.ml.fare import error_by
from tessera.plans.blog import post_lookup_by_key
from tessera.plans.passengers import passenger_name_filter
from tessera.plans.recommend import catalogue_coverage
from tessera.plans.ride_messages import trip_rows_publish
from tessera.plans.rides import daily_trip_counts, ride_line_rejects
from tessera.plans.search import search_daily_url_counts
from tessera.plans.taxi import taxi_feature_mart


@pytest.fixture
def rides(spark, tmp_path):
    lines = ["a,b,c", "L,B,2021-01-02 10:00:00", "a,b,c"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(str(tmp_path / "ride_lines.parquet"))
    return str(tmp_path)


def test_other_header(spark, rides):
    assert ride_line_rejects(spark, rides).count() == 2
    assert ride_line_rejects(spark, rides, header="a,b,c").count() == 0
    assert [r.trips for r in daily_trip_counts(spark, rides, header="a,b,c").collect()] == [1]


def test_published_header_is_optional(spark, rides):
    assert trip_rows_publish(spark, rides, header="a,b,c").count() == 1
    kept = [json.loads(bytes(r.value)) for r in trip_rows_publish(spark, rides, header="a,b,c", keep_header=True).collect()]
    assert sorted(kept) == [["L", "B", "2021-01-02 10:00:00"], ["a", "b", "c"], ["a", "b", "c"]]


def test_chosen_name_keys_and_dates(spark, odd_dir):
    table = spark.read.parquet(os.path.join(odd_dir, "passengers.parquet"))
    name = table.agg({"Name": "max"}).first()[0]
    assert passenger_name_filter(spark, odd_dir, name).count() == table.where(table.Name == name).count()
    pk = spark.read.parquet(os.path.join(odd_dir, "blog_posts.parquet")).where("pk is not null").first().pk
    assert {r.pk for r in post_lookup_by_key(spark, odd_dir, [pk, pk, None, -5]).collect()} == {pk}
    assert taxi_feature_mart(spark, odd_dir, "1990-01-01", "1990-01-02").count() == 0


def test_daily_url_counts_parse_pages_once(spark, odd_dir):
    plan = search_daily_url_counts(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_error_by_zone_of_known_errors(spark):
    rows = [(1, 10.0, 13.0), (1, 10.0, 9.0), (2, 5.0, 5.0), (None, 1.0, 0.0)]
    scored = spark.createDataFrame(rows, "zone int, total_amount double, prediction double")
    got = {r.zone: (r.trips, r.rmse, r.mean_error) for r in error_by(scored, "zone").collect()}
    assert got == {1: (2, pytest.approx(5**0.5), 1.0), 2: (1, 0.0, 0.0), None: (1, 1.0, -1.0)}


def test_coverage_counts_users_per_movie(spark):
    recommended = spark.createDataFrame([(1, 7), (2, 7), (1, 9)], "userId int, movieId int")
    movies = spark.createDataFrame([(7, "A"), (8, "B"), (9, "A"), (10, None)], "movieId bigint, title string")
    got = [tuple(r) for r in catalogue_coverage(recommended, movies).collect()]
    assert got == [(7, "A", 2, 0.5), (9, "A", 1, 0.5), (8, "B", 0, 0.5), (10, None, 0, 0.5)]
    assert catalogue_coverage(recommended, movies.limit(0)).count() == 0
