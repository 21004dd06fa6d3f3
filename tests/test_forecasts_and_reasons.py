"""Demand forecasts, students' results and reasons for recommendations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.ml.recommend import fit_als
from tessera.ml.students import predict_results
from tessera.plans import demand, lessons, recommend
from tessera.plans.taxi import keeps, load_trips
from tests.conftest import as_multiset, data_dir

DATA = data_dir("sf0.01")


def test_forecast_beats_the_mean_and_ignores_later_trips(spark, tmp_path):
    rows = demand.zone_demand_forecast(spark, DATA).cache()
    kept = load_trips(spark, DATA).filter(keeps())
    past, later = kept.filter("tpep_pickup_datetime < '2021-07-01'"), kept.filter("tpep_pickup_datetime >= '2021-07-01'")
    assert rows.count() == 31 * past.select("PULocationID").distinct().count()
    assert rows.agg(F.sum("trips")).first()[0] == later.join(past.select("PULocationID").distinct(), "PULocationID").count()
    errors = rows.agg(*[F.sum(F.pow(F.col(c) - F.col("trips"), 2)) for c in ("forecast", "baseline")], F.min("forecast")).first()
    assert errors[0] < errors[1] and errors[2] >= 0
    assert rows.select("PULocationID", "baseline").distinct().agg(F.sum("baseline")).first()[0] == pytest.approx(past.count() / 181)

    past.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    without = demand.zone_demand_forecast(spark, str(tmp_path))
    columns = ["PULocationID", "trip_date", "baseline", "forecast"]
    assert as_multiset(without.select(columns).collect()) == as_multiset(rows.select(columns).collect())
    assert demand.zone_demand_forecast(spark, str(tmp_path), cutoff="2021-01-01").count() == 0


def test_every_student_is_predicted_by_others(spark):
    for name in ("sf0.01", "odd"):
        got = lessons.student_result_prediction(spark, data_dir(name))
        students = spark.read.parquet(f"{data_dir(name)}/students.parquet")
        rows = got.collect()
        assert as_multiset(r[:2] for r in rows) == as_multiset(students.select("student_id", "Class").collect())
        most = students.groupBy("Class").count().agg(F.max("count")).first()[0]
        assert {r.predicted for r in rows} <= {"L", "M", "H"} and sum(r.predicted == r.Class for r in rows) > most


def test_own_class_does_not_matter(spark):
    students = spark.read.parquet(f"{data_dir('sf0.001')}/students.parquet")
    one = students.agg(F.min("student_id")).first()[0]
    first, second = (
        predict_results(students.withColumn("Class", F.when(F.col("student_id") == one, F.lit(c)).otherwise(F.col("Class")))) for c in "LH"
    )
    mine = F.col("student_id") == one
    assert first.filter(mine).first().predicted == second.filter(mine).first().predicted
    assert [r.predicted for r in predict_results(students.limit(1)).collect()] == [None]


def test_reasons_equal_brute_force(spark):
    rows = [(u, m, 1.0 + (u * m) % 5) for u in range(12) for m in range(20) if (u + m) % 3] + [(1, 2, 5.0), (1, 2, 1.0), (50, 1, 3.0)]
    train = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double")
    model = fit_als(train)
    movies = spark.createDataFrame([(m, f"t{m}") for m in range(20) if m != 4], "movieId bigint, title string")
    asked = [(u, n, (u + 7 * n) % 20, "shown") for u in (1, 2, 3, 50) for n in (1, 2)] + [(50, 3, 1, "shown"), (77, 1, 2, "shown")]
    recommendations = spark.createDataFrame(asked, "userId int, rank int, movieId int, title string")
    vectors = {r.id: np.array(r.features) / np.linalg.norm(r.features) for r in model.itemFactors.collect()}
    got = {(r.userId, r["rank"]): r for r in recommend.recommendation_reasons_for(recommendations, train, model, movies).collect()}
    assert len(got) == len(asked)
    for user, rank, movie, _ in asked:
        own = [r for u, _, r in rows if u == user]
        liked = {m for u, m, r in rows if u == user and r >= np.mean(own)} - {movie, 4}
        r = got[user, rank]
        if not liked:
            assert tuple(r)[4:] == (None, None, None)
        else:
            assert r.similarity == pytest.approx(max(vectors[m] @ vectors[movie] for m in liked), abs=1e-6)
            assert r.reason_movieId in liked and r.reason_title == f"t{r.reason_movieId}"
            assert vectors[r.reason_movieId] @ vectors[movie] == pytest.approx(r.similarity, abs=1e-6)


def test_reasons_for_the_stored_recommendations(spark, small_dir):
    rows = recommend.recommendation_reasons(spark, small_dir)
    assert rows.columns == ["userId", "rank", "movieId", "title", "reason_movieId", "reason_title", "similarity"]
    assert 0 < rows.count() == rows.select("userId", "rank").distinct().count()
