"""The fare and recommender jobs from end to end over the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.ml.fare import GRID_VALUES
from tessera.plans import fare, recommend
from tessera.plans.movies import load_movies
from tessera.plans.taxi import clean_trips, load_trips
from tests.conftest import as_multiset, data_dir

DATA = data_dir("sf0.01")


@pytest.fixture(scope="module")
def trained(spark):
    """One run of mart, tuning and training: its folder, mart, model and predictions."""
    return fare._through_training(spark, DATA, "test")


@pytest.fixture
def reuse_run(trained, monkeypatch):
    """The jobs that train first get the finished run, as tuning is slow."""
    monkeypatch.setattr(fare, "_through_training", lambda *_: trained)


def test_grid_and_chosen_pair(spark, trained):
    grid = spark.read.parquet(f"{trained[0]}/grid_metrics").collect()
    assert sorted((r.alpha, r.reg_param) for r in grid) == [(a, r) for a in GRID_VALUES for r in GRID_VALUES]
    spread = fare.read_split(spark, trained[1], "train").agg(F.stddev("total_amount")).first()[0]
    assert all(0 < r.avg_rmse < spread for r in grid)
    best = min(grid, key=lambda r: r.avg_rmse)
    assert fare.read_params(spark, f"{trained[0]}/params") == (best.alpha, best.reg_param)


def test_summary_and_predictions(spark, trained, reuse_run):
    summary = fare.fare_prediction_job(spark, DATA).first()
    assert summary.train_rows + summary.test_rows == clean_trips(load_trips(spark, DATA)).count()
    assert summary.rmse < summary.baseline_rmse
    assert fare.fare_model_training(spark, DATA).count() == summary.test_rows


def test_reloaded_model_predicts_the_same(spark, reuse_run):
    before, after = fare.fare_model_training(spark, DATA), fare.fare_model_reload_scoring(spark, DATA)
    assert as_multiset(before.collect()) == as_multiset(after.collect())


def test_training_starts_from_stored_inputs(spark, trained, tmp_path):
    _, predictions = fare.stage_training(spark, trained[1], f"{trained[0]}/params", str(tmp_path))
    again, first = (sorted(map(tuple, spark.read.parquet(path).collect())) for path in (predictions, trained[3]))
    assert [r[:3] for r in again] == [r[:3] for r in first]
    assert [r[3] for r in again] == pytest.approx([r[3] for r in first], rel=1e-6)


def test_every_kept_trip_is_scored_on_the_stream(spark, reuse_run):
    scored = fare.stream_fare_scoring(spark, DATA)
    assert scored.where("prediction is not null").count() == clean_trips(load_trips(spark, DATA)).count()


def test_recommendations_keep_their_order_and_titles(spark):
    rows = recommend.movie_recommendations(spark, DATA).collect()
    titles = {r.movieId: r.title for r in load_movies(spark, DATA).collect()}
    by_user: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.userId, r["rank"])):
        assert titles[r.movieId] == r.title and 1 <= r["rank"] <= 5
        by_user.setdefault(r.userId, []).append(r)
    assert by_user
    for mine in by_user.values():
        assert len({r["rank"] for r in mine}) == len(mine)
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:]))
