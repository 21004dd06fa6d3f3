"""Trip clusters in batch and stream, and the fare model's month-by-month test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.ml import fare as model_lib
from tessera.ml.trip_clusters import fit_clusters
from tessera.plans import fare, trip_clusters
from tessera.plans.taxi import clean_trips, keeps, load_trips
from tessera.streaming import trips as streams
from tests.conftest import as_multiset, data_dir

DATA = data_dir("sf0.01")


@pytest.fixture(scope="module")
def clusters(spark, tmp_path_factory):
    """The mart of the test tables and the model saved for it."""
    out = str(tmp_path_factory.mktemp("clusters"))
    mart = fare.stage_mart(spark, DATA, out)
    return mart, trip_clusters.stage_clusters(spark, mart, out)


def test_stream_assigns_like_a_batch_and_never_twice(spark, clusters, tmp_path):
    _, model_path = clusters
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    pieces = load_trips(spark, DATA).randomSplit([1.0, 1.0, 1.0], 3)
    for piece in [*pieces, pieces[0].limit(0)]:  # the last restart finds nothing new
        piece.coalesce(2).write.mode("append").parquet(landing)
        streams.run_trip_clustering_stream(spark, landing, model_path, sink, checkpoint, max_files_per_trigger=1)
    assigned = spark.read.parquet(sink)
    batch = model_lib.load_model(model_path).transform(streams._kept_trips(load_trips(spark, DATA))).select(assigned.columns)
    assert as_multiset(assigned.collect()) == as_multiset(batch.collect())
    assert assigned.count() == load_trips(spark, DATA).filter(keeps()).count()
    same = assigned.groupBy("passenger_count", "trip_distance", F.hour("tpep_pickup_datetime")).agg(F.count_distinct("cluster").alias("n"))
    assert same.filter("n > 1").count() == 0


def test_centres_are_nearest_and_near(spark, clusters):
    mart, model_path = clusters
    model = model_lib.load_model(model_path)
    train = fare.read_split(spark, mart, "train").select(*model_lib.NUMERIC).toPandas().to_numpy(float)
    scaled = train / train.std(0, ddof=1)
    centres = np.array(model.stages[-1].clusterCenters())
    distances = ((scaled[:, None] - centres) ** 2).sum(2)
    rows = spark.createDataFrame(train.tolist(), ", ".join(f"{c} double" for c in model_lib.NUMERIC))
    found = np.array([r.cluster for r in model.transform(rows).select("cluster").collect()])
    assert np.allclose(distances[np.arange(len(found)), found], distances.min(1)) and set(found) == set(range(5))
    assert distances.min(1).sum() < 0.6 * ((scaled - scaled.mean(0)) ** 2).sum()


def test_a_number_that_never_varies(spark):
    rows = spark.createDataFrame([(1, float(d), 7) for d in (1, 1, 2, 30, 31, 31)], "passenger_count int, trip_distance double, pickup_time int")
    got = fit_clusters(rows, k=2).transform(rows).orderBy("trip_distance").collect()
    assert [r.cluster == got[0].cluster for r in got] == [True] * 3 + [False] * 3 and got[0].scaled[0] == 0


def test_cluster_profile(spark):
    rows = trip_clusters.trip_cluster_profile(spark, DATA, k=3).collect()
    assert len(rows) == 3 and sum(r.share for r in rows) == pytest.approx(1)
    assert sum(r.trips for r in rows) == clean_trips(load_trips(spark, DATA)).count()


def test_backtest_by_month(spark):
    rows = fare.fare_model_backtest(spark, DATA, 0.2, 0.3).orderBy("month").collect()
    kept = load_trips(spark, DATA).filter(keeps())
    months = kept.groupBy(F.trunc("tpep_pickup_datetime", "month").alias("m")).count().orderBy("m").collect()
    assert [r.month for r in rows] == [m for m, _ in months[1:]] and [r.test_rows for r in rows] == [n for _, n in months[1:]]
    assert [r.train_rows for r in rows] == [sum(n for _, n in months[:i]) for i in range(1, len(months))]
    pooled = [sum(r.test_rows * getattr(r, name) ** 2 for r in rows) for name in ("rmse", "baseline_rmse")]
    assert pooled[0] < pooled[1]

    # The last month again, step by step.
    last = months[-1][0]
    past, now = (clean_trips(load_trips(spark, DATA).filter(c)) for c in (F.trunc("tpep_pickup_datetime", "month") < last, F.trunc("tpep_pickup_datetime", "month") == last))
    assert rows[-1].rmse == pytest.approx(model_lib.rmse(model_lib.train_model(past, 0.2, 0.3).transform(now)))
    mean = past.agg(F.avg("total_amount")).first()[0]
    assert rows[-1].baseline_rmse == pytest.approx(now.agg(F.sqrt(F.avg(F.pow(F.col("total_amount") - mean, 2)))).first()[0])


def test_backtest_of_one_month_is_empty(spark, tmp_path):
    load_trips(spark, DATA).filter(F.to_date("tpep_pickup_datetime") < "2021-02-01").write.parquet(str(tmp_path / "taxi_trips.parquet"))
    assert fare.fare_model_backtest(spark, str(tmp_path)).collect() == []
