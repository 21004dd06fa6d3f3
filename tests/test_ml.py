"""Fare features and model, and the ALS recommender, on built rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.ml import fare
from tessera.ml import recommend as als

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _mart(spark, n=1500, seed=1):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        pu, do = rng.choice([1, 2, 2, 10, 10, 10]), rng.choice([5, 6])
        dist, hour, pax = rng.uniform(0.5, 20), rng.randint(0, 23), rng.randint(0, 3)
        total = 3 + 2.5 * dist + (4 if pu == 10 else 0) + rng.gauss(0, 0.5)
        rows.append((pax, pu, do, dist, hour, rng.choice(WEEKDAYS), total))
    return spark.createDataFrame(
        rows,
        "passenger_count int, pickup_location_id int, dropoff_location_id int, trip_distance double, "
        "pickup_time int, day_of_week string, total_amount double",
    )


def test_category_index_order_and_ties(spark):
    rows = [(1, 1, 1.0, 1, "Monday", 5.0)] * 0
    mart = spark.createDataFrame(
        [(1, pu, 5, 1.0, 1, "Monday", 5.0) for pu in [10, 10, 2, 2, 3]],
        "passenger_count int, pickup_location_id int, dropoff_location_id int, trip_distance double, "
        "pickup_time int, day_of_week string, total_amount double",
    )
    got = {(r.feature, r.category): (r.rows, r.category_index) for r in fare.category_index(mart).collect()}
    assert rows == []
    # '10' and '2' tie on rows; '10' sorts first by code point.
    assert got[("pickup_location_id", "10")] == (2, 0)
    assert got[("pickup_location_id", "2")] == (2, 1)
    assert got[("pickup_location_id", "3")] == (1, 2)


def test_scaling_and_vectors(spark):
    mart = _mart(spark, 300)
    scaled = fare.scaled_numeric(mart).toPandas()
    for c in fare.NUMERIC:
        s = scaled[c].std(ddof=1)
        assert np.allclose(scaled[f"{c}_scaled"], scaled[c] / s)
    vectors = fare.feature_vectors(mart).collect()
    k = {c: mart.select(c).distinct().count() for c in fare.CATEGORICAL}
    width = sum(k.values()) + 3
    assert all(len(r.features) == width for r in vectors)
    assert all(sum(r.features[: width - 3]) == 3.0 for r in vectors)


def test_unseen_category_encodes_as_zeros(spark):
    mart = _mart(spark, 200)
    model = fare.fit_features(mart)
    unseen = mart.limit(1).withColumn("pickup_location_id", F.lit(999))
    vec = model.transform(unseen).select(F.col("features")).first()[0].toArray()
    k_pu = mart.select("pickup_location_id").distinct().count()
    assert vec[:k_pu].sum() == 0.0


def test_tuning_grid_and_model_beats_mean(spark, tmp_path):
    mart = _mart(spark, 1500)
    train, test = mart.randomSplit([0.8, 0.2], 7)
    metrics = fare.cross_validate(train, alphas=(0.1, 0.5), reg_params=(0.1, 0.3), folds=3, max_iter=30)
    assert len(metrics) == 4 and all(0 < m[2] < float("inf") for m in metrics)
    alpha, reg = fare.best_params(metrics)
    model = fare.train_model(train, alpha, reg)
    scored = fare.predict(model, test)
    mean = train.agg(F.avg("total_amount")).first()[0]
    baseline = fare.rmse(scored.withColumn("m", F.lit(mean)), prediction="m")
    assert fare.rmse(scored) < baseline
    path = str(tmp_path / "model")
    fare.save_model(model, path)
    again = fare.predict(fare.load_model(path), test)
    before = [r.prediction for r in scored.collect()]
    after = [r.prediction for r in again.collect()]
    assert np.allclose(before, after, rtol=1e-9)


def test_als_recovers_low_rank_ratings(spark):
    rng = np.random.default_rng(0)
    users, items = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    rows = [(u, i, float(np.clip(3 + users[u] @ items[i], 0.5, 5))) for u in range(60) for i in range(40) if rng.random() < 0.5]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    train, test = df.randomSplit([0.8, 0.2], 1)
    model = als.fit_als(train, rank=4, max_iter=10, reg_param=0.05)
    scored = als.score_known(model, test)
    mean = train.agg(F.avg("rating")).first()[0]
    err = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    base = scored.agg(F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2))).first()[0]
    assert err < base
    recs = als.recommend(model, test.select("userId"), 5).collect()
    per_user = {}
    for r in recs:
        per_user.setdefault(r.userId, []).append((r["rank"], r.score))
    for ranked in per_user.values():
        ranked.sort()
        assert [rk for rk, _ in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 5
        assert all(a[1] >= b[1] for a, b in zip(ranked, ranked[1:]))


def test_stream_scoring_equals_batch(spark, tmp_path):
    import datetime as dt

    from tessera.plans.taxi import TAXI_SCHEMA, clean_trips
    from tessera.streaming.trips import run_fare_scoring_stream

    rng = random.Random(4)
    rows = []
    for i in range(400):
        ts = dt.datetime(2021, 2, 1 + i % 27, i % 24, 5)
        dist = rng.uniform(0.5, 15)
        rows.append((1, ts, ts, rng.randint(0, 4), dist, 1, "N", rng.choice([1, 2, 3]), rng.choice([4, 5]), 1,
                     1.0, 0.0, 0.5, 0.0, 0.0, 0.3, 3 + 2 * dist + rng.random(), 2.5))
    trips = spark.createDataFrame(rows, TAXI_SCHEMA)
    landing = str(tmp_path / "trips")
    trips.write.parquet(landing)
    model = fare.train_model(clean_trips(trips), 0.1, 0.1)
    path = str(tmp_path / "model")
    fare.save_model(model, path)
    sink = run_fare_scoring_stream(spark, landing, path, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    # A restart on the same checkpoint with no new trips scores nothing again.
    run_fare_scoring_stream(spark, landing, path, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    streamed = spark.read.parquet(sink)
    batch = fare.predict(model, clean_trips(trips))
    assert streamed.count() == batch.count() == clean_trips(trips).count()
    s = sorted((round(r.trip_distance, 9), r.prediction) for r in streamed.collect())
    b = sorted((round(r.trip_distance, 9), r.prediction) for r in batch.collect())
    assert all(abs(x[1] - y[1]) <= 1e-9 * max(1.0, abs(y[1])) for x, y in zip(s, b))


def test_one_feature_regression_matches_sql(spark, small_dir):
    import duckdb
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from tessera.plans.taxi import clean_trips, load_trips

    mart = clean_trips(load_trips(spark, small_dir)).select("trip_distance", "total_amount")
    rows = mart.collect()
    featured = VectorAssembler(inputCols=["trip_distance"], outputCol="features").transform(mart)
    model = LinearRegression(featuresCol="features", labelCol="total_amount", solver="normal", regParam=0.0).fit(featured)
    con = duckdb.connect()
    con.execute("CREATE TABLE t (x DOUBLE, y DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(r.trip_distance, r.total_amount) for r in rows])
    slope, intercept = con.execute("SELECT regr_slope(y, x), regr_intercept(y, x) FROM t").fetchone()
    assert abs(model.coefficients[0] - slope) <= 1e-6 * abs(slope)
    assert abs(model.intercept - intercept) <= 1e-6 * max(1.0, abs(intercept))


def test_cold_start_rows_match_sql(spark, tmp_path, small_dir):
    import duckdb

    from tessera.plans.recommend import stage_split, stage_training

    out = str(tmp_path / "run")
    split = stage_split(spark, small_dir, out)
    _, scores = stage_training(spark, split, out)
    got = spark.read.parquet(scores).count()
    con = duckdb.connect()
    want = con.execute(f"""
        WITH s AS (SELECT * FROM read_parquet('{split}/**/*.parquet', hive_partitioning = true))
        SELECT count(*) FROM s t
        WHERE t.split = 'test'
          AND t.userId IN (SELECT userId FROM s WHERE split = 'train')
          AND t.movieId IN (SELECT movieId FROM s WHERE split = 'train')
    """).fetchone()[0]
    assert got == want
