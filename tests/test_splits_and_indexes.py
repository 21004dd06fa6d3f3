"""Random splits, the category index against a local count, and routing
restarts."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tessera.ml import fare
from tessera.plans.recommend import movie_ratings_split
from tessera.plans.taxi import clean_trips, load_trips
from tessera.streaming import payments as pay
from tests.conftest import data_dir


def test_ratings_split_is_complete_and_near_eighty_percent(spark):
    folder = data_dir("sf0.01")
    split = movie_ratings_split(spark, folder)
    ratings = spark.read.parquet(os.path.join(folder, "movie_ratings.parquet"))
    assert split.count() == ratings.count()
    kept = split.drop("split").groupBy("userId", "movieId", "rating").count()
    source = ratings.groupBy("userId", "movieId", "rating").count()
    assert kept.exceptAll(source).isEmpty() and source.exceptAll(kept).isEmpty()
    train = split.filter(F.col("split") == "train").count()
    assert abs(train / split.count() - 0.8) < 0.01


def test_category_index_matches_local_counts(spark, small_dir):
    mart = clean_trips(load_trips(spark, small_dir))
    got = {(r.feature, r.category): (r.rows, r.category_index) for r in fare.category_index(mart).collect()}
    local = mart.toPandas()
    for feature in fare.CATEGORICAL:
        counts = local[feature].astype(str).value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        for i, (category, rows) in enumerate(order):
            assert got[(feature, category)] == (rows, i)
    assert len(got) == sum(local[c].nunique() for c in fare.CATEGORICAL)


def test_router_restart_routes_each_message_once(spark, tmp_path):
    # Made-up payment messages arriving in two files.
    def msg(i, to):
        body = json.dumps({"DATE": "05/20/2022", "TIME": "10:00:00", "PAYMENT_TYPE": "하나", "AMOUNT": i, "TO": to})
        return (None, body.encode(), "payments", 0, i, None, 0)

    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "routes"), str(tmp_path / "ckpt")
    for rows in ([msg(0, "me"), msg(1, "stranger")], [msg(2, "dad"), (None, b"{", "payments", 0, 3, None, 0)]):
        spark.createDataFrame(rows, pay.MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        pay.start_router(pay.file_source(spark, landing), sink, ckpt).awaitTermination()
    pay.start_router(pay.file_source(spark, landing), sink, ckpt).awaitTermination()
    routed = sorted((r.offset, r.route) for r in spark.read.parquet(sink).collect())
    assert routed == [(0, "legit_payments"), (1, "fraud_payments"), (2, "legit_payments"), (3, "rejected")]


def test_hash_split_is_repeatable_across_partitionings(spark):
    from tessera.operators.splits import hash_split_column

    df = spark.range(20000).withColumnRenamed("id", "k")
    a = {r.k: r.s for r in df.repartition(3).select("k", hash_split_column(F.col("k")).alias("s")).collect()}
    b = {r.k: r.s for r in df.repartition(11).select("k", hash_split_column(F.col("k")).alias("s")).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert abs(share - 0.8) < 0.01


def test_category_index_equals_fitted_indexer(spark, small_dir):
    from pyspark.ml.feature import StringIndexer

    mart = clean_trips(load_trips(spark, small_dir))
    model = StringIndexer(
        inputCols=fare.CATEGORICAL, outputCols=[f"{c}_i" for c in fare.CATEGORICAL],
        stringOrderType="frequencyDesc", handleInvalid="keep",
    ).fit(mart)
    fitted = {(f, label): i for f, labels in zip(fare.CATEGORICAL, model.labelsArray) for i, label in enumerate(labels)}
    got = {(r.feature, r.category): r.category_index for r in fare.category_index(mart).collect()}
    assert got == fitted
