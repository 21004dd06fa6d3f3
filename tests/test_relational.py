"""Joins, keyed operations and global ordering on hand-built and random rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators.joins import join_inner, join_left, join_right_via_dimension, lookup_by_keys
from tessera.operators.keyed import colocate_by_key, gather_sorted, reduce_by_key_with_total
from tessera.operators.ranking import top_k, with_position

LEFT = [("foo", 1), ("goo", 2), ("hoo", 3)]
RIGHT = [("foo", 1), ("goo", 2), ("goo", 10), ("moo", 6)]


def _pairs(spark, rows, name):
    return spark.createDataFrame(rows, f"key string, {name} int")


def test_pair_joins(spark):
    a, b = _pairs(spark, LEFT, "a"), _pairs(spark, RIGHT, "b")
    inner = sorted(tuple(r) for r in join_inner(a, b, "key").collect())
    assert inner == [("foo", 1, 1), ("goo", 2, 2), ("goo", 2, 10)]
    left = sorted(tuple(r) for r in join_left(a, b, "key").collect())
    assert left == inner + [("hoo", 3, None)]
    right = sorted(tuple(r) for r in join_right_via_dimension(a, b, "key").select("key", "a", "b").collect())
    assert right == inner + [("moo", None, 6)]


def test_right_join_composition_equals_spark_right_join(spark):
    rng = random.Random(3)
    facts = spark.createDataFrame([(rng.randint(0, 30), i) for i in range(500)], "k int, v int")
    dim = spark.createDataFrame([(k, f"t{k}") for k in range(10, 45)], "k int, title string")
    ours = join_right_via_dimension(facts, dim, "k").select("k", "v", "title")
    theirs = facts.join(dim, "k", "right").select("k", "v", "title")
    assert sorted(ours.collect()) == sorted(theirs.collect())


def test_lookup_by_keys(spark):
    posts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "pk long, t string")
    keys = spark.createDataFrame([(2,), (2,), (9,), (None,)], "pk long")
    assert [r.pk for r in lookup_by_keys(posts, keys, "pk").collect()] == [2]
    assert sorted(r.pk for r in lookup_by_keys(posts, [3, 3, None, 7], "pk").collect()) == [3]


def test_gather_sorted_and_rollup(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 4), rng.randint(1, 6)) for _ in range(200)]
    df = spark.createDataFrame(rows, "u long, m long")
    got = {r.u: r.ids for r in gather_sorted(df, "u", "m", "ids").collect()}
    expected = {}
    for u, m in rows:
        expected.setdefault(u, []).append(m)
    assert got == {u: sorted(ms) for u, ms in expected.items()}
    totals = {r.u: r.m_sum for r in reduce_by_key_with_total(df, "u", "m", "m").collect()}
    assert totals[None] == sum(m for _, m in rows) == sum(v for k, v in totals.items() if k is not None)


def test_colocate_puts_each_key_in_one_partition(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(1000)], "u long, v long")
    placed = colocate_by_key(df, "u", 5).withColumn("p", F.spark_partition_id())
    per_key = placed.groupBy("u").agg(F.count_distinct("p").alias("parts")).collect()
    assert all(r.parts == 1 for r in per_key)
    assert placed.count() == 1000


def test_with_position_matches_a_local_sort(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["b", "a", "de", "van", "Z", None]), rng.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, name string, g int").repartition(7)
    order = [F.col("name").desc_nulls_last(), F.col("g").asc(), F.col("id").asc()]
    got = [(r.position, r.id) for r in with_position(df, order).collect()]
    key = lambda r: ((0, tuple(-ord(c) for c in r[1]) + (1,)) if r[1] is not None else (1,), r[2], r[0])
    expected = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=key))]
    assert sorted(got) == expected


def test_top_k_ranks_and_ties(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(50)], "id long, fare double")
    got = [(r["rank"], r.id) for r in top_k(df, [F.col("fare").desc(), F.col("id").asc()], 4).collect()]
    assert sorted(got) == [(1, 4), (2, 9), (3, 14), (4, 19)]
