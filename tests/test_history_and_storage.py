"""Lag at every commit, versions of posts, and ratings stored by user, on small made-up tables."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from tessera.operators.asof import count_below, largest_until
from tessera.plans import blog, movies
from tessera.sources.files import write_bucketed
from tests.conftest import as_multiset


def test_binary_search(spark):
    r = random.Random(2)
    rows = [(sorted(r.choices(range(30), k=r.randrange(1, 40))), r.randrange(-1, 32)) for _ in range(300)]
    got = spark.createDataFrame(rows, "a array<int>, v int").select("a", "v", count_below(F.col("a"), F.col("v"))).collect()
    assert all(n == bisect.bisect_left(a, v) for a, v, n in got)


def test_largest_until_equals_brute_force(spark):
    r = random.Random(3)
    events = [(r.choice("ab"), r.randrange(50), r.randrange(1000)) for _ in range(400)]
    moments = [(r.choice("abc"), r.randrange(-5, 60), i // 2) for i in range(60)]
    got = largest_until(
        spark.createDataFrame(moments, "k string, at int, n int"), spark.createDataFrame(events, "k string, t int, v int"), ["k"], "at", "t", "v", "most"
    )
    expected = [(k, at, n, max((v for e, t, v in events if e == k and t <= at), default=None)) for k, at, n in moments]
    assert as_multiset(got.select("k", "at", "n", "most").collect()) == as_multiset(expected)


def test_last_version_equals_the_updated_snapshot(spark, odd_dir):
    history = blog.post_history(spark, odd_dir)
    last = history.filter("valid_to is null").select("pk", "title", "content", F.col("valid_from").alias("updated_time"))
    assert as_multiset(last.collect()) == as_multiset(blog.post_audit_upsert(spark, odd_dir).select(last.columns).collect())
    assert history.filter("valid_to <= valid_from").count() == 0


def test_ratings_stored_by_user_are_joined_in_place(spark, small_dir, tmp_path):
    current = movies.current_ratings(movies.load_ratings(spark, small_dir))
    write_bucketed(current, "ratings_by_user", str(tmp_path / "stored"), "userId", 4)
    try:
        stored = spark.table("ratings_by_user")
        assert stored.count() == current.count()
        taste = movies.genre_taste(stored, movies.load_movies(spark, small_dir))
        plan = taste._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and plan.count("SelectedBucketsCount: 4 out of 4") == 2
    finally:
        spark.sql("DROP TABLE ratings_by_user")
