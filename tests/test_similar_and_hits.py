"""Blocked top-N search, similar titles and hit rates against brute force on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.ml import recommend as als
from tessera.operators.nearest import top_products
from tessera.plans import recommend


@pytest.mark.parametrize("blocks", [(4096, 65_536), (7, 11), (1, 1000)])
def test_blocked_search_equals_brute_force(spark, blocks):
    rng, r = np.random.default_rng(1), random.Random(1)
    queries, items = rng.normal(size=(40, 6)), rng.normal(size=(53, 6))
    left_out = [r.sample(range(60), r.choice([0, 3, 50])) if i % 5 else None for i in range(40)]
    left_out[7] = list(range(53))
    asked = spark.createDataFrame([(i * 10, q.tolist(), x) for i, (q, x) in enumerate(zip(queries, left_out))], "id int, vector array<double>, left_out array<int>")
    offered = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id int, vector array<double>")
    got: dict[int, list] = {}
    for row in top_products(asked, offered, 4, *blocks).orderBy("query", "rank").collect():
        got.setdefault(row["query"] // 10, []).append((row["rank"], row["item"], pytest.approx(row["score"])))
    for i, scores in enumerate(queries @ items.T):
        best = sorted((-s, j) for j, s in enumerate(scores) if j not in (left_out[i] or ()))[:4]
        assert got.get(i, []) == [(n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert top_products(asked, offered.limit(0), 4).count() == top_products(asked.limit(0), offered, 4).count() == 0


@pytest.fixture(scope="module")
def ratings(spark):
    """A small table of ratings with repeated rows and users or movies of one split only."""
    r = random.Random(5)
    rows = [(r.randrange(30), int(r.paretovariate(0.6)) % 40, r.choice([1.0, 3.5, 5.0])) for _ in range(500)]
    train, test = rows[:400] + [(99, 1, 2.0)] + [(50, m, 3.0) for m in range(40)], rows[400:] + rows[:5] + [(98, 1, 2.0), (50, 1, 2.0), (3, 77, 1.0)]
    schema = "userId bigint, movieId bigint, rating double"
    return train, test, spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)


@pytest.fixture(scope="module")
def model(ratings):
    return als.fit_als(ratings[2])


def test_hit_rates_equal_brute_force(ratings, model):
    train, test, *tables = ratings
    users = {u for u, *_ in train} & {u for u, *_ in test}
    seen, wanted = ({u: {m for v, m, _ in rows if v == u} for u in users} for rows in (train, test))
    movies = {m for _, m, _ in train}
    counts = {m: sum(x == m for _, x, _ in train) for m in movies}
    u_vec, m_vec = ({x.id: np.array(x.features) for x in f.collect()} for f in (model.userFactors, model.itemFactors))
    key = {"popular": lambda u, m: (-counts[m], m), "model": lambda u, m: -float(u_vec[u] @ m_vec[m])}
    got = {x["method"]: tuple(x)[1:] for x in als.hit_rates(model, *tables, n=5).collect()}
    for method, by in key.items():
        lists = {u: sorted(movies - seen[u], key=lambda m: by(u, m))[:5] for u in users}
        hits = [len(set(lists[u]) & wanted[u]) for u in users]
        listed = sum(map(len, lists.values()))
        assert got[method] == (len(users), listed, sum(hits), sum(h > 0 for h in hits), pytest.approx(sum(hits) / listed))
    assert lists[50] == [] and 98 not in users


def test_hit_rates_without_common_users(ratings, model):
    train, test = ratings[2], ratings[3]
    got = als.hit_rates(model, train, test.filter("userId = 98")).collect()
    assert sorted(map(tuple, got)) == [("model", 0, 0, 0, 0, None), ("popular", 0, 0, 0, 0, None)]


def test_similar_titles_equal_brute_force(spark, model):
    vectors = {x.id: np.array(x.features, float) for x in model.itemFactors.collect()}
    names = {m: f"title {m % 7}" for m in [*vectors, 500] if m != 3}
    movies = spark.createDataFrame([(m, t, "own") for m, t in names.items()], "movieId bigint, title string, vector string")
    got = recommend.similar_titles(model, movies).collect()
    known = [m for m in vectors if m in names]
    assert len(got) == 5 * len(known)
    for r in got:
        cosine = {m: vectors[m] @ vectors[r.movieId] / np.linalg.norm(vectors[m]) / np.linalg.norm(vectors[r.movieId]) for m in known if m != r.movieId}
        assert r.similarity == pytest.approx(sorted(cosine.values())[-r["rank"]]) == pytest.approx(cosine[r.similar_movieId])
        assert r.similar_title == names[r.similar_movieId]
    assert len({(r.movieId, r.similar_movieId) for r in got}) == len(got)


def test_jobs_over_the_tables(spark, small_dir):
    similar = recommend.similar_movies(spark, small_dir, n=3)
    assert similar.groupBy("movieId").agg(F.count_distinct("similar_movieId").alias("n")).filter("n <> 3").count() == 0
    rates = {r.method: r for r in recommend.recommendation_hit_rate(spark, small_dir).collect()}
    assert rates["model"].users == rates["popular"].users > 0 and rates["model"].listed == rates["popular"].listed
    assert all(r.hit_users <= r.hits <= r.listed for r in rates.values())
