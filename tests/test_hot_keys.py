"""One key holding a third of all rows: results stay exact, and every
grouping reduces rows before they cross the shuffle."""

from __future__ import annotations

import datetime as dt


from tessera.operators.keyed import gather_sorted
from tessera.plans.blog import apply_saves
from tessera.plans.movies import movie_genres
from tessera.plans.search import append_new_urls, UNIQUE_URL_TABLE_DDL
from tessera.sources.files import create_table_if_missing


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def _partial_before_every_exchange(plan: str) -> bool:
    """Each hash exchange in the plan sits directly on a partial aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = " ".join(lines[i + 1: i + 3])
            if "partial_" not in below and "Aggregate(keys" not in below:
                return False
    return True


def test_hot_user_gather_is_exact_and_pre_reduced(spark):
    # Ratings made up for the test: user 1 holds a third of all rows.
    rows = [(1, m % 7) for m in range(3000)] + [(u, u % 5) for u in range(2, 6002)]
    df = spark.createDataFrame(rows, "u long, m long").repartition(8)
    out = gather_sorted(df, "u", "m", "ids")
    hot = out.filter("u = 1").first().ids
    assert len(hot) == 3000 and hot == sorted(m % 7 for m in range(3000))
    assert _partial_before_every_exchange(_plan(out))


def test_hot_post_upsert_is_exact_and_pre_reduced(spark):
    t = lambda m: dt.datetime(2022, 4, 1) + dt.timedelta(minutes=m)
    posts = spark.createDataFrame(
        [(p, f"t{p}", "c", t(0), t(1)) for p in range(100)],
        "pk long, title string, content string, created_time timestamp, updated_time timestamp",
    )
    saves = spark.createDataFrame(
        [(i, 7, f"v{i}", "x", t(10 + i)) for i in range(3000)] + [(5000 + i, i % 90, "o", "y", t(5)) for i in range(3000)],
        "save_id long, pk long, title string, content string, saved_at timestamp",
    ).repartition(8)
    out = apply_saves(posts, saves)
    assert out.filter("pk = 7").first().title == "v2999"
    assert out.count() == 100
    assert _partial_before_every_exchange(_plan(out))


def test_hot_url_load_is_exact(spark, tmp_path):
    import json

    # Search pages made up for the test: one url on every third page.

    docs = [{"contents": f"c{i}", "datetime": "", "title": "t", "url": "hot"} for i in range(50)]
    pages = [(i, "q", 1, dt.datetime(2022, 5, 1, 0, i % 60), 200,
              json.dumps({"documents": docs if i % 3 == 0 else [{"contents": "x", "datetime": "", "title": "t", "url": f"u{i}"}]}))
             for i in range(300)]
    df = spark.createDataFrame(pages, "page_id long, query string, page int, fetched_at timestamp, status int, body string")
    create_table_if_missing(spark, "hot_urls", UNIQUE_URL_TABLE_DDL, str(tmp_path / "t"))
    append_new_urls(spark, df.repartition(8), "hot_urls")
    stored = {r.url: r.contents for r in spark.table("hot_urls").collect()}
    assert stored["hot"] == "c0" and len(stored) == 1 + 200


def test_genre_counts_reduce_ratings_per_movie_first(spark, small_dir):
    from tessera.plans.movies import movie_genre_counts

    plan = _plan(movie_genre_counts(spark, small_dir))
    assert _partial_before_every_exchange(plan)
    movies = spark.createDataFrame([(1, "A|B|A||(no genres listed)")], "movieId long, genres string")
    assert sorted(r.genre for r in movie_genres(movies).collect()) == ["A", "B"]


def test_hot_redelivered_value_is_exact_and_pre_reduced(spark, tmp_path):
    from tessera.plans.payments import payment_redelivery_dedup
    from tessera.streaming.payments import MESSAGE_SCHEMA

    # Made-up messages: one value delivered 1000 times, 2000 others once.
    at = dt.datetime(2022, 5, 20, tzinfo=dt.timezone.utc)
    hot = [(None, b'{"TO": "me"}', "payments", i % 3, i, at + dt.timedelta(seconds=i), 0) for i in range(1000)]
    cold = [(None, f'{{"n": {i}}}'.encode(), "payments", i % 3, 1000 + i, at, 0) for i in range(2000)]
    folder = tmp_path / "data"
    spark.createDataFrame(hot + cold, MESSAGE_SCHEMA).repartition(8).write.parquet(str(folder / "payment_messages.parquet"))
    out = payment_redelivery_dedup(spark, str(folder))
    first = out.filter(out.copies == 1000).collect()
    assert len(first) == 1 and (first[0].partition, first[0].offset) == (0, 0)
    assert out.count() == 2001
    assert _partial_before_every_exchange(_plan(out))
