"""Exact duplicates against a plain recount, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_copies


def rows_with_copies(n: int) -> list[tuple[int, str | None]]:
    """A third of the rows share one text, many others have a few copies; some texts differ only late."""
    r = random.Random(8)
    long = "the same opening for all of these texts, " * 3
    choices = [lambda: "hot", lambda: f"{long}{r.randrange(n // 6)}", lambda: r.choice(["", None, " ", "é", "Hot", "hot "])]
    ids = r.sample(range(-n, 10 * n), n)
    return [(i, choices[k % 3]() if k % 5 else f"own {k}") for k, i in enumerate(ids)]


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("ranges", [None, 1, 37])
def test_copies_equal_a_recount(spark, keep, best, ranges):
    rows = rows_with_copies(5000)
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = {
        (i, best(groups[text or ""]), len(groups[text or ""]), i == best(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for i, text in rows
    }
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = exact_copies.mark_copies(docs, keep=keep, ranges=ranges).drop("text").collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want


def test_a_hot_text_is_sorted_by_many_tasks(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    marked = exact_copies.mark_copies(docs, ranges=20).withColumn("task", F.spark_partition_id())
    tasks = [r["count"] for r in marked.groupBy("task").count().collect()]
    assert len(tasks) == 20 and max(tasks) < 3 * 20_000 / 20
    assert marked.where("text = 'hot'").select("task").distinct().count() > 5


def test_repeated_and_missing_identifiers(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for ranges in (1, 5):
        kept = exact_copies.mark_copies(docs, ranges=ranges).where(exact_copies.KEPT)
        assert sorted(map(tuple, kept.select("text", "doc_id", exact_copies.GROUP_SIZE).collect())) == [("a", 1, 200), ("b", None, 100)]
