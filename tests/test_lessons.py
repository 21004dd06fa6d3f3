"""Lesson laws: two spellings of a filter, a sort or a join give the same
rows; CSV sources and sinks round-trip a table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import movies, passengers
from tessera.plans.taxi import TAXI_SCHEMA, load_trips
from tessera.sources.files import read_csv, read_csv_glob, read_text_csv, write_csv
from tests.conftest import as_multiset


def test_name_filter_sql_text_equals_column(spark, odd_dir):
    table = passengers.load_passengers(spark, odd_dir)
    # Names with quotes, commas and parentheses, as the table holds them.
    for row in table.select("Name").distinct().orderBy("Name").limit(25).collect():
        by_column = passengers.filter_by_name(table, row.Name).collect()
        by_text = passengers.filter_by_name_sql(table, row.Name).collect()
        assert by_column and as_multiset(by_column) == as_multiset(by_text)
    assert passengers.filter_by_name(table, "nobody, Mr. None").count() == 0
    name = table.orderBy("PassengerId").first().Name
    spellings = [table.filter(table["Name"] == name), table.filter(F.col("Name") == name), table.filter(table.Name == name)]
    assert len({tuple(as_multiset(df.collect())) for df in spellings}) == 1


def test_projection_before_or_after_sort(spark, odd_dir):
    before = passengers.sort_project(spark, odd_dir, project_first=True).collect()
    after = passengers.sort_project(spark, odd_dir, project_first=False).collect()
    assert before == after or as_multiset(before) == as_multiset(after)


def test_filter_before_or_after_join(spark, small_dir):
    first = movies.popular_movie_join(spark, small_dir, threshold=3, filter_first=True)
    last = movies.popular_movie_join(spark, small_dir, threshold=3, filter_first=False)
    assert as_multiset(first.collect()) == as_multiset(last.collect())


def test_csv_glob_round_trip(spark, tmp_path, small_dir):
    trips = load_trips(spark, small_dir).limit(500)
    # Files as an outside producer writes them: plain CSV, NULL as an empty field.
    for i, part in enumerate(trips.randomSplit([1.0, 1.0], 2)):
        part.write.option("header", True).csv(str(tmp_path / f"trips{i}"))
    pattern = str(tmp_path / "trips*")
    typed = read_csv_glob(spark, pattern, schema=TAXI_SCHEMA)
    assert as_multiset(typed.collect()) == as_multiset(trips.collect())
    inferred = read_csv(spark, pattern)
    assert inferred.count() == 500 and dict(inferred.dtypes)["trip_distance"] == "double"


def test_csv_export_keeps_text(spark, tmp_path, odd_dir):
    names = passengers.load_passengers(spark, odd_dir).select("PassengerId", "Name", "Cabin")
    path = str(tmp_path / "names")
    write_csv(names, path, header=False)
    back = read_text_csv(spark, path, "PassengerId long, Name string, Cabin string")
    assert as_multiset(back.collect()) == as_multiset(names.collect())
    assert os.listdir(path)
    assert back.filter(F.col("Cabin").isNull()).count() == names.filter(F.col("Cabin").isNull()).count()


def test_recorded_descending_name_order(spark):
    from tessera.operators.ranking import with_position

    names = ["Zabour", "de Mulder", "van Billiard", "Zimmerman", "del Carlo", "de Messemaeker",
             "van Melkebeke", "de Pelsmaeker"]
    df = spark.createDataFrame(list(enumerate(names)), "PassengerId long, Name string")
    ordered = with_position(df, [F.col("Name").desc(), F.col("PassengerId").asc()]).orderBy("position")
    assert [r.Name for r in ordered.collect()] == [
        "van Melkebeke", "van Billiard", "del Carlo", "de Pelsmaeker", "de Mulder", "de Messemaeker",
        "Zimmerman", "Zabour",
    ]


def test_lag_example(spark, tmp_path):
    import datetime as dt

    from tessera.plans.payments import consumer_lag_report
    from tessera.streaming.payments import MESSAGE_SCHEMA

    # Made-up positions: one group at the log end, one four behind, one on an empty partition.
    at = dt.datetime(2022, 5, 24, tzinfo=dt.timezone.utc)
    messages = [(None, b"{}", "payments", 0, o, at, 0) for o in range(7)] + \
               [(None, b"{}", "payments", 1, o, at, 0) for o in range(9)]
    commits = [("g", "payments", 0, 3, at, None), ("g", "payments", 0, 7, at + dt.timedelta(1), None),
               ("h", "payments", 1, 5, at, None), ("h", "payments", 2, 0, at, None)]
    folder = tmp_path / "data"
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(str(folder / "payment_messages.parquet"))
    spark.createDataFrame(
        commits, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string"
    ).write.parquet(str(folder / "consumer_offsets.parquet"))
    got = {(r.group_id, r.partition): (r.current_offset, r.log_end_offset, r.lag)
           for r in consumer_lag_report(spark, str(folder)).collect()}
    assert got == {("g", 0): (7, 7, 0), ("h", 1): (5, 9, 4), ("h", 2): (0, None, None)}


def test_command_line_resolves_jobs():
    import pytest

    from tessera.__main__ import resolve

    assert resolve("rides:daily_trip_counts").__name__ == "daily_trip_counts"
    with pytest.raises(SystemExit):
        resolve("rides")
