"""Stream jobs stopped and restarted between arrivals give the batch result,
with nothing lost or counted twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans.rides import count_trips_per_date
from tessera.streaming import payments as pay
from tessera.streaming import trips


def _arrive(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_trip_counts_survive_restarts(spark, tmp_path, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "ride_lines.parquet"))
    pieces = lines.randomSplit([1.0, 1.0, 1.0], 3)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for piece in pieces:
        piece.repartition(2).write.mode("append").parquet(landing)
        stream = trips.parquet_stream(spark, landing, trips.LINE_SCHEMA, max_files_per_trigger=1)
        trips.start_trip_counts(stream, sink, ckpt).awaitTermination()
    # A restart with no new input changes nothing.
    stream = trips.parquet_stream(spark, landing, trips.LINE_SCHEMA, max_files_per_trigger=1)
    trips.start_trip_counts(stream, sink, ckpt).awaitTermination()
    got = [(r.trip_date, r.trips) for r in trips.current_trip_counts(spark, sink).collect()]
    batch = count_trips_per_date(lines).filter(F.col("reason").isNull()).orderBy("trip_date")
    assert got == [(r.trip_date, r.lines) for r in batch.collect()]


def test_running_totals_and_replica_after_restarts(spark, tmp_path):
    # Made-up payment messages.
    def msg(i, ptype, amount):
        amount_json = f'"{amount}"' if isinstance(amount, str) else ("null" if amount is None else str(amount))
        body = f'{{"DATE":"05/20/2022","TIME":"10:00:00","PAYMENT_TYPE":"{ptype}","AMOUNT":{amount_json},"TO":"me"}}'
        return (None, body.encode(), "payments", i % 3, i, None, 0)

    schema = pay.MESSAGE_SCHEMA
    batches = [
        [msg(0, "하나", 100), msg(1, "하나", 50), msg(2, "롯데", "7")],
        [msg(3, "하나", None), msg(4, "롯데", 5), (None, b"{bad", "payments", 1, 5, None, 0)],
        [msg(6, "하나", 100), msg(7, "현대", 1)],
    ]
    landing = str(tmp_path / "in")
    for rows in batches:
        _arrive(spark, rows, schema, landing)
        source = pay.file_source(spark, landing, max_files_per_trigger=1)
        pay.start_running_totals(source, str(tmp_path / "totals"), str(tmp_path / "c1")).awaitTermination()
        source = pay.file_source(spark, landing, max_files_per_trigger=1)
        pay.start_replica(source, str(tmp_path / "replica"), str(tmp_path / "c2")).awaitTermination()
    totals = pay.current_totals(spark, str(tmp_path / "totals"))
    got = {r.payment_type: (r.messages, r.amount_sum, r.amount_missing) for r in totals.collect()}
    assert got == {"하나": (4, 250, 1), "롯데": (2, 5, 1), "현대": (1, 1, 0)}
    replica = spark.read.parquet(str(tmp_path / "replica"))
    assert sorted(r.offset for r in replica.collect()) == list(range(8))


def test_totals_are_bounded_and_survive_a_replayed_batch(spark, tmp_path):
    from tessera.streaming.totals import KEPT

    landing, sink, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    days = [f"2021-03-{d:02d}" for d in range(1, 10)]
    for day in days:  # made-up ride lines, one file and so one batch a day
        _arrive(spark, [(f"HV0003,B02764,{day} 00:01:00,{day} 00:09:00,1,2,N",)] * 2, trips.LINE_SCHEMA, landing)

    def run():
        stream = trips.parquet_stream(spark, landing, trips.LINE_SCHEMA, max_files_per_trigger=1)
        trips.start_trip_counts(stream, sink, ckpt).awaitTermination()
        return [(str(r.trip_date), r.trips) for r in trips.current_trip_counts(spark, sink).collect()]

    expected = [(day, 2) for day in days]
    assert run() == expected and len(os.listdir(sink)) == KEPT
    # A failure before the last batch was marked as done: the restart runs it again.
    last = max((name for name in os.listdir(f"{ckpt}/commits") if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    assert run() == expected and len(os.listdir(sink)) == KEPT + 1
    # A table that a lost run left unfinished is not read.
    os.makedirs(f"{sink}/batch-999999999999-unfinished")
    assert [r.trips for r in trips.current_trip_counts(spark, sink).collect()] == [2] * len(days)


def test_row_messages_match_python_csv_and_decode(spark, tmp_path, odd_dir):
    import csv
    import io
    import json

    from tessera.plans.ride_messages import decode_rows, publish_rows
    from tessera.plans.rides import RIDE_HEADER

    source = os.path.join(odd_dir, "ride_lines.parquet")
    out = str(tmp_path / "run")
    topic = publish_rows(spark, source, out)
    published = sorted(json.dumps(json.loads(bytes(r.value).decode("utf-8")))
                       for r in spark.read.parquet(topic).collect())
    expected = []
    for (line,) in spark.read.parquet(source).collect():
        line = line[:-1] if line.endswith("\r") else line
        if line and line != RIDE_HEADER:
            expected.append(json.dumps(next(csv.reader(io.StringIO(line)))))
    assert published == sorted(expected)
    decoded = spark.read.parquet(decode_rows(spark, topic, out))
    assert decoded.count() == len(expected)
    sample = decoded.filter(F.col("pickup_datetime").isNotNull()).first()
    assert sample.license.startswith("HV") and sample.PULocationID is not None
    bad = decoded.filter(F.col("pickup_datetime").isNull()).count()
    assert bad < decoded.count()


def test_counts_before_any_batch_are_empty(spark, tmp_path):
    got = trips.current_trip_counts(spark, str(tmp_path / "never-written"))
    assert got.collect() == [] and got.columns == ["trip_date", "trips"]


def test_continuous_router_picks_up_arrivals(spark, tmp_path):
    import json

    # Made-up payment messages arriving while the router runs.
    def rows(start):
        return [(None, json.dumps({"PAYMENT_TYPE": "하나", "TO": "me" if i % 2 else "stranger"}).encode(),
                 "payments", 0, i, None, 0) for i in range(start, start + 5)]

    landing = str(tmp_path / "in")
    spark.createDataFrame(rows(0), pay.MESSAGE_SCHEMA).write.parquet(landing)
    query = pay.start_router(pay.file_source(spark, landing), str(tmp_path / "routes"), str(tmp_path / "c"),
                             available_now=False)
    try:
        query.processAllAvailable()
        spark.createDataFrame(rows(5), pay.MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    routed = spark.read.parquet(str(tmp_path / "routes"))
    assert sorted(r.offset for r in routed.collect()) == list(range(10))
    assert routed.filter(F.col("route") == "fraud_payments").count() == 5


def test_empty_message_table_routes_to_nothing(spark, tmp_path):
    from tessera.plans.payments import payment_fraud_routing, payment_legit_lines

    folder = tmp_path / "data"
    spark.createDataFrame([], pay.MESSAGE_SCHEMA).write.parquet(str(folder / "payment_messages.parquet"))
    assert payment_fraud_routing(spark, str(folder)).collect() == []
    assert payment_legit_lines(spark, str(folder)).columns == ["partition", "offset", "line"]


def test_kafka_source_needs_the_connector(spark):
    """Without the connector the source fails at lookup, naming Kafka; no
    connection is attempted."""
    import pytest

    try:
        pay.kafka_source(spark, "localhost:9092", "payments")
    except Exception as error:
        assert "kafka" in str(error).lower()
    else:
        pytest.skip("the Kafka connector is on the class path")
