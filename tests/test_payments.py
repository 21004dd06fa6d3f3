"""Payment routing, rendering and encoding on small hand-built messages.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tessera.functions.messages import (
    ENCODED_COLUMNS,
    accept_repeated_keys,
    decode_payments,
    decoded_encoding,
    parse_json_bytes,
    reject_reason,
    route,
)
from tessera.plans.payments import payment_fraud_routing
from tessera.streaming.payments import render_lines, route_messages


def _messages(spark, values):
    rows = [(i, v if isinstance(v, bytes) else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset long, value binary").withColumn("partition", F.lit(0))


def _payment(ptype, to, amount=1000, date="05/24/2022", time="15:07:32", ascii_only=False):
    return json.dumps({"DATE": date, "TIME": time, "PAYMENT_TYPE": ptype, "AMOUNT": amount, "TO": to},
                      ensure_ascii=ascii_only)


def test_recorded_fraud_decisions(spark):
    cases = [
        ("하나", "dad", False), ("비트코인", "me", True), ("삼성", "dad", False), ("하나", "mom", False),
        ("롯데", "stranger", True), ("현대", "mom", False), ("비트코인", "dad", True), ("롯데", "mom", False),
    ]
    df = _messages(spark, [_payment(p, t, ascii_only=i % 2 == 0) for i, (p, t, _) in enumerate(cases)])
    got = [r["route"] for r in route_messages(df).orderBy("offset").collect()]
    assert got == ["fraud_payments" if s else "legit_payments" for *_, s in cases]


def test_near_misses_are_legit_and_bad_messages_rejected(spark):
    values = [
        _payment("롯데", "Stranger"), _payment("롯데", "stranger "), _payment(" 비트코인", "me"),
        _payment("롯데", None),
        json.dumps({"DATE": "05/24/2022", "PAYMENT_TYPE": "롯데", "to": "stranger"}),
        json.dumps({"TO": "stranger"}),
        '{"DATE": "05/24/2022", "PAYMENT_TYPE": "롯데", "TO": "me"',
        "[1, 2]",
        b"\xff\xfe{}",
    ]
    df = _messages(spark, values)
    v = parse_json_bytes(F.col("value"))
    got = [(r[0], r[1]) for r in df.select(route(v), reject_reason(v)).orderBy("offset").collect()]
    assert got == [
        ("legit_payments", None), ("legit_payments", None), ("legit_payments", None), ("legit_payments", None),
        ("rejected", "missing_key"), ("rejected", "missing_key"),
        ("rejected", "not_json_object"), ("rejected", "not_json_object"), ("rejected", "not_json_object"),
    ]


def test_bitcoin_to_stranger_routes_once_and_value_is_unchanged(spark):
    raw = json.dumps({"DATE": "05/24/2022", "TIME": "1", "PAYMENT_TYPE": "비트코인", "AMOUNT": 5, "TO": "stranger",
                      "MEMO": "x" * 3000})
    routed = route_messages(_messages(spark, [raw])).collect()
    assert len(routed) == 1 and routed[0]["route"] == "fraud_payments"
    assert bytes(routed[0]["value"]) == raw.encode("utf-8")


def test_recorded_lines(spark):
    legit = _payment("현대", "me", 71202, time="15:07:32", ascii_only=True)
    fraud = _payment("롯데", "stranger", 213946, time="15:14:09")
    missing = json.dumps({"PAYMENT_TYPE": "삼성", "TO": None, "AMOUNT": "40315"})
    df = _messages(spark, [legit, fraud, missing])
    got = [r.line for r in render_lines(df, alert=False).orderBy("offset").collect()]
    assert got[0] == "[현대] 05/24/2022 15:07:32 << me - 71202 >>"
    assert got[2] == "[삼성] None None << None - 40315 >>"
    alert = render_lines(df.filter(F.col("offset") == 1), alert=True).first().line
    assert alert == "이상거래 - [롯데] 05/24/2022 15:14:09 << stranger - 213946 >>"


def test_encode_stamps_seoul_date_and_keeps_types(spark):
    instant = dt.datetime(2022, 5, 20, 23, 30, tzinfo=dt.timezone.utc)
    value = json.dumps({"PAYMENT_TYPE": "현대", "AMOUNT": "40315", "TO": None, "MEMO": "m"})
    df = spark.createDataFrame([(value.encode(), instant)], "value binary, timestamp timestamp")
    out = decode_payments(df, ENCODED_COLUMNS).select(decoded_encoding(F.col("timestamp"))).first()[0]
    assert json.loads(bytes(out).decode("utf-8")) == {
        "DATE": "05/21/2022", "TIME": "08:30:00", "PAYMENT_TYPE": "현대", "AMOUNT": "40315", "TO": None,
    }


def test_routes_add_up_to_the_input(spark, odd_dir):
    routed = payment_fraud_routing(spark, odd_dir)
    total = spark.read.parquet(os.path.join(odd_dir, "payment_messages.parquet")).count()
    counts = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sum(counts.values()) == total
    assert set(counts) <= {"fraud_payments", "legit_payments", "rejected"}


def test_encoder_and_trace_streams(spark, tmp_path):
    from tessera.streaming import payments as pay

    instant = dt.datetime(2022, 5, 20, 23, 30, tzinfo=dt.timezone.utc)
    rows = [
        (None, _payment("롯데", "stranger").encode(), "payments", 0, 0, instant, 0),
        (None, b'{"TO": "me"}', "payments", 0, 1, instant, 0),
    ]
    landing = str(tmp_path / "in")
    spark.createDataFrame(rows, pay.MESSAGE_SCHEMA).write.parquet(landing)
    pay.start_encoder(pay.file_source(spark, landing), str(tmp_path / "enc"), str(tmp_path / "c")).awaitTermination()
    encoded = spark.read.parquet(str(tmp_path / "enc")).collect()
    assert len(encoded) == 1
    assert json.loads(bytes(encoded[0].value))["DATE"] == "05/21/2022"
    query = pay.start_trace(pay.file_source(spark, landing), sink="memory", query_name="payment_trace_check")
    query.processAllAvailable()
    query.stop()
    traced = spark.table("payment_trace_check").collect()
    assert [(r.suspicious, r.payment_type, r.recipient) for r in traced] == [(True, "롯데", "stranger")]


def test_repeated_keys_are_accepted_and_routing_extracts_no_other_fields(spark):
    accept_repeated_keys(spark)
    routed = route_messages(_messages(spark, ['{"TO": "stranger", "TO": "me", "PAYMENT_TYPE": "x"}']))
    assert routed.first().route == "legit_payments"
    assert "AMOUNT" not in routed._jdf.queryExecution().optimizedPlan().toString()
