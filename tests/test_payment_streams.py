"""The payment ledger and the activity windows give one result however their input arrives.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.streaming import bursts, ledger
from tessera.streaming import payments as pay
from tests.conftest import as_multiset


def payment(minute, amount=100, to="me", ptype="하나", **more):
    stamp = {"DATE": "05/24/2022", "TIME": f"{9 + minute // 60:02d}:{minute % 60:02d}:00"}
    return json.dumps({**stamp, "PAYMENT_TYPE": ptype, "AMOUNT": amount, "TO": to, **more}).encode()


def message(value, offset):
    return (None, value, "payments", offset % 3, offset, None, 0)


USABLE = [
    payment(0), payment(1, -5, None), payment(2, 2**63 - 1), payment(3, to="stranger"), payment(4, ptype="비트코인"), payment(5, to=" Me "),
    payment(0).replace(b" ", b""), payment(61, DATE="12/31/2021"), b'{"TO":"a",' + payment(7)[1:],
]
UNUSABLE = [
    payment(0, 2**63), payment(0, 1.5), payment(0, "7"), payment(0, None), payment(0, TIME="24:00:00"), payment(0, DATE="02/30/2022"),
    payment(0, DATE=5), payment(0, to=7), payment(0, ptype=["x"]), payment(0)[:-3], b"\xff{}", payment(0) + b" ]", b'{"TO":"a"}',
    payment(0).replace(b"100", b"1e2"), payment(0).replace(b"100", b"100.0"),
]


def deliveries(seed):
    """Every message, some several times, in an order of its own."""
    r = random.Random(seed)
    values = USABLE + UNUSABLE + r.choices(USABLE, k=15) + [USABLE[0]] * 20
    r.shuffle(values)
    return [message(v, i) for i, v in enumerate(values)]


def arrive(spark, rows, landing):
    spark.createDataFrame(rows, pay.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("seed, cuts", [(1, 1), (2, 3), (3, 7)])
def test_ledger_books_each_payment_once(spark, tmp_path, seed, cuts):
    rows, landing = deliveries(seed), str(tmp_path / "in")
    folders = [str(tmp_path / name) for name in ("ledger", "quarantine", "checkpoint")]
    for i in range(cuts):
        arrive(spark, rows[i::cuts], landing)
        ledger.start_ledger(pay.file_source(spark, landing, max_files_per_trigger=1), *folders).awaitTermination()
    booked = ledger.read_ledger(spark, folders[0])
    got = as_multiset(booked.select("amount", "recipient", "payment_type", "suspicious", F.col("paid_date").cast("string"), F.col("paid_at").cast("string")).collect())
    assert got == as_multiset([
        (100, "me", "하나", False, "2022-05-24", "2022-05-24 00:00:00"), (100, "me", "하나", False, "2022-05-24", "2022-05-24 00:00:00"),
        (-5, None, "하나", False, "2022-05-24", "2022-05-24 00:01:00"), (2**63 - 1, "me", "하나", False, "2022-05-24", "2022-05-24 00:02:00"),
        (100, "stranger", "하나", True, "2022-05-24", "2022-05-24 00:03:00"), (100, "me", "비트코인", True, "2022-05-24", "2022-05-24 00:04:00"),
        (100, " Me ", "하나", False, "2022-05-24", "2022-05-24 00:05:00"), (100, "me", "하나", False, "2021-12-31", "2021-12-31 01:01:00"),
        (100, "me", "하나", False, "2022-05-24", "2022-05-24 00:07:00"),
    ])
    assert sorted(bytes(r.value) for r in ledger.read_quarantine(spark, folders[1]).collect()) == sorted(UNUSABLE)
    assert "paid_date=2021-12-31" in os.listdir(folders[0])


def test_ledger_completes_a_batch_that_was_cut_short(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    folders = [str(tmp_path / name) for name in ("ledger", "quarantine")]
    arrive(spark, deliveries(4), landing)

    def run():
        ledger.start_ledger(pay.file_source(spark, landing), *folders, checkpoint).awaitTermination()
        return [as_multiset(read(spark, f).collect()) for read, f in zip((ledger.read_ledger, ledger.read_quarantine), folders)]

    first = run()
    # The batch failed after it had written one date and the quarantine: its commit and another date's files are missing.
    for folder in (f"{checkpoint}/commits", f"{folders[0]}/paid_date=2022-05-24"):
        for name in os.listdir(folder):
            os.remove(f"{folder}/{name}")
    assert run() == first


@pytest.mark.parametrize("cuts", [1, 4])
def test_activity_windows_are_corrected_by_late_messages(spark, tmp_path, cuts):
    values = [payment(m, 10 * m, "stranger" if m % 3 == 0 else "me") for m in [95, 3, 12, 9, 61, 4, 0, 10, 19, 20, 3, 3]]
    values += [payment(5, "7"), payment(0, TIME="x"), b"{"]
    rows, landing = [message(v, i) for i, v in enumerate(values)], str(tmp_path / "in")
    size = -(-len(rows) // cuts)
    for at in range(0, len(rows), size):
        arrive(spark, rows[at : at + size], landing)
        pay.start_activity(pay.file_source(spark, landing), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    got = pay.current_activity(spark, str(tmp_path / "out"))
    batch = pay.activity_windows(spark.createDataFrame(rows, pay.MESSAGE_SCHEMA))
    assert as_multiset(got.collect()) == as_multiset(batch.collect())
    fraud, legit = "fraud_payments", "legit_payments"
    assert as_multiset(got.select(F.date_format("window_start", "HH:mm"), "route", "messages", "amount_sum").collect()) == as_multiset([
        ("00:00", fraud, 5, 180), ("00:00", legit, 2, 40), ("00:10", fraud, 1, 120), ("00:10", legit, 2, 290),
        ("00:20", legit, 1, 200), ("01:00", legit, 1, 610), ("01:30", legit, 1, 950),
    ])
    hourly = pay.activity_windows(spark.createDataFrame(rows, pay.MESSAGE_SCHEMA), "1 hour")
    assert hourly.agg(F.sum("messages")).first()[0] == 13 and hourly.count() == 3


def plain_bursts(payments, gap):
    """Bursts of (recipient, second, amount), one payment after the other."""
    found = []
    for recipient, at, amount in sorted(payments, key=lambda p: (str(p[0]), p[1])):
        if found and found[-1][0] == recipient and at - found[-1][2] <= gap:
            _, start, _, n, total = found.pop()
            found.append((recipient, start, at, n + 1, total + amount))
        else:
            found.append((recipient, at, at, 1, amount))
    return found


@pytest.mark.parametrize("cuts, gap", [(1, 60), (6, 60), (3, 4000)])
def test_bursts_are_joined_by_late_payments(spark, tmp_path, cuts, gap):
    r = random.Random(cuts)
    payments = list({(r.choice(["me", "mom", None]), r.randrange(3 * 86_400) // r.choice([1, 40]), i) for i in range(400)})
    payments += [("edge", 15 * 3600 + s, 1000 + s) for s in (-90, -30, 0, 60, 121)]  # around midnight in Seoul
    base = 1_653_350_400  # 2022-05-24 00:00 UTC

    def value(recipient, at, amount):
        local = dt.datetime.fromtimestamp(base + at + 9 * 3600, dt.timezone.utc)
        return json.dumps({"DATE": f"{local:%m/%d/%Y}", "TIME": f"{local:%H:%M:%S}", "PAYMENT_TYPE": "x", "AMOUNT": amount, "TO": recipient}).encode()

    rows = [message(value(*p), i) for i, p in enumerate(payments)] + [message(value(*payments[0]), 999)]
    r.shuffle(rows)
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(cuts):
        arrive(spark, rows[i::cuts], landing)
        bursts.start_bursts(pay.file_source(spark, landing), out, str(tmp_path / "checkpoint"), gap).awaitTermination()
    os.makedirs(f"{out}/bursts/version=999999999999-unfinished")  # what a lost run left
    got = bursts.current_bursts(spark, out, gap).select(
        "recipient", (F.unix_seconds("burst_start") - base), (F.unix_seconds("burst_end") - base), "payments", F.col("amount_sum").cast("bigint")
    )
    assert as_multiset(got.collect()) == as_multiset(plain_bursts(payments, gap))


def test_bursts_before_any_batch(spark, tmp_path):
    assert bursts.current_bursts(spark, str(tmp_path / "none")).collect() == []
