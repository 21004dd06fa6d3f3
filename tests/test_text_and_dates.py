"""Column expressions: masking, CSV fields, words, zones and strict dates."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.dates import instant_from_local, strict_date, strict_wall_time, wall_time
from tessera.functions.text import csv_fields, mask_name, strip_trailing_cr, words


def test_mask_name_golden_and_edges(spark):
    names = ["abc", "ab", "a", "", None, "Nora", "smith", "Ångström", "van Dijk, Mr. Jo"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(mask_name(F.col("name"))).collect()]
    assert got == ["a*c", "ab", "aa", "", None, "N**a", "s***h", "Å******m", "v**************o"]


def _python_csv(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line))) if line else [""]


def test_csv_fields_quoted_and_short_lines(spark):
    lines = [
        '"HV0003","B02848",2020-03-27 10:41:04,2020-03-27 10:43:04,163,165,',
        "HV0003,,2020-03-03 13:25:28,2020-03-03 ",
        'a,"b,c",d',
        '"say ""hi""",x',
        "HV000",
        '"HV0003","B02',
        '"open, to the end',
        '"ab"c,d',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(csv_fields(F.col("v"))).collect()]
    assert got == [_python_csv(x) for x in lines]


field_text = st.text(alphabet=st.sampled_from(list('ab ,"x1-')), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=5))
def test_csv_fields_round_trip_python_writer(spark, fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    line = buf.getvalue()
    got = spark.createDataFrame([(line,)], "v string").select(csv_fields(F.col("v"))).first()[0]
    assert got == _python_csv(line)


def test_long_csv_line_is_split(spark):
    line = ",".join(['"x"'] * 50_000)
    assert spark.createDataFrame([(line,)], "v string").select(F.size(csv_fields(F.col("v")))).first()[0] == 50_000


def test_only_one_trailing_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "v string")
    assert [r[0] for r in df.select(strip_trailing_cr(F.col("v"))).collect()] == ["a\r", "a", "a"]


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("03/01/2022", "10:00:60"), ("03/01/2022", "10:00:59")], "d string, t string")
    got = [r[0] for r in df.select(instant_from_local(F.col("d"), F.col("t"), "Asia/Seoul").isNull()).collect()]
    assert got == [True, False]


def test_words_split_on_whitespace_runs(spark):
    df = spark.createDataFrame([("  Café café\t\nx  y ",), ("",)], "t string")
    got = [r[0] for r in df.select(words(F.col("t"))).collect()]
    assert got == [["Café", "café", "x", "y"], []]


def test_seoul_wall_time_does_not_depend_on_session_zone(spark):
    # 2022-04-22 08:12 UTC is 17:12 in Seoul.
    instant = dt.datetime(2022, 4, 22, 8, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(F.date_format(wall_time(F.col("t"), "Asia/Seoul"), "yyyy-MM-dd HH:mm")).first()[0]
            assert got == "2022-04-22 17:12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_instant_from_local_and_invalid_dates(spark):
    df = spark.createDataFrame(
        [("05/21/2022", "08:30:00"), ("02/30/2022", "08:30:00"), ("5/21/2022", "08:30:00"), (None, "1")],
        "d string, t string",
    )
    got = [r[0] for r in df.select(F.unix_micros(instant_from_local(F.col("d"), F.col("t"), "Asia/Seoul"))).collect()]
    expected = int(dt.datetime(2022, 5, 20, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == [expected, None, None, None]


def test_strict_date_and_wall_time(spark):
    df = spark.createDataFrame(
        [("2020-03-01",), ("2020-02-30",), ("2020-03",), ("2020-03-01 10:00:00",), ("",)], "s string"
    )
    dates = [r[0] for r in df.select(strict_date(F.col("s"))).collect()]
    assert dates == [dt.date(2020, 3, 1), None, None, None, None]
    times = [r[0] for r in df.select(strict_wall_time(F.col("s"))).collect()]
    assert times == [None, None, None, dt.datetime(2020, 3, 1, 10, 0), None]


def _python_mask(name):
    if name is None:
        return None
    if len(name) >= 3:
        return name[0] + "*" * (len(name) - 2) + name[-1]
    return name + name if len(name) == 1 else name


names = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=30, deadline=None)
@given(st.lists(names, min_size=1, max_size=8))
def test_mask_name_matches_python(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "name string")
    got = [r[0] for r in df.select(mask_name(F.col("name"))).collect()]
    assert got == [_python_mask(n) for n in batch]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab é\t\n\r\x0b\x0c,.")), max_size=30))
def test_words_match_python_split(spark, text):
    import re

    got = spark.createDataFrame([(text,)], "t string").select(words(F.col("t"))).first()[0]
    assert got == [w for w in re.split(r"[ \t\n\x0b\x0c\r]+", text) if w]
