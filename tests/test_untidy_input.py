"""Input that is legal but awkward: line breaks in text, text after JSON, other fraud lists."""

from pyspark.sql import functions as F

from tessera.functions.messages import is_object, parse_json_text
from tessera.plans.payments import payment_fraud_routing
from tessera.sources.files import CSV_TEXT_OPTIONS


def test_text_keeps_every_line_break_through_csv(spark, tmp_path):
    texts = ["first\r\nsecond", "lone\rreturn", "feed\nonly", 'quote " and, comma', ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    rows.write.options(**CSV_TEXT_OPTIONS).csv(str(tmp_path / "landed"))
    back = spark.read.schema("id int, text string").options(**CSV_TEXT_OPTIONS).csv(str(tmp_path / "landed"))
    assert [r["text"] for r in back.orderBy("id").collect()] == texts


def test_json_is_one_whole_value(spark):
    values = [
        '{"a": 1}', ' {"a": [1, 2]} ', '{"a": 1} tail', '{"a": 1}{"b": 2}', '{"a": 1},"end"', '{"a"', "[1]", "",
        '{"TO":"me","PAYMENT_TYPE":"x"},"end"] tail', '{"a": 1}]', '{"a": 1},"end"]',
    ]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v string")
    got = [r[0] for r in df.orderBy("id").select(is_object(parse_json_text(F.col("v")))).collect()]
    assert got == [True, True] + [False] * 9


def test_routing_takes_other_lists(spark, tmp_path):
    # Messages made up for this test.
    values = ['{"TO": "me", "PAYMENT_TYPE": "x"}', '{"TO": "stranger", "PAYMENT_TYPE": "x"}', '{"TO": "dad", "PAYMENT_TYPE": "y"}']
    rows = [(None, bytearray(v.encode()), "payments", 0, i, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestampType int").withColumn(
        "timestamp", F.current_timestamp()
    ).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType").write.parquet(str(tmp_path / "payment_messages.parquet"))
    got = payment_fraud_routing(spark, str(tmp_path), recipients=("me",), types=("y",)).orderBy("offset").collect()
    assert [r["route"] for r in got] == ["fraud_payments", "legit_payments", "fraud_payments"]
