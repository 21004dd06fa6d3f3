"""JSON message expressions for payment and trip-row topics.

Message values are parsed once into Spark's VARIANT type, which keeps the
JSON type of every field: a missing key is SQL NULL, a JSON null is a
variant null, and numbers stay apart from strings. Everything here is a
built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import SEOUL, wall_time
from tessera.operators.columns import add_once

FRAUD_TOPIC = "fraud_payments"
LEGIT_TOPIC = "legit_payments"
REJECTED = "rejected"

# Values that make a payment suspicious: the recipient 'stranger', or the
# payment type 비트코인 (bitcoin). Both are parameters of the rule.
SUSPICIOUS_RECIPIENTS = ("stranger",)
SUSPICIOUS_TYPES = ("비트코인",)

# The alert prefix for fraud-routed payments: 이상거래 (abnormal transaction).
FRAUD_ALERT_PREFIX = "이상거래 - "

PAYMENT_KEYS = ("DATE", "TIME", "PAYMENT_TYPE", "AMOUNT", "TO")


def parse_json_bytes(value: Column) -> Column:
    """UTF-8 JSON bytes as a VARIANT; NULL for invalid UTF-8 or JSON."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), parse_json_text(text))


def parse_json_text(text: Column) -> Column:
    """One JSON value as a VARIANT; NULL for invalid JSON or text after the value.

    The parser stops after the first value, so the text is parsed as the first
    element of an array, once, with an end mark as the second. The mark is drawn
    anew for each query, so no text can close the array early and bring its own.
    """
    mark = uuid.uuid4().hex
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    alone = F.transform(F.array(framed), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == mark) & F.variant_get(v, "$[2]", "variant").isNull(),
        F.variant_get(v, "$[0]", "variant"),
    ))
    return F.get(alone, 0)


def is_object(v: Column) -> Column:
    """True when a parsed value is a JSON object (never NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The raw field ``key`` as a VARIANT: SQL NULL when the key is absent,
    a variant null when it holds JSON null. Keys are case-sensitive."""
    return F.variant_get(v, f"$.{key}", "variant")


def has_key(v: Column, key: str) -> Column:
    """True when the key is present, even holding JSON null."""
    return field(v, key).isNotNull()


def field_text(v: Column, key: str) -> Column:
    """Decoded text of a field: strings unescaped, numbers as digits, NULL
    for JSON null or an absent key."""
    return F.try_variant_get(v, f"$.{key}", "string")


def is_integer_field(v: Column, key: str) -> Column:
    """True when the field holds a JSON integer (not a string of digits)."""
    return F.coalesce(F.schema_of_variant(field(v, key)) == "BIGINT", F.lit(False))


def suspicious(
    v: Column,
    recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS,
    types: tuple[str, ...] = SUSPICIOUS_TYPES,
) -> Column:
    """The two-part fraud rule. A NULL or differently spelled value fails
    its own test, so no payment can drop out of both routes."""
    to_hit = F.coalesce(field_text(v, "TO").isin(list(recipients)), F.lit(False))
    type_hit = F.coalesce(field_text(v, "PAYMENT_TYPE").isin(list(types)), F.lit(False))
    return to_hit | type_hit


def reject_reason(v: Column) -> Column:
    """'not_json_object', 'missing_key' (TO or PAYMENT_TYPE absent) or NULL."""
    return (
        F.when(~is_object(v), F.lit("not_json_object"))
        .when(~(has_key(v, "TO") & has_key(v, "PAYMENT_TYPE")), F.lit("missing_key"))
    )


def route(
    v: Column,
    recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS,
    types: tuple[str, ...] = SUSPICIOUS_TYPES,
) -> Column:
    """Topic for a payment: fraud, legit, or the reject quarantine."""
    return (
        F.when(reject_reason(v).isNotNull(), F.lit(REJECTED))
        .when(suspicious(v, recipients, types), F.lit(FRAUD_TOPIC))
        .otherwise(F.lit(LEGIT_TOPIC))
    )


# Decoded columns that a payment's text line and its five-field message show.
LINE_COLUMNS = ("p_type", "p_date", "p_time", "p_to", "p_amount")
ENCODED_COLUMNS = ("p_type_raw", "p_amount_raw", "p_to_raw")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_payments(
    messages: DataFrame,
    columns: Iterable[str],
    recipients: tuple[str, ...] = SUSPICIOUS_RECIPIENTS,
    types: tuple[str, ...] = SUSPICIOUS_TYPES,
) -> DataFrame:
    """Parse every message once and add the decoded ``columns``.

    The value is parsed once per row and the fields are then extracted once
    per row (``add_once``), so filters on them do not copy the JSON parsing
    into every reference. Columns to choose from: p_reason (reject reason or NULL), p_route,
    the decoded texts p_type, p_to, p_date, p_time, p_amount (NULL for JSON
    null or an absent key), p_date_str and p_time_str (only when those are
    JSON strings), p_amount_int with p_is_amount (a JSON integer),
    p_has_amount, p_plain_texts (PAYMENT_TYPE and TO are each a string or null), and the raw VARIANT values p_type_raw, p_amount_raw and
    p_to_raw for re-encoding.
    """
    parsed = add_once(messages, {"_v": parse_json_bytes(F.col("value"))})
    v = F.col("_v")

    def string_or_null(key: str) -> Column:
        return F.when(F.schema_of_variant(field(v, key)) == "STRING", field_text(v, key))

    def plain_text(key: str) -> Column:
        return F.coalesce(F.schema_of_variant(field(v, key)).isin("STRING", "VOID"), F.lit(False))

    is_int = is_integer_field(v, "AMOUNT")
    fields = {
        "p_reason": reject_reason(v),
        "p_route": route(v, recipients, types),
        "p_type": field_text(v, "PAYMENT_TYPE"),
        "p_to": field_text(v, "TO"),
        "p_date": field_text(v, "DATE"),
        "p_time": field_text(v, "TIME"),
        "p_amount": field_text(v, "AMOUNT"),
        "p_date_str": string_or_null("DATE"),
        "p_time_str": string_or_null("TIME"),
        "p_amount_int": F.when(is_int, F.try_variant_get(v, "$.AMOUNT", "bigint")),
        "p_is_amount": is_int,
        "p_has_amount": has_key(v, "AMOUNT"),
        "p_plain_texts": plain_text("PAYMENT_TYPE") & plain_text("TO"),
        "p_type_raw": field(v, "PAYMENT_TYPE"),
        "p_amount_raw": field(v, "AMOUNT"),
        "p_to_raw": field(v, "TO"),
    }
    return add_once(parsed, {name: fields[name] for name in columns}, keep=messages.columns)


def _shown_text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("None"))


def decoded_line() -> Column:
    """``[type] date time << to - amount >>`` from decoded columns."""
    return F.concat(
        F.lit("["), _shown_text("p_type"), F.lit("] "), _shown_text("p_date"), F.lit(" "), _shown_text("p_time"),
        F.lit(" << "), _shown_text("p_to"), F.lit(" - "), _shown_text("p_amount"), F.lit(" >>"),
    )


def decoded_encoding(broker_time: Column, zone: str = SEOUL) -> Column:
    """Five-field message from decoded columns, stamped in ``zone``."""
    local = wall_time(broker_time, zone)
    body = F.struct(
        F.date_format(local, "MM/dd/yyyy").alias("DATE"),
        F.date_format(local, "HH:mm:ss").alias("TIME"),
        F.col("p_type_raw").alias("PAYMENT_TYPE"),
        F.col("p_amount_raw").alias("AMOUNT"),
        F.col("p_to_raw").alias("TO"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def json_string_array(values: Column) -> Column:
    """An array of strings as UTF-8 JSON bytes."""
    return F.encode(F.to_json(values), "UTF-8")


def decode_string_array(value: Column) -> Column:
    """UTF-8 JSON bytes holding an array of strings back to the array."""
    return F.from_json(value.cast("string"), "array<string>")
