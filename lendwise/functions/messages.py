"""Decoding and encoding of loan-request message values.

A message value is UTF-8 JSON such as ``{"id": 7, "loan_amnt": 5000,
"purpose": "car"}``.  Decoding never fails and parses each message once: its
members are read as VARIANT, which keeps their JSON type, so a quoted or
fractional id is not an id.  A repeated member counts with its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a message cannot be decoded, in the order they are tested.
NULL_VALUE = "null_value"
EMPTY = "empty"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"


def value_text(value: str | Column = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


#: Strict JSON: neither single quotes nor NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _sealed(text: Column) -> Column:
    """``text`` as the second of three array elements, the others holding its hash.

    A parser stops at the end of the first JSON value and ignores what follows, such as in
    ``{"a": 1} x``.  If the array ends with the hash again, the text between was exactly one value.
    """
    seal = F.concat(F.lit('{"seal":"'), F.xxhash64(text).cast("string"), F.lit('"}'))
    return F.concat(F.lit("["), seal, F.lit(","), text, F.lit(","), seal, F.lit("]"))


def parsed_value(value: str | Column = "value") -> Column:
    """The parsed message for :func:`is_object`, :func:`integer_member` and :func:`string_member`.

    Keep it as a column of its own before using it, so that it is computed once.
    """
    members = "array<struct<id variant, loan_amnt variant, purpose variant, seal string>>"
    return F.from_json(_sealed(value_text(value)), members, STRICT)


def is_object(parsed: Column) -> Column:
    """True when the message was one JSON object, else false."""
    whole = (F.size(parsed) == 3) & (F.get(parsed, 0)["seal"] == F.get(parsed, 2)["seal"])
    return F.coalesce(whole & F.get(parsed, 1).isNotNull(), F.lit(False))


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value of any type and nothing after it."""
    parts = F.from_json(_sealed(text), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 3) & (F.get(parts, 0) == F.get(parts, 2)), F.lit(False))


def failure_reason(value: str | Column, parsed: str | Column) -> Column:
    """Why a message cannot be decoded, or NULL when it can.

    ``parsed`` is the column holding :func:`parsed_value` of the same message.
    """
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    return (
        F.when(v.isNull(), F.lit(NULL_VALUE))
        .when(F.length(v) == 0, F.lit(EMPTY))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit(BAD_UTF8))
        .when(is_object(p), F.lit(None))
        .when(single_json_value(v.cast("string")), F.lit(NOT_OBJECT))
        .otherwise(F.lit(BAD_JSON))
    )


def _member(parsed: str | Column, name: str, json_type: str, spark_type: str) -> Column:
    member = F.get(F.col(parsed) if isinstance(parsed, str) else parsed, 1)[name]
    return F.when(F.schema_of_variant(member) == json_type, F.try_variant_get(member, "$", spark_type))


def integer_member(parsed: str | Column, name: str) -> Column:
    """A member that is a JSON integer (no quotes, fraction or exponent) as a long."""
    return _member(parsed, name, "BIGINT", "bigint")


def string_member(parsed: str | Column, name: str) -> Column:
    """A member that is a JSON string, unescaped; any other JSON type gives NULL."""
    return _member(parsed, name, "STRING", "string")


def request_json(id_col: str | Column, amount_col: str | Column, purpose_col: str | Column) -> Column:
    """Compact JSON text ``{"id":..,"loan_amnt":..,"purpose":".."}`` in that member order.

    ``to_json`` writes members in struct order without spaces, integers in
    plain decimal, and escapes quotes, backslashes and control characters
    while leaving other characters as UTF-8.
    """
    return F.to_json(F.struct(
        F.col(id_col).cast("long").alias("id") if isinstance(id_col, str) else id_col.cast("long").alias("id"),
        (F.col(amount_col) if isinstance(amount_col, str) else amount_col).cast("long").alias("loan_amnt"),
        (F.col(purpose_col) if isinstance(purpose_col, str) else purpose_col).cast("string").alias("purpose"),
    ))
