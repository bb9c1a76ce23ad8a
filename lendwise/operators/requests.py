"""Operators on the loan-request feed: decode, quarantine, extract ids, look up loans.

They work unchanged on batch and streaming DataFrames, which is how the batch
reports and the scoring stream share one definition of a usable request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import messages


def with_decoding(feed: DataFrame) -> DataFrame:
    """Add ``id, loan_amnt, purpose`` and ``reason`` (NULL when decodable) to each message.

    The fields of a message that can't be decoded are NULL.  They come out of a generator,
    which filters can't pass: pushed below it, a filter would parse every message again.
    """
    parsed = feed.withColumn("__parsed", messages.parsed_value("value"))
    reason = messages.failure_reason("value", "__parsed")
    known = messages.is_object(F.col("__parsed")) & F.is_valid_utf8(messages.value_text("value"))
    fields = [F.when(known, field).alias(name) for name, field in [
        ("id", messages.integer_member("__parsed", "id")),
        ("loan_amnt", messages.integer_member("__parsed", "loan_amnt")),
        ("purpose", messages.string_member("__parsed", "purpose"))]]
    return parsed.select(*feed.columns, F.inline(F.array(F.struct(*fields, reason.alias("reason")))))


def decode_requests(feed: DataFrame) -> DataFrame:
    """Typed records of the decodable messages: ``msg_offset, broker_ts, id, loan_amnt, purpose``.

    A member is read only when its JSON type is right: a quoted or fractional
    id is NULL.  Producer retries stay separate rows.
    """
    return with_decoding(feed).filter(F.col("reason").isNull()).select("msg_offset", "broker_ts", "id", "loan_amnt", "purpose")


def quarantine_requests(feed: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the first reason that applies and the raw bytes."""
    return with_decoding(feed).filter(F.col("reason").isNotNull()).select("msg_offset", "reason", "value")


def request_ids(decoded: DataFrame) -> DataFrame:
    """Usable requests: decoded rows with an id.  Amount and purpose play no part."""
    return decoded.filter(F.col("id").isNotNull()).select("msg_offset", "broker_ts", "id")


def distinct_ids(ids: DataFrame) -> DataFrame:
    """Distinct requested ids.

    The map-side partial aggregation collapses repeats before the shuffle, so
    a loan that draws a third of all requests costs one row per task.
    """
    return ids.select("id").distinct()


def lookup_loans(loans: DataFrame, ids: DataFrame) -> DataFrame:
    """Loans whose id was requested at least once: a semi-join on distinct ids.

    Repeated ids give one row, unknown ids none, and no ids an empty result.
    """
    return loans.join(distinct_ids(ids), on="id", how="left_semi")


def unknown_ids(ids: DataFrame, loans: DataFrame) -> DataFrame:
    """Requested ids the serving table does not know, with their volume and first sighting."""
    per_id = ids.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("msg_offset").alias("first_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
    )
    return per_id.join(loans.select("id"), on="id", how="left_anti")


def publishable_requests(decoded: DataFrame) -> DataFrame:
    """Compact JSON message values for the decoded requests whose three fields are present."""
    complete = decoded.filter(F.col("id").isNotNull() & F.col("loan_amnt").isNotNull() & F.col("purpose").isNotNull())
    return complete.select("msg_offset", "broker_ts", messages.request_json("id", "loan_amnt", "purpose").alias("value"))


def run_start(ts: str = "broker_ts", seconds: int = 300):
    """Start of the fixed, epoch-aligned run window holding ``ts`` (time-zone independent)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / seconds) * seconds)


def utc_day(ts: str = "broker_ts"):
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))
