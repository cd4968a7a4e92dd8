"""Clickstream event and session transformations shared by the batch and streaming jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.json_fields import (
    as_integer,
    as_object,
    as_string,
    is_missing,
    parse_document,
)
from basketlake.functions.rules import failed_rules, has_failure_reasons
from basketlake.functions.times import iso_instant, utc_day
from basketlake.operators.dedup import first_per_key
from basketlake.operators.frames import with_expensive_columns
from basketlake.session import repartition_small_scan

VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, "search", ADD_TO_CART, "remove_from_cart", PURCHASE)

EVENT_FIELDS = {
    "event_id": "string",
    "user_id": "bigint",
    "session_id": "string",
    "event_type": "string",
    "product_id": "bigint",
    "event_ts": "timestamp",
}
DAY_PARTITIONS = ("year", "month", "day")
EVENT_COLUMNS = {
    **EVENT_FIELDS,
    "arrived_at": "timestamp",
    **dict.fromkeys(DAY_PARTITIONS, "int"),
}
SESSION_KEY = ["user_id", "session_id"]
IDLE_GAP = timedelta(minutes=30)


def is_event_type(*event_types: str) -> Column:
    """Return a predicate that matches any of the given event types."""
    return F.col("event_type").isin(*event_types)


def validate_clicks(records_df: DataFrame) -> DataFrame:
    """Parse and validate click payloads, adding the event fields and a ``reasons`` column.

    ``reasons`` holds ``malformed`` or the names of the invalid fields. ``payload`` is set to null for valid records.
    """
    event = F.col("event")
    raw_columns = ["record_id", "arrived_at", "payload"]
    parsed_df = with_expensive_columns(
        repartition_small_scan(records_df.select(raw_columns)),
        event=as_object(parse_document("payload"), EVENT_FIELDS),
    )
    field_exprs = {
        name: (as_integer if dtype == "bigint" else as_string)(event[name])
        for name, dtype in EVENT_FIELDS.items()
    }
    typed_df = with_expensive_columns(
        with_expensive_columns(parsed_df, **field_exprs),
        event_ts=iso_instant(F.col("event_ts")),
    )
    rules = {
        "event_id": F.col("event_id") != "",
        "user_id": F.isnotnull("user_id"),
        "session_id": F.col("session_id") != "",
        "event_type": is_event_type(*EVENT_TYPES),
        "product_id": F.isnotnull("product_id") | is_missing(event["product_id"]),
        "event_ts": F.isnotnull("event_ts"),
    }
    reasons = F.when(event.isNotNull(), failed_rules(rules)).otherwise(
        F.lit(["malformed"])
    )
    validated_df = typed_df.select(
        *raw_columns, *EVENT_FIELDS, reasons.alias("reasons")
    )
    return validated_df.withColumn(
        "payload", F.when(has_failure_reasons(), F.col("payload"))
    )


def deduplicate_valid_events(validated_df: DataFrame) -> DataFrame:
    """Keep the first valid record to arrive for each event, and add partition columns for its UTC event date."""
    valid_df = validated_df.filter(~has_failure_reasons()).select(
        *EVENT_FIELDS, "arrived_at", "record_id"
    )
    event_date = utc_day("event_ts")
    deduped_df = first_per_key(
        valid_df, ["event_id"], ["arrived_at", "record_id"]
    ).drop("record_id")
    return deduped_df.withColumns(
        {
            "year": F.year(event_date),
            "month": F.month(event_date),
            "day": F.dayofmonth(event_date),
        }
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid raw records with their failure reasons, deduplicating any that were read more than once."""
    return (
        validated_df.filter(has_failure_reasons())
        .select("record_id", "arrived_at", "payload", "reasons")
        .distinct()
    )


def clean_events(records_df: DataFrame) -> DataFrame:
    """Validate and deduplicate raw click records into silver events."""
    return deduplicate_valid_events(validate_clicks(records_df))


def intervals_to_sessions(intervals_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert per-session ``(start, end, n_events)`` intervals to the session table schema."""
    return intervals_df.select(
        *SESSION_KEY,
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        ((F.unix_micros("end") - F.unix_micros("start")) / 1e6).alias(
            "duration_seconds"
        ),
        "n_events",
        *extra_columns,
    )


def aggregate_sessions(events_df: DataFrame) -> DataFrame:
    """Return one row per user and session ID, spanning its first to last event regardless of inactivity gaps."""
    return intervals_to_sessions(
        events_df.groupBy(*SESSION_KEY).agg(
            F.min("event_ts").alias("start"),
            F.max("event_ts").alias("end"),
            F.count("*").alias("n_events"),
        )
    )
