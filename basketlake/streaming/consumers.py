"""``EventStream`` consumers that incrementally maintain the tables in the lake's ``live`` zone.

Each consumer aggregates a micro-batch, merges it with the existing rows for the affected keys, and upserts the
result. Merges are order-independent, so late events are included and batch boundaries do not affect the output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.times import utc_day
from basketlake.gold.features import click_totals, with_purchase_ratio
from basketlake.gold.history import USER_PRODUCT_KEY
from basketlake.monitoring.drift import event_mix_drift
from basketlake.monitoring.jobs import report_drift
from basketlake.operators.intervals import merge_intervals, events_to_intervals
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.recommend.content import neighbour_lists
from basketlake.session import run_concurrently
from basketlake.silver.clicks import (
    ADD_TO_CART,
    DAY_PARTITIONS,
    EVENT_COLUMNS,
    IDLE_GAP,
    PURCHASE,
    SESSION_KEY,
    VIEW,
    intervals_to_sessions,
    is_event_type,
)
from basketlake.sources.lake import LIVE, REPORTS, Lake
from basketlake.sources.upserts import UpsertTable
from basketlake.tables import CLICKSTREAM, to_ddl

SUGGESTIONS_PER_SESSION = 10

_SESSION_COLUMNS = {"user_id": "bigint", "session_id": "string"}


class SilverEvents:
    """The silver event table, partitioned by event date and then by batch."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def update(self, events_df: DataFrame, batch_id: int) -> None:
        batch_df = events_df.hint("rebalance", *DAY_PARTITIONS).withColumn(
            "batch", F.lit(batch_id)
        )
        self.lake.replace_partitions(
            LIVE, CLICKSTREAM, batch_df, [*DAY_PARTITIONS, "batch"]
        )

    def read(self) -> DataFrame:
        return self.lake.read(LIVE, CLICKSTREAM, to_ddl(EVENT_COLUMNS)).select(
            *EVENT_COLUMNS
        )


class Visits:
    """Sessions split into visits by inactivity longer than ``gap``. Late events can extend or merge visits."""

    def __init__(self, lake: Lake, gap: timedelta = IDLE_GAP):
        columns = {
            **_SESSION_COLUMNS,
            "start": "timestamp",
            "end": "timestamp",
            "n_events": "bigint",
        }
        self._table = UpsertTable(lake, LIVE, "visits", columns, SESSION_KEY)
        self.gap = gap

    def update(self, events_df: DataFrame, batch_id: int) -> None:
        existing_df = self._table.read(events_df.select(SESSION_KEY), before=batch_id)
        intervals_df = events_to_intervals(
            events_df, SESSION_KEY, "event_ts", self.gap
        ).unionByName(existing_df)
        self._table.upsert(
            merge_intervals(intervals_df, SESSION_KEY, self.gap), batch_id
        )

    def read(self) -> DataFrame:
        return intervals_to_sessions(self._table.read())


class ClickFeatures:
    """View counts, purchase counts and their ratio per user and product."""

    def __init__(self, lake: Lake):
        columns = {
            **dict.fromkeys(
                [*USER_PRODUCT_KEY, "session_view_count", "purchase_events"], "bigint"
            ),
            "view_to_purchase_ratio": "double",
            "last_event_ts": "timestamp",
        }
        self._table = UpsertTable(
            lake, LIVE, "click_features", columns, USER_PRODUCT_KEY
        )

    def update(self, events_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = click_totals(events_df)
        totals_df = (
            batch_totals_df.union(
                self._table.read(
                    events_df.select(USER_PRODUCT_KEY), before=batch_id
                ).select(batch_totals_df.columns)
            )
            .groupBy(USER_PRODUCT_KEY)
            .agg(
                F.sum("session_view_count").alias("session_view_count"),
                F.sum("purchase_events").alias("purchase_events"),
                F.max("last_event_ts").alias("last_event_ts"),
            )
        )
        self._table.upsert(with_purchase_ratio(totals_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class SessionUpsell:
    """The top ``k`` products similar to each session's last viewed product, excluding its cart additions and purchases."""

    def __init__(
        self, lake: Lake, neighbours_df: DataFrame, k: int = SUGGESTIONS_PER_SESSION
    ):
        columns = {
            **_SESSION_COLUMNS,
            "anchor": "struct<event_ts: timestamp, event_id: string, product_id: bigint>",
            "suggested_ids": "array<bigint>",
        }
        session_product_columns = {**_SESSION_COLUMNS, "product_id": "bigint"}
        self._table = UpsertTable(lake, LIVE, "session_upsell", columns, SESSION_KEY)
        self._taken = UpsertTable(
            lake,
            LIVE,
            "session_products",
            session_product_columns,
            list(session_product_columns),
        )
        self._similar = broadcast_if_small(
            neighbour_lists(neighbours_df).toDF("anchor_id", "similar_ids")
        )
        self.k = k

    def update(self, events_df: DataFrame, batch_id: int) -> None:
        interactions_df = events_df.filter(
            is_event_type(VIEW, ADD_TO_CART, PURCHASE) & F.col("product_id").isNotNull()
        )
        session_keys_df = interactions_df.select(SESSION_KEY)
        anchor = F.struct("event_ts", "event_id", "product_id").alias("anchor")
        views_df = interactions_df.filter(is_event_type(VIEW)).select(
            *SESSION_KEY, anchor
        )
        anchors_df = (
            views_df.union(
                self._table.read(session_keys_df, before=batch_id).select(
                    views_df.columns
                )
            )
            .groupBy(SESSION_KEY)
            .agg(F.max("anchor").alias("anchor"))
        )
        candidates_df = lookup_join(
            anchors_df.withColumn("anchor_id", F.col("anchor.product_id")),
            self._similar,
            "anchor_id",
        )

        # Cart additions and purchases per session are unbounded, so collect only those that are also candidates.
        new_exclusions_df = (
            interactions_df.filter(~is_event_type(VIEW))
            .select(*SESSION_KEY, "product_id")
            .distinct()
        )
        exclusions_df = (
            lookup_join(
                new_exclusions_df.union(
                    self._taken.read(session_keys_df, before=batch_id)
                ),
                candidates_df,
                SESSION_KEY,
                "inner",
            )
            .filter(F.array_contains("similar_ids", F.col("product_id")))
            .groupBy(SESSION_KEY)
            .agg(F.collect_set("product_id").alias("unwanted"))
        )
        eligible_ids = F.array_except(
            F.coalesce("similar_ids", F.array()), F.coalesce("unwanted", F.array())
        )
        suggestions_df = candidates_df.join(
            exclusions_df, SESSION_KEY, "left"
        ).withColumn("suggested_ids", F.slice(eligible_ids, 1, self.k))
        run_concurrently(
            lambda: self._table.upsert(suggestions_df, batch_id),
            lambda: self._taken.upsert(new_exclusions_df, batch_id),
        )

    def read(self) -> DataFrame:
        anchor_product_id = F.col("anchor.product_id").alias("anchor_product_id")
        return self._table.read().select(
            *SESSION_KEY, anchor_product_id, "suggested_ids"
        )


class DailyEventMix:
    """Daily event counts by type and their drift from the first-week baseline. Days with drift raise an alert."""

    _REPORT = "daily_click_drift"

    def __init__(self, lake: Lake):
        self.lake = lake
        columns = {"event_date": "date", "event_type": "string", "n_events": "bigint"}
        self._table = UpsertTable(
            lake, LIVE, "daily_event_counts", columns, ["event_date", "event_type"]
        )

    def update(self, events_df: DataFrame, batch_id: int) -> None:
        increments_df = events_df.select(utc_day("event_ts"), "event_type", F.lit(1))
        grouped_counts = (
            self._table.read(before=batch_id)
            .union(increments_df)
            .groupBy(self._table.key)
        )
        self._table.replace(
            grouped_counts.agg(F.sum("n_events").alias("n_events")), batch_id
        )
        report_drift(
            self.lake, self._REPORT, event_mix_drift(self._table.read()), "event_date"
        )

    def read(self) -> DataFrame:
        return self.lake.read(REPORTS, self._REPORT)
