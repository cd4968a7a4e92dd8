"""Offline evaluation of in-session suggestions against subsequent add-to-cart events in the clickstream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import total
from basketlake.operators.frames import (
    record,
    union_with_label,
    aggregate_to_rows,
    union_all,
)
from basketlake.operators.joins import lookup_join
from basketlake.operators.ranking import with_position, with_running_total
from basketlake.session import materialize
from basketlake.silver.clicks import ADD_TO_CART, SESSION_KEY, VIEW, is_event_type

RANK_CUTOFF = 10


def build_upsell_cases(events: DataFrame) -> DataFrame:
    """Count evaluation cases (``n_cases``) per ``anchor_id`` and ``product_id``. ``events`` is scanned twice.

    A case is a product's first add-to-cart in a session; its anchor is the last different product viewed before it.
    Views and cases are ordered with a distributed sort, so even a very large session is spread across tasks.
    """
    events = events.filter(F.isnotnull("product_id")).withColumn(
        "session", F.struct(*SESSION_KEY)
    )
    views = events.filter(is_event_type(VIEW)).select(
        "session", "event_ts", "event_id", "product_id"
    )
    views = with_position(views, ["session", "event_ts", "event_id"])
    previous_views = views.select(
        "session",
        (F.col("position") + 1).alias("position"),
        F.col("product_id").alias("previous"),
    )
    transitions = views.join(previous_views, ["position", "session"], "left").filter(
        "NOT (product_id <=> previous)"
    )

    cases = (
        events.filter(is_event_type(ADD_TO_CART))
        .groupBy("session", "product_id")
        .agg(F.min("event_ts").alias("event_ts"))
    )
    timeline = union_all(
        [
            cases.withColumn("is_turn", F.lit(0)),
            transitions.withColumn("is_turn", F.lit(1)),
        ]
    )
    indexed_timeline = materialize(
        with_running_total(
            timeline, ["session", "event_ts", "is_turn", "position"], "is_turn"
        )
    )
    transition_lookup = indexed_timeline.filter("is_turn = 1").selectExpr(
        "running_total", "session", "product_id AS viewed", "previous"
    )
    anchor = F.when(F.col("viewed") != F.col("product_id"), F.col("viewed")).otherwise(
        F.col("previous")
    )
    matched_cases = lookup_join(
        indexed_timeline.filter("is_turn = 0").drop("previous"),
        transition_lookup,
        ["running_total", "session"],
        "inner",
    )
    pairs = matched_cases.select(anchor.alias("anchor_id"), "product_id").dropna()
    return pairs.groupBy("anchor_id", "product_id").agg(F.count("*").alias("n_cases"))


def compute_upsell_metrics(
    cases: DataFrame, suggestions: Mapping[str, DataFrame], k: int = RANK_CUTOFF
) -> DataFrame:
    """Compute each suggester's hit rate and NDCG over all cases, from its ``(product_id, rank, other_id)`` rows."""
    rankings = {
        name: df.select("product_id", "rank", "other_id")
        for name, df in suggestions.items()
    }
    top_suggestions = (
        union_with_label(rankings, "suggester")
        .filter(F.col("rank") <= k)
        .toDF("suggester", "anchor_id", "rank", "product_id")
    )
    hits = top_suggestions.join(cases, ["anchor_id", "product_id"])

    def build_aggregates(name: str) -> dict:
        suggester_hits = F.when(F.col("suggester") == name, F.col("n_cases"))
        return {
            "suggester": name,
            "n_hits": total(suggester_hits),
            "gain": total(suggester_hits / F.log2(F.col("rank") + 1)),
        }

    totals = aggregate_to_rows(
        hits, [record(**build_aggregates(name)) for name in suggestions]
    )
    return totals.withColumn("n_cases", cases.agg(total("n_cases")).scalar()).select(
        "suggester",
        "n_cases",
        "n_hits",
        F.try_divide("n_hits", "n_cases").alias("hit_rate"),
        F.try_divide("gain", "n_cases").alias(f"ndcg_at_{k}"),
    )
