import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from basketlake.operators import (
    dedup,
    frames,
    intervals,
    joins,
    paging,
    ranking,
    sampling,
)
from tests.exports import START
from tests.helpers import rows, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_first_per_key_is_independent_of_input_order(spark):
    duplicates = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "b"),
        (1, 6, "a"),
        (None, 2, "c"),
        (None, 2, "c"),
    ]
    for data in (duplicates, duplicates[::-1]):
        df = spark.createDataFrame(data, "key int, number int, word string")
        assert rows(dedup.first_per_key(df, ["key"])) == [(None, 2, "c"), (1, 5, "b")]
        assert rows(dedup.first_per_key(df, ["key"], ["word"])) == [
            (None, 2, "c"),
            (1, 6, "a"),
        ]


def test_conform_to_schema_selects_by_name_and_nulls_missing_or_overflowing_values(
    spark,
):
    df = spark.createDataFrame(
        [("x", 65539, "3.0")], "extra string, wide int, text string"
    )
    conformed_df = frames.conform_to_schema(
        df, {"text": "smallint", "wide": "smallint", "absent": "date"}
    )
    assert conformed_df.dtypes == [
        ("text", "smallint"),
        ("wide", "smallint"),
        ("absent", "date"),
    ]
    assert rows(conformed_df) == [(3, None, None)]


def test_join_diagnostics_report_size_overlap_orphans_and_duplicate_keys(spark):
    left = spark.createDataFrame([(key,) for key in (1, 1, 2, 3, None)], "key int")
    right = spark.createDataFrame(
        [(key,) for key in (1, 1, 1, 2, 4, None, None)], "key int"
    )
    assert rows(joins.compute_left_join_size(left, right, "key")) == [
        (5, left.join(right, "key", "left").count(), 2)
    ]
    assert rows(joins.compute_key_overlap(left, right, "key")) == [(2, 1, 1, 2, 3)]
    assert rows(joins.find_orphan_rows(left, right, ["key"])) == [(3,)]
    with pytest.raises(joins.DuplicateKeyError, match="right"):
        joins.require_unique(right, ["key"], "right")


def test_positions_and_running_totals_continue_across_partitions(spark):
    df = spark.range(500).select("id", (F.col("id") * 37 % 11).alias("count"))
    expected = sorted(rows(df), key=lambda row: (-row[1], row[0]))
    with settings(spark, NO_PARTITION_COALESCING):
        totals_df = ranking.with_running_total(df, [F.desc("count"), "id"], "count")
        positions_df = ranking.with_position_in_group(
            df.withColumn("large", F.col("id") >= 20), "large", ["id"]
        )
    ids, counts = zip(*expected)
    assert rows(totals_df, "position", "id", "running_total") == list(
        zip(range(1, 501), ids, accumulate(counts))
    )
    assert rows(positions_df, "id", "position") == [
        (i, i + 1 if i < 20 else i - 19) for i in range(500)
    ]


def test_top_k_by_score_ignores_floating_point_noise_at_rounding_boundary(spark):
    scores = [
        (1, 10, 11 / 128 - 1e-16),
        (1, 11, 11 / 128 + 1e-16),
        (1, 12, 11 / 128 + 1e-6),
    ]
    df = spark.createDataFrame(scores, ["user", "item", "score"])
    assert rows(ranking.top_k_by_score(df, "user", "item", 3), "rank", "item") == [
        (1, 12),
        (2, 10),
        (3, 11),
    ]


def test_stratified_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(900).withColumn(
        "user", F.when(F.col("id") >= 600, F.col("id") % 30)
    )

    def sample_rows(input_df, seed=1, **options):
        flagged_df = sampling.with_sample_flag(
            input_df, ["id"], lambda size: size / 5, seed, ["user"], **options
        )
        assert flagged_df.count() == 900
        return rows(flagged_df.filter("drawn"), "id", "user")

    baseline = sample_rows(df)
    assert Counter(user for _, user in baseline) == {
        None: 120,
        **dict.fromkeys(range(30), 2),
    }
    assert sample_rows(df.repartition(3), rows_per_band=40) == baseline
    assert sample_rows(df, seed=2) != baseline


def test_incrementally_merged_intervals_match_session_windows(spark):
    rng, gap = random.Random(3), timedelta(minutes=30)
    data = [
        (i, rng.choice("aab"), START + timedelta(minutes=10 * rng.randrange(300)))
        for i in range(250)
    ]
    events_df = spark.createDataFrame(data, "id int, key string, at timestamp")

    def to_intervals(df):
        return intervals.events_to_intervals(df, ["key"], "at", gap)

    initial_df = intervals.merge_intervals(
        to_intervals(events_df.filter("id < 120")), ["key"], gap
    )
    merged_df = intervals.merge_intervals(
        initial_df.union(to_intervals(events_df.filter("id >= 120"))), ["key"], gap
    )
    windows_df = events_df.groupBy("key", F.session_window("at", "30 minutes")).agg(
        F.min("at"), F.max("at"), F.count("*")
    )
    assert rows(merged_df) == rows(windows_df.drop("session_window"))


def test_paginate_handles_bucket_and_listing_boundaries(spark):
    listings = {"long": list(range(-3, 40)), "short": [5, 9], "unknown": []}
    requests = [
        (name, page, size)
        for name in listings
        for page in (1, 2, 3, 7, 8, 2**31 - 1)
        for size in (1, 4, 6, 7)
    ]
    entries = [(name, i) for name, ids in listings.items() for i in ids]
    with settings(spark, NO_PARTITION_COALESCING):
        pages_df = paging.paginate(
            spark.createDataFrame(requests, "listing string, page int, page_size int"),
            spark.createDataFrame(entries, "listing string, id bigint"),
            largest_page=7,
        )
    assert rows(pages_df) == sorted(
        (
            name,
            page,
            size,
            len(listings[name]),
            listings[name][(page - 1) * size : page * size],
        )
        for name, page, size in requests
    )
