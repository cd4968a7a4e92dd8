"""Streaming jobs, each backfilled from the recorded clickstream with a restart between micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from basketlake.sources.bronze import BronzeZone, RawExports
from basketlake.sources.lake import Lake
from basketlake.streaming import consumers
from basketlake.streaming.events import Consumer, EventStream
from basketlake.streaming.records import replay, start_landing
from basketlake.streaming.visit_feed import VisitFeed


def _backfill_and_read(lake: Lake, consumer: Consumer, sf_dir: str) -> DataFrame:
    replay(RawExports(lake.spark, sf_dir).clicks(), EventStream(lake, [consumer]).start)
    return consumer.read()


def bronze_clickstream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all raw records as ingested into bronze."""
    lake = Lake.scratch(spark)
    replay(RawExports(spark, sf_dir).clicks(), partial(start_landing, lake))
    return BronzeZone(lake).clicks()


def silver_clickstream_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per valid event."""
    lake = Lake.scratch(spark)
    return _backfill_and_read(lake, consumers.SilverEvents(lake), sf_dir)


def click_sessions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per visit, splitting sessions on a 30-minute inactivity timeout."""
    lake = Lake.scratch(spark)
    return _backfill_and_read(lake, consumers.Visits(lake), sf_dir)


def closed_visits_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return closed visits as originally emitted, open visits, and corrections caused by late events."""
    feed = VisitFeed(Lake.scratch(spark))
    replay(RawExports(spark, sf_dir).clicks(), feed.start)
    return feed.read()


def click_features_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return view counts, purchase counts and the latest event timestamp per user and product."""
    lake = Lake.scratch(spark)
    return _backfill_and_read(lake, consumers.ClickFeatures(lake), sf_dir)


def daily_click_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the drift of each day's event type distribution from the first-week baseline."""
    lake = Lake.scratch(spark)
    return _backfill_and_read(lake, consumers.DailyEventMix(lake), sf_dir)
