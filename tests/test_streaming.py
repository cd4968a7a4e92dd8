from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from basketlake.silver.zone import Silver
from basketlake.sources.bronze import BronzeZone
from basketlake.streaming import consumers
from basketlake.streaming.events import EventStream
from basketlake.streaming.records import read_records, start_landing
from basketlake.streaming.visit_feed import VisitFeed
from tests.exports import START, make_click, make_raw_click, write_table
from tests.helpers import records, rows, select


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes records to the source directory and runs a streaming query on all available input."""
    source_dir = tmp_path / "inbox"

    def run_stream(start_query, *new_records):
        if new_records:
            write_table(
                source_dir / f"{new_records[0][0]}.parquet",
                "clickstream",
                list(new_records),
            )
        start_query(read_records(spark, str(source_dir))).awaitTermination()

    return run_stream


class FailOnceConsumer:
    """A consumer that fails the first attempt at a given micro-batch, while the other consumers still write it."""

    def __init__(self, batch: int):
        self.batch = batch

    def update(self, events_df, batch):
        if batch == self.batch:
            self.batch = None
            raise OSError("made-up outage")


def test_batch_replay_after_failure_is_idempotent(lake, deliver):
    events = consumers.SilverEvents(lake)
    visits = consumers.Visits(lake)
    features = consumers.ClickFeatures(lake)
    start_query = EventStream(
        lake, [events, visits, features, FailOnceConsumer(batch=1)]
    ).start
    deliver(start_query, make_click(1, 0), make_click(2, 60), make_click(3, 90.01))
    assert rows(visits.read(), "n_events") == [(1,)] * 3

    late_click = make_click(4, 30, event_type="purchase")
    duplicate = make_click(5, 5000, event_id="e1")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        deliver(start_query, late_click, duplicate)
    deliver(start_query)
    assert rows(events.read(), "event_id") == [("e1",), ("e2",), ("e3",), ("e4",)]
    assert rows(visits.read(), "n_events", "duration_seconds") == [
        (1, 0.0),
        (3, 3600.0),
    ]
    assert rows(features.read(), "session_view_count", "purchase_events") == [(3, 1)]
    assert rows(Silver.of_lake(lake, live=True).events) == rows(events.read())


def test_stream_fails_when_batch_id_is_behind_stored_tables(lake, raw_of):
    stream = EventStream(lake, [])
    batch_df = raw_of(clickstream=[make_click(1)]).clicks()
    stream.process(batch_df, 3)
    with pytest.raises(RuntimeError, match="behind the stored tables"):
        stream.process(batch_df, 0)


def test_restarted_landing_stream_appends_only_new_records(lake, deliver, tmp_path):
    start_query = partial(start_landing, lake, progress=str(tmp_path / "progress"))
    deliver(start_query, make_click(1), make_click(1), make_raw_click(2, None))
    deliver(start_query)
    deliver(start_query, make_click(3))
    assert rows(BronzeZone(lake).clicks(), "record_id") == [(1,), (1,), (2,), (3,)]


def test_stream_fails_when_checkpoint_is_lost_after_first_batch(
    lake, deliver, tmp_path
):
    deliver(EventStream(lake, []).start, make_click(1))
    with pytest.raises(StreamingQueryException, match="behind the stored tables"):
        deliver(
            EventStream(lake, [], progress=str(tmp_path / "fresh")).start, make_click(2)
        )


def test_visit_feed_emits_closed_visits_and_corrects_them_for_late_events(
    lake, deliver
):
    def with_arrival_time(offset_minutes: float, record: tuple) -> tuple:
        return (
            record[0],
            record[1],
            START + timedelta(minutes=offset_minutes),
            record[3],
        )

    feed = VisitFeed(lake)
    deliver(
        feed.start,
        with_arrival_time(0, make_click(1, 0)),
        with_arrival_time(20, make_click(2, 20)),
        with_arrival_time(21, make_click(3, 10**6)),
    )
    assert rows(feed.read(), "status", "n_events") == [("open", 1), ("open", 2)]
    deliver(
        feed.start,
        with_arrival_time(70, make_click(4, 70)),
        with_arrival_time(500, make_click(5, 20, event_id="e2")),
    )
    deliver(feed.start, with_arrival_time(4 * 24 * 60, make_click(6, 45)))
    assert rows(feed.read(), "status", "n_events", "n_late", "duration_seconds") == [
        ("closed", 1, 0, 0.0),
        ("closed", 2, 0, 1200.0),
        ("corrected", 4, 1, 4200.0),
        ("open", 1, 0, 0.0),
    ]
