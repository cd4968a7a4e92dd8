"""An append-only feed of closed visits for downstream consumers that cannot handle retractions.

Timeouts use the latest arrival time rather than event time, so a future-dated event cannot close visits early. A visit
closes once no on-time event can extend it. Late events never modify closed visits: the recomputed visit is stored
as a correction that supersedes the session's other visits within its time range.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.frames import union_with_label
from basketlake.operators.intervals import merge_intervals, events_to_intervals
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.session import materialize, run_concurrently
from basketlake.silver.clicks import IDLE_GAP, SESSION_KEY, intervals_to_sessions
from basketlake.sources.lake import LIVE, Lake
from basketlake.sources.upserts import UpsertTable
from basketlake.streaming.events import EventStream
from basketlake.tables import to_ddl

CLOSED_VISITS = "closed_visits"
ALLOWED_LATENESS = timedelta(hours=1)

_INTERVAL_COLUMNS = {
    "user_id": "bigint",
    "session_id": "string",
    "start": "timestamp",
    "end": "timestamp",
    "n_events": "bigint",
}
_MICROSECOND = timedelta(microseconds=1)


class VisitFeed(EventStream):
    """An event stream that maintains ``live/closed_visits``, ``live/open_visits`` and ``live/corrected_visits``.

    An event is late if it arrives more than ``lateness`` after its event time.
    """

    def __init__(
        self,
        lake: Lake,
        lateness: timedelta = ALLOWED_LATENESS,
        progress: str | None = None,
    ):
        super().__init__(lake, [], CLOSED_VISITS, progress)
        self.lateness = lateness
        self._open = UpsertTable(
            lake, LIVE, "open_visits", _INTERVAL_COLUMNS, SESSION_KEY
        )
        self._late = UpsertTable(
            lake, LIVE, "late_spans", _INTERVAL_COLUMNS, SESSION_KEY
        )
        self._corrected = UpsertTable(
            lake,
            LIVE,
            "corrected_visits",
            {**_INTERVAL_COLUMNS, "n_late": "bigint"},
            SESSION_KEY,
        )
        lake.files.make_folder(lake.path(LIVE, CLOSED_VISITS))

    def read(self) -> DataFrame:
        """Return all closed, open and corrected visits with their ``status``, including superseded visits."""
        visits_by_status = {
            "closed": self._closed(),
            "open": self._open.read(),
            "corrected": self._corrected.read(),
        }
        visits_df = intervals_to_sessions(
            union_with_label(visits_by_status, "status").fillna({"n_late": 0}),
            "n_late",
            "status",
        )
        return visits_df.select(
            *SESSION_KEY, "status", *visits_df.drop(*SESSION_KEY, "status").columns
        )

    def _updates(
        self, events_df: DataFrame, records_df: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        return [partial(self._advance, events_df, records_df, batch_id)]

    def _advance(
        self, events_df: DataFrame, records_df: DataFrame, batch_id: int
    ) -> None:
        is_late = (
            F.unix_micros("arrived_at") - F.unix_micros("event_ts")
            > self.lateness // _MICROSECOND
        )
        on_time_df = events_to_intervals(
            events_df.filter(~is_late), SESSION_KEY, "event_ts", IDLE_GAP
        )
        visits_df, (max_arrival_micros,) = run_concurrently(
            lambda: materialize(
                merge_intervals(
                    on_time_df.union(self._open.read(before=batch_id)),
                    SESSION_KEY,
                    IDLE_GAP,
                )
            ),
            records_df.agg(F.max(F.unix_micros("arrived_at"))).first,
        )
        is_closed = (
            F.lit(max_arrival_micros) - F.unix_micros("end")
            > (self.lateness + IDLE_GAP) // _MICROSECOND
        ).eqNullSafe(True)
        late_df = events_to_intervals(
            events_df.filter(is_late), SESSION_KEY, "event_ts", IDLE_GAP
        )
        late_df = merge_intervals(
            late_df.union(
                self._late.read(events_df.select(SESSION_KEY), before=batch_id)
            ),
            SESSION_KEY,
            IDLE_GAP,
        )
        late_df, *_ = run_concurrently(
            lambda: materialize(late_df),
            lambda: self._append_closed(visits_df.filter(is_closed), batch_id),
            lambda: self._open.replace(visits_df.filter(~is_closed), batch_id),
        )
        if not late_df.isEmpty():
            run_concurrently(
                lambda: self._late.upsert(late_df, batch_id),
                lambda: self._correct(late_df, batch_id),
            )

    def _append_closed(self, visits_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{CLOSED_VISITS}/batch={batch_id}"
        if not self.lake.files.exists(self.lake.path(LIVE, batch_dir)):
            self.lake.replace(LIVE, batch_dir, visits_df)

    def _correct(self, late_df: DataFrame, batch_id: int) -> None:
        """Upsert corrections by merging all late intervals of the affected sessions with their on-time visits."""
        session_keys_df = broadcast_if_small(late_df.select(SESSION_KEY).distinct())
        on_time_df = lookup_join(
            self._closed().union(self._open.read()),
            session_keys_df,
            SESSION_KEY,
            "left_semi",
        )
        intervals_df = on_time_df.withColumn("n_late", F.lit(0)).union(
            late_df.withColumn("n_late", F.col("n_events"))
        )
        self._corrected.upsert(
            merge_intervals(
                intervals_df, SESSION_KEY, IDLE_GAP, ["n_events", "n_late"]
            ).filter("n_late > 0"),
            batch_id,
        )

    def _closed(self) -> DataFrame:
        return self.lake.read(LIVE, CLOSED_VISITS, to_ddl(_INTERVAL_COLUMNS)).select(
            *_INTERVAL_COLUMNS
        )
