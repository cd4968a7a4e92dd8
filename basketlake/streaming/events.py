"""Validate and deduplicate the raw record stream, delivering each valid event to consumers exactly once.

Late events and duplicates can arrive days later. No watermark is used because it would drop the former and miss
the latter. Processed event IDs and all consumer state are stored in Parquet tables instead of the executor
state store. The source must deliver records in arrival order.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketlake.session import materialize, run_concurrently
from basketlake.silver import clicks
from basketlake.sources.lake import QUARANTINE, Lake
from basketlake.sources.upserts import UpsertTable
from basketlake.streaming.records import with_trigger


class Consumer(Protocol):
    """A table that is updated incrementally from the event stream."""

    def update(self, events_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of new events. Must be idempotent, since the batch is replayed after a failure."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


class EventStream:
    """A streaming query that fans out to any number of consumers. Checkpoints default to ``_streams/NAME``.

    A consumer added later would miss earlier events, so it needs a stream with a different name.
    """

    def __init__(
        self,
        lake: Lake,
        consumers: Sequence[Consumer],
        name: str = "events",
        progress: str | None = None,
    ):
        self.lake = lake
        self.consumers = consumers
        self._progress = progress or lake.path("_streams", name, "progress")
        self._seen = UpsertTable(
            lake, "_streams", f"{name}/seen", {"event_id": "string"}, ["event_id"]
        )
        self._quarantine = f"stream_{name}"

    def start(self, records_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        writer = records_df.writeStream.option(
            "checkpointLocation", self._progress
        ).foreachBatch(self.process)
        return with_trigger(writer, every).start()

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, reading only earlier batches' state and writing only to its own directories."""
        query_id, (last_batch_id, last_query_id) = (
            self._query_id(),
            self._seen.last_batch(),
        )
        if batch_id < last_batch_id or last_query_id not in (None, query_id):
            raise RuntimeError(
                f"the progress in {self._progress} is behind the stored tables, which would miss events"
            )
        validated_df = materialize(clicks.validate_clicks(records_df))
        rejected_df = clicks.get_rejected_records(validated_df)
        events_df, _ = run_concurrently(
            lambda: materialize(self._unseen_events(validated_df, batch_id)),
            lambda: self.lake.replace(
                QUARANTINE, f"{self._quarantine}/batch={batch_id}", rejected_df
            ),
        )
        run_concurrently(
            partial(self._seen.upsert, events_df, batch_id, query_id),
            *self._updates(events_df, validated_df, batch_id),
        )

    def _updates(
        self, events_df: DataFrame, records_df: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        """Return the update callbacks for a batch's new events. ``records_df`` is the full batch, including invalid records."""
        return [
            partial(consumer.update, events_df, batch_id) for consumer in self.consumers
        ]

    def _query_id(self) -> str | None:
        """Return the query ID from the checkpoint metadata. Spark assigns a new ID for each new checkpoint directory."""
        metadata_path = f"{self._progress}/metadata"
        return (
            self.lake.files.read_json(metadata_path)["id"]
            if self.lake.files.exists(metadata_path)
            else None
        )

    def _unseen_events(self, validated_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new valid events. Stored IDs are first filtered by the smaller batch, leaving few to anti-join."""
        duplicate_ids_df = self._seen.read(
            validated_df.select("event_id"), before=batch_id
        )
        return clicks.deduplicate_valid_events(validated_df).join(
            duplicate_ids_df, "event_id", "left_anti"
        )
