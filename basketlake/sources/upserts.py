"""A merge-on-read Parquet table maintained by numbered batches of upserts."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.frames import union_all
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.sources.keyed import filter_new_rows, create_empty_df
from basketlake.sources.lake import Lake, parquet_writer
from basketlake.sources.partitions import read_folder
from basketlake.tables import to_ddl

_COMMIT_MARKER = "_finished.json"
_KEY_HASH = "_key_hash"
_ROWS_PER_PAGE = 1_000
_MAX_POINT_LOOKUPS = 256


class UpsertTable:
    """A table that stores each batch's changes in a delta directory and reads the latest rows for each key.

    Every ``compact_every`` batches, the table is compacted into a full snapshot, and readers skip all earlier
    batches. A batch becomes visible once its commit marker is written, so partial writes are never read and
    replaying a committed batch is a no-op.

    Files use small pages and are sorted by a hash of the first two key columns. Point lookups therefore read
    one page per key and file, regardless of table size. Lookups of many keys fall back to a full scan.
    """

    def __init__(
        self,
        lake: Lake,
        zone: str,
        name: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_every: int = 20,
    ):
        self.lake = lake
        self.path = lake.path(zone, name)
        self.columns = columns
        self.key = list(key)
        self.partition_by = partition_by
        self.compact_every = compact_every

    def read(
        self, keys_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest rows, optionally limited to ``keys_df`` and to batches earlier than ``before``."""
        batch_ids = self._live_batches(before)
        if not batch_ids:
            return create_empty_df(self.lake.spark, self.columns)
        read_batch = partial(
            read_folder,
            self.lake.spark,
            self.lake.files,
            schema=to_ddl({**self.columns, _KEY_HASH: "bigint"}),
        )
        df = union_all(
            read_batch(self._folder(batch_id)).withColumn("_batch", F.lit(batch_id))
            for batch_id in batch_ids
        )
        if keys_df is not None:
            distinct_keys_df = broadcast_if_small(keys_df.distinct())
            hashes = [
                row[0]
                for row in distinct_keys_df.select(self._key_hash()).take(
                    _MAX_POINT_LOOKUPS + 1
                )
            ]
            if len(hashes) <= _MAX_POINT_LOOKUPS:
                df = df.filter(_build_hash_predicate(hashes))
            df = lookup_join(df, distinct_keys_df, keys_df.columns, "left_semi")
        if len(batch_ids) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(self.key).orderBy(F.desc("_batch"))
            )
            df = df.withColumn("_age", recency_rank).filter(F.col("_age") == 1)
        return df.select(*self.columns)

    def upsert(self, changes_df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Insert or replace all rows for the keys in ``changes_df``, storing ``note`` as commit metadata."""
        changes_df = changes_df.select(*self.columns)
        if len(self._live_batches(batch_id)) < self.compact_every:
            self._commit(changes_df, batch_id, whole_table=False, note=note)
        else:
            self.replace(
                changes_df.unionByName(
                    filter_new_rows(self.read(before=batch_id), changes_df, self.key)
                ),
                batch_id,
                note,
            )

    def replace(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Commit ``df`` as a full snapshot of the table, storing ``note`` as commit metadata."""
        self._commit(df.select(*self.columns), batch_id, whole_table=True, note=note)

    def _commit(
        self, df: DataFrame, batch_id: int, whole_table: bool, note: Any = None
    ) -> None:
        if not self.has_batch(batch_id):
            hashed_df = df.withColumn(_KEY_HASH, self._key_hash()).sortWithinPartitions(
                _KEY_HASH
            )
            writer = parquet_writer(hashed_df, "overwrite", self.partition_by)
            writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).save(
                self._folder(batch_id)
            )
            self.lake.files.commit_json(
                f"{self._folder(batch_id)}/{_COMMIT_MARKER}",
                {"whole_table": whole_table, "note": note},
            )

    def has_batch(self, batch_id: int) -> bool:
        return self.lake.files.exists(f"{self._folder(batch_id)}/{_COMMIT_MARKER}")

    def last_batch(self) -> tuple[int, Any]:
        """Return the ID and note of the latest committed batch, or ``(-1, None)`` if there is none."""
        batch_ids = self._live_batches(None)
        return (
            (batch_ids[0], self._mark(batch_ids[0])["note"])
            if batch_ids
            else (-1, None)
        )

    def superseded_folders(self) -> list[str]:
        """List batch directories no longer needed for reads or replays. Cleanup is left to the lake's owner."""
        required_ids = self._live_batches(before=self.last_batch()[0])
        return [
            self._folder(batch_id)
            for batch_id in self._batches()
            if required_ids and batch_id < required_ids[-1]
        ]

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.key[:2])

    def _batches(self) -> list[int]:
        return sorted(map(int, self.lake.files.partition_values(self.path, "batch")))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _mark(self, batch_id: int) -> dict:
        return self.lake.files.read_json(f"{self._folder(batch_id)}/{_COMMIT_MARKER}")

    def _live_batches(self, before: int | None) -> list[int]:
        """Return committed batch IDs, newest first, back to and including the latest full snapshot."""
        batch_ids = []
        for batch_id in reversed(self._batches()):
            if (before is None or batch_id < before) and self.has_batch(batch_id):
                batch_ids.append(batch_id)
                if self._mark(batch_id)["whole_table"]:
                    break
        return batch_ids


def _build_hash_predicate(hashes: list[int]) -> str:
    """Build a balanced OR tree. Parquet checks each equality against its page index, but only the min/max of an IN list."""
    if len(hashes) < 2:
        return f"{_KEY_HASH} = {hashes[0]}L" if hashes else "false"
    return f"({_build_hash_predicate(hashes[::2])} OR {_build_hash_predicate(hashes[1::2])})"
