"""Incremental upserts of silver orders, one snapshot at a time, without rereading earlier snapshots."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.silver.orders import ORDER_COLUMNS, clean_orders
from basketlake.sources.lake import LIVE, Lake
from basketlake.sources.upserts import UpsertTable
from basketlake.tables import ORDERS, RUN_DATE

_COLUMNS = {**ORDER_COLUMNS, "first_seen": "date", "last_seen": "date"}


class CurrentOrders:
    """Cleaned orders, with the dates of the first and last snapshot in which each was valid.

    A snapshot is a full copy of the source and updates nearly every order, so each merge writes a new
    version of the entire table. The list of applied snapshots is committed together with that version.
    """

    def __init__(self, lake: Lake):
        self._table = UpsertTable(
            lake, LIVE, ORDERS.name, _COLUMNS, ORDERS.key, ORDERS.silver_partitions
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def applied(self) -> list[date]:
        """Return the dates of the snapshots that have been merged."""
        _, applied_dates = self._table.last_batch()
        return [date.fromisoformat(iso_date) for iso_date in applied_dates or []]

    def catch_up(
        self, bronze_df: DataFrame, snapshot_dates: Iterable[date]
    ) -> list[date]:
        """Merge the snapshots in ``snapshot_dates`` that are not yet applied, oldest first, and return their dates."""
        pending_dates = sorted(set(snapshot_dates) - set(self.applied()))
        for snapshot_date in pending_dates:
            self.merge(bronze_df, snapshot_date)
        return pending_dates

    def merge(self, bronze_df: DataFrame, snapshot_date: date) -> None:
        """Upsert one snapshot. A stored order is overwritten unless it came from a newer snapshot."""
        value_struct = F.struct([name for name in ORDER_COLUMNS if name != "order_id"])
        incoming_df = clean_orders(bronze_df.filter(F.col(RUN_DATE) == snapshot_date))
        incoming_df = incoming_df.select(
            "order_id",
            value_struct.alias("incoming"),
            F.lit(snapshot_date).alias("seen"),
        )
        stored_df = self.read().select(
            "order_id", value_struct.alias("stored"), "first_seen", "last_seen"
        )
        keep_stored = F.col("seen").isNull() | (F.col("last_seen") > F.col("seen"))
        merged_df = stored_df.join(incoming_df, "order_id", "full").select(
            "order_id",
            F.when(keep_stored, F.col("stored"))
            .otherwise(F.col("incoming"))
            .alias("values"),
            F.least("first_seen", "seen").alias("first_seen"),
            F.greatest("last_seen", "seen").alias("last_seen"),
        )
        version, _ = self._table.last_batch()
        self._table.replace(
            merged_df.select("*", "values.*"),
            version + 1,
            sorted({*self.applied(), snapshot_date}),
        )
