"""Silver table access for downstream jobs, whether the tables are stored in a lake or cleaned on the fly."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlake.session import map_concurrently, store
from basketlake.silver.clicks import EVENT_COLUMNS, clean_events
from basketlake.silver.incremental import CurrentOrders
from basketlake.silver.orders import clean_lines, clean_orders
from basketlake.silver.products import clean_products, current_products
from basketlake.sources.bronze import RawData, RawExports
from basketlake.sources.lake import LIVE, SILVER, Lake
from basketlake.tables import (
    CATALOG_TABLES,
    CLICKSTREAM,
    ORDER_TABLES,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
    Table,
    to_ddl,
)

_CLEANERS_BY_TABLE = {
    ORDERS: clean_orders,
    PRIOR_LINES: clean_lines,
    TRAIN_LINES: clean_lines,
    PRODUCTS: current_products,
}


def clean_bronze_table(bronze_df: DataFrame, table: Table) -> DataFrame:
    """Validate and deduplicate one bronze table, without applying enrichment joins."""
    return _CLEANERS_BY_TABLE[table](bronze_df)


class Silver:
    """Access to the silver tables by name. Tables are loaded lazily."""

    def __init__(self, load_table: Callable[[str], DataFrame], stored: bool):
        self._open = load_table
        self._stored = stored
        self._pinned: dict[str, DataFrame] = {}

    @classmethod
    def of_lake(cls, lake: Lake, live: bool = False) -> "Silver":
        """Read the tables written by the silver jobs. With ``live``, use incremental orders and events if present."""

        def read_table(name: str) -> DataFrame:
            if not (live and lake.has(LIVE, name)):
                return lake.read(SILVER, name).drop("_silver_ts")
            if name == ORDERS.name:
                return CurrentOrders(lake).read().select(*ORDERS.columns)
            return lake.read(LIVE, name, to_ddl(EVENT_COLUMNS)).select(*EVENT_COLUMNS)

        return cls(read_table, stored=True)

    @classmethod
    def of_raw(cls, raw: RawData) -> "Silver":
        """Build the silver tables as lazy query plans over raw data, for jobs that do not need a lake."""

        def clean_table(name: str) -> DataFrame:
            if name == CLICKSTREAM:
                return clean_events(raw.clicks())
            if name == PRODUCTS.name:
                return clean_products(*map(raw.read, CATALOG_TABLES))
            table = {table.name: table for table in ORDER_TABLES}[name]
            return clean_bronze_table(raw.read(table), table)

        return cls(clean_table, stored=False)

    @classmethod
    def of_exports(cls, spark: SparkSession, export_dir: str) -> "Silver":
        """Build the silver tables as lazy query plans over a directory of raw exports."""
        return cls.of_raw(RawExports(spark, export_dir))

    def pin(self, *names: str) -> "Silver":
        """Materialize the named tables for reuse, so each is cleaned only once. No-op for tables stored in a lake."""
        pending_names = (
            [] if self._stored else [name for name in names if name not in self._pinned]
        )
        self._pinned.update(
            zip(
                pending_names,
                map_concurrently(lambda name: store(self._open(name)), pending_names),
            )
        )
        return self

    def table(self, name: str) -> DataFrame:
        return self._pinned[name] if name in self._pinned else self._open(name)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS.name)

    @property
    def prior_lines(self) -> DataFrame:
        return self.table(PRIOR_LINES.name)

    @property
    def train_lines(self) -> DataFrame:
        return self.table(TRAIN_LINES.name)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS.name)

    @property
    def events(self) -> DataFrame:
        return self.table(CLICKSTREAM)
