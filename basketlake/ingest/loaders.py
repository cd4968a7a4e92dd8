"""Loaders for keyed source tables. Existing rows are never overwritten, so loads are idempotent."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.rules import has_failure_reasons, present
from basketlake.ingest.csv_lines import (
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from basketlake.operators.dedup import first_per_key
from basketlake.session import map_concurrently, run_concurrently
from basketlake.sources.keyed import KeyedStore
from basketlake.sources.lake import Lake
from basketlake.tables import CATALOG_TABLES, ORDER_TABLES, RUN_DATE, Table


class RejectedLinesError(ValueError):
    """Raised when a strict load encounters lines that violate the source schema."""


def load_orders(
    lake: Lake,
    lines: DataFrame,
    store: KeyedStore,
    run_time: datetime,
    strict: bool = False,
) -> dict:
    """Load the orders file and the two order line files; return load metrics per table.

    Rejected lines are quarantined in the lake. With ``strict``, they also abort the load before any insert.
    """
    return _load("load_orders", ORDER_TABLES, lake, lines, store, run_time, strict)


def load_catalog(
    lake: Lake,
    lines: DataFrame,
    store: KeyedStore,
    run_time: datetime,
    strict: bool = False,
) -> dict:
    """Load aisles and departments, then the products whose foreign keys reference loaded rows."""
    return _load("load_catalog", CATALOG_TABLES, lake, lines, store, run_time, strict)


def _load(
    job: str,
    tables: Sequence[Table],
    lake: Lake,
    lines: DataFrame,
    store: KeyedStore,
    run_time: datetime,
    strict: bool,
) -> dict:
    for table in tables:
        store.create(table)
    validated = validate_lines(lines, tables, store.read)
    counts_by_file, _ = run_concurrently(
        validated.groupBy("file_name")
        .agg(F.count("*"), F.count_if(has_failure_reasons()))
        .collect,
        lambda: lake.quarantine(job, get_rejected_lines(validated), run_time),
    )
    attempted = Counter(
        {file_name: n_lines for file_name, n_lines, _ in counts_by_file}
    )
    rejected = Counter(
        {
            file_name: n_rejected
            for file_name, _, n_rejected in counts_by_file
            if n_rejected
        }
    )
    if strict and rejected:
        raise RejectedLinesError(
            f"lines refused per file: {dict(rejected)}; they are in quarantine/{job}"
        )

    def load_table(table: Table) -> tuple[str, dict]:
        counts = {
            "attempted": attempted[table.file_name],
            "rejected": rejected[table.file_name],
        }
        return table.name, {
            **counts,
            "inserted": store.insert_absent(table, get_accepted_rows(validated, table)),
        }

    metrics = dict(
        map_concurrently(
            load_table, [table for table in tables if not table.foreign_keys]
        )
    )
    metrics |= map_concurrently(
        load_table, [table for table in tables if table.foreign_keys]
    )
    lake.report(job, metrics)
    return metrics


def with_insertion_date(table: Table) -> Table:
    """Return the target table definition for ``insert_batches``: ``table`` plus an ``inserted_on`` column."""
    return replace(table, columns={**table.columns, "inserted_on": "date"})


def insert_batches(
    store: KeyedStore, table: Table, snapshots: DataFrame, run_dates: Iterable[date]
) -> list[dict]:
    """Insert rows with new keys, one daily batch at a time; return load metrics per batch.

    Rows missing a required value are rejected. Duplicate keys within a batch resolve to the row that sorts first.
    """
    has_required_values = present(table.required)
    target = with_insertion_date(table)
    store.create(target)

    def insert_batch(run_date: date) -> dict:
        batch = snapshots.filter(F.col(RUN_DATE) == run_date).select(*table.columns)
        deduplicated = first_per_key(
            batch.filter(has_required_values), table.key
        ).withColumn("inserted_on", F.lit(run_date))
        (attempted, rejected), inserted = run_concurrently(
            batch.agg(F.count("*"), F.count_if(~has_required_values)).first,
            lambda: store.insert_absent(target, deduplicated),
        )
        return {
            "run_date": run_date,
            "attempted": attempted,
            "refused": rejected,
            "inserted": inserted,
        }

    return [insert_batch(run_date) for run_date in run_dates]
