"""Queries that run the data quality checks on a directory of raw exports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlake.functions.times import now
from basketlake.operators.frames import union_with_label
from basketlake.quality import audits, checks, deliveries, gates
from basketlake.session import map_concurrently
from basketlake.silver.zone import Silver, clean_bronze_table
from basketlake.sources.bronze import RawExports
from basketlake.sources.lake import Lake
from basketlake.tables import ALL_TABLES, PRODUCTS, RUN_DATE, SILVER_TABLES, Table


def _run_check_per_table(
    check: Callable[[Table], DataFrame], tables: Sequence[Table]
) -> DataFrame:
    return union_with_label(
        dict(map_concurrently(lambda table: (table.export_name, check(table)), tables)),
        "table_name",
    )


def constraint_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations of the source schema's constraints in the six bronze tables."""
    raw = RawExports(spark, sf_dir)
    return _run_check_per_table(
        lambda table: checks.check_constraints(raw.read(table), table), ALL_TABLES
    )


def foreign_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bronze products whose aisle or department is missing from the same snapshot."""
    return checks.find_foreign_key_violations(RawExports(spark, sf_dir), PRODUCTS)


def expectations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the expectation suite before and after cleaning."""
    bronze = dict(
        zip(
            SILVER_TABLES,
            map_concurrently(RawExports(spark, sf_dir).as_stored, SILVER_TABLES),
        )
    )
    bronze_results = _run_check_per_table(
        lambda table: checks.check_expectations(bronze[table], table), SILVER_TABLES
    )
    silver_results = _run_check_per_table(
        lambda table: checks.check_expectations(
            clean_bronze_table(bronze[table], table), table
        ),
        SILVER_TABLES,
    )
    return union_with_label(
        {"bronze": bronze_results, "silver": silver_results}, "zone"
    )


def null_rate_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each bronze column's null rate against its threshold."""
    raw = RawExports(spark, sf_dir)
    return _run_check_per_table(
        lambda table: checks.check_null_rates(raw.read(table).drop(RUN_DATE)),
        ALL_TABLES,
    )


def row_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each table's bronze and silver row counts, with dropped rows broken down by reason."""
    raw = RawExports(spark, sf_dir)
    return _run_check_per_table(
        lambda table: checks.compute_row_funnel(raw.read(table), table), SILVER_TABLES
    )


def schema_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each incoming file for missing, extra and mistyped columns."""
    return deliveries.check_file_schemas(RawExports(spark, sf_dir).csv_lines())


def join_explosion_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check joins from order lines to orders and products for fan-out, before and after cleaning."""
    raw = RawExports(spark, sf_dir)
    readers = {"bronze": raw.read, "silver": gates.build_silver_key_reader(raw.read)}
    return union_with_label(
        {
            zone: gates.check_line_joins(read_table)
            for zone, read_table in readers.items()
        },
        "zone",
    )


def quarantine_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail a silver rule, and return their ids with all failure reasons."""
    lake = Lake.scratch(spark)
    raw = RawExports(spark, sf_dir)
    run_time = now()
    rejects = _run_check_per_table(
        lambda table: gates.screen(lake, raw.read(table), table, run_time).rejects,
        SILVER_TABLES,
    )
    return rejects.select(
        "table_name", RUN_DATE, "order_id", "user_id", "product_id", "reasons"
    )


def quality_gate_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all quality gates and return one result per bronze table and per silver join."""
    return gates.run_gates(Lake.scratch(spark), RawExports(spark, sf_dir), now())


def order_history_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users whose cleaned order history has inconsistencies that would distort their features."""
    return audits.find_inconsistent_histories(Silver.of_exports(spark, sf_dir))
