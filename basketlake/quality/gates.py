"""Quality gates for promoting data from bronze to silver and from silver to gold."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.rules import failed_rules, fails
from basketlake.operators.frames import conform_to_schema, union_with_label
from basketlake.operators.joins import compute_left_join_size
from basketlake.quality.checks import (
    build_null_rate_aggregates,
    find_schema_differences,
)
from basketlake.session import map_concurrently, materialize, run_concurrently
from basketlake.silver.rules import get_invalid_rows, is_valid, get_valid_rows
from basketlake.silver.zone import clean_bronze_table
from basketlake.sources.bronze import RawData
from basketlake.sources.lake import REPORTS, Lake
from basketlake.tables import (
    ALL_TABLES,
    LINE_SETS,
    ORDERS,
    PRODUCTS,
    SILVER_TABLES,
    Table,
)

GATE_REPORT = "quality_gates"

TableReader = Callable[[Table], DataFrame]


def check_line_joins(read_table: TableReader) -> DataFrame:
    """Return row counts for each join from order lines to orders or products. A join passes if it has no fan-out."""
    join_sizes = {
        f"{line_set}_to_{parent.name}": compute_left_join_size(
            read_table(lines), read_table(parent), parent.key[0]
        )
        for parent in (ORDERS, PRODUCTS)
        for line_set, lines in LINE_SETS.items()
    }
    return union_with_label(join_sizes, "join_name").withColumn(
        "passed", F.col("rows_out") == F.col("rows_in")
    )


def build_silver_key_reader(read_bronze: TableReader) -> TableReader:
    """Return a reader for the keys of the cleaned bronze tables, to validate joins before silver is written."""
    keys = map_concurrently(
        lambda table: materialize(
            clean_bronze_table(read_bronze(table), table).select(*table.key)
        ),
        SILVER_TABLES,
    )
    return dict(zip(SILVER_TABLES, keys)).get


class ValidationResult(NamedTuple):
    passing: DataFrame
    rejects: DataFrame


def screen(
    lake: Lake, bronze: DataFrame, table: Table, run_time: datetime
) -> ValidationResult:
    """Quarantine rows that fail a silver rule, with all failure reasons, and return the valid and rejected rows."""
    rejects = lake.quarantine(
        f"silver_rules/{table.name}", get_invalid_rows(bronze, table), run_time
    )
    return ValidationResult(get_valid_rows(bronze, table), rejects)


def run_gates(
    lake: Lake, raw: RawData, run_time: datetime, silver_of: TableReader | None = None
) -> DataFrame:
    """Run all gates, even if some fail, and return the stored report with one result per table or join.

    ``silver_of`` reads the silver tables if they are already written; otherwise bronze is cleaned for the check.
    """
    bronze = dict(zip(ALL_TABLES, map_concurrently(raw.as_stored, ALL_TABLES)))

    def write_report() -> DataFrame:
        table_results = {
            table.export_name: _summarize_validation(df, table)
            for table, df in bronze.items()
        }
        join_results = check_line_joins(
            silver_of or build_silver_key_reader(bronze.get)
        ).select(
            F.col("join_name").alias("subject"),
            "rows_in",
            F.lit(0).alias("rejected_rows"),
            failed_rules({"row_explosion": F.col("passed")}).alias("failed_checks"),
        )
        results = union_with_label(
            {
                "bronze_to_silver": union_with_label(table_results, "subject"),
                "silver_to_gold": join_results,
            },
            "stage",
        )
        return lake.replace(
            REPORTS,
            GATE_REPORT,
            results.withColumn("passed", F.array_size("failed_checks") == 0),
        )

    quarantine_tasks = [
        partial(screen, lake, bronze[table], table, run_time) for table in SILVER_TABLES
    ]
    report, *_ = run_concurrently(write_report, *quarantine_tasks)
    return report


def _summarize_validation(bronze: DataFrame, table: Table) -> DataFrame:
    null_rate_results = zip(table.columns, build_null_rate_aggregates(table.columns))
    checks = {
        f"null_rate:{name}": result["passed"] for name, result in null_rate_results
    }
    checks |= {
        f"schema:{name}": F.lit(False)
        for name in find_schema_differences(bronze, table.bronze_columns)
    }
    return conform_to_schema(bronze, table.columns).agg(
        F.count("*").alias("rows_in"),
        F.count_if(fails(is_valid(table))).alias("rejected_rows"),
        F.sort_array(failed_rules(checks)).alias("failed_checks"),
    )


def failed_checks(report: DataFrame) -> list[tuple[str, str]]:
    """Return a ``(subject, check)`` pair for each failure in a gate report."""
    return sorted(
        tuple(row)
        for row in report.select("subject", F.explode("failed_checks")).collect()
    )
