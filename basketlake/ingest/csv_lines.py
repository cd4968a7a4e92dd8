"""Parse and validate raw CSV lines: ``(drop_id, file_name, line_no, content)``.

Line 1 of each file is its header, with columns in any order. Headers are joined to the data lines, so all files are
parsed in a single pass and large files are parsed in parallel across their partitions.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.csv_fields import has_type_mismatch, parse_field, split_line
from basketlake.functions.rules import has_failure_reasons, compact_errors
from basketlake.operators.dedup import first_per_key
from basketlake.operators.frames import record, union_all, with_expensive_columns
from basketlake.operators.joins import broadcast_if_small, lookup_join
from basketlake.session import materialize
from basketlake.tables import Table, merge_table_columns

LINE_COLUMNS = ["drop_id", "file_name", "line_no", "content"]


def is_file_of(tables: Iterable[Table]) -> Column:
    """Check whether the line comes from the source file of one of ``tables``."""
    return F.col("file_name").isin([table.file_name for table in tables])


def expected_columns(tables: Iterable[Table]) -> Column:
    """Return the expected column names for the line's file."""
    map_args = [
        F.lit(entry)
        for table in tables
        for entry in (table.file_name, list(table.columns))
    ]
    return F.create_map(*map_args)[F.col("file_name")]


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``(drop_id, file_name, header)`` for files with a non-empty line 1; ``header`` is null if malformed."""
    first_lines = lines.filter("line_no = 1 AND content != ''")
    return first_lines.select(
        "drop_id", "file_name", split_line(F.col("content")).alias("header")
    )


def parse_lines(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse the non-empty data lines of these tables' files into the tables' combined, typed columns.

    ``well_formed`` is true if the quoting is valid and the field count matches the header. ``mistyped`` holds a
    type mismatch flag per column. Fields that are empty, missing, mistyped or from another table are null, as are
    all fields of a malformed line.
    """
    table_lines = lines.filter(is_file_of(tables))
    column_types = merge_table_columns(tables)

    def get_header_index(name: Column) -> Column:
        return F.when(
            F.array_contains(expected_columns(tables), name),
            F.array_position("header", name) - 1,
        )

    indices = F.transform(F.lit(list(column_types)), get_header_index).cast(
        "array<int>"
    )
    layouts = parse_headers(table_lines).select(
        "drop_id",
        "file_name",
        F.array_size("header").alias("width"),
        indices.alias("places"),
    )
    data_lines = lookup_join(
        table_lines.filter("line_no > 1 AND content != ''"),
        broadcast_if_small(layouts),
        ["drop_id", "file_name"],
    )
    raw_fields = (
        with_expensive_columns(data_lines, fields=split_line(F.col("content")))
        .withColumn("well_formed", F.expr("(array_size(fields) = width) IS TRUE"))
        .selectExpr(
            *LINE_COLUMNS,
            "well_formed",
            *[
                f"if(well_formed, nullif(get(fields, places[{i}]), ''), NULL) AS {name}"
                for i, name in enumerate(column_types)
            ],
        )
    )
    values = {
        name: parse_field(F.col(name), dtype) for name, dtype in column_types.items()
    }
    mismatch_flags = {
        name: has_type_mismatch(name, f"value.{name}", dtype)
        for name, dtype in column_types.items()
    }
    typed = with_expensive_columns(raw_fields, value=record(**values))
    return typed.select(
        *LINE_COLUMNS,
        "well_formed",
        "value.*",
        record(**mismatch_flags).alias("mistyped"),
    )


def validate_lines(
    lines: DataFrame,
    tables: Sequence[Table],
    read_existing: Callable[[Table], DataFrame] | None = None,
) -> DataFrame:
    """Parse the lines and add ``reasons``, a sorted array of constraint violations; empty for a valid line.

    A foreign key must reference a valid line in the same load or a row returned by ``read_existing``. Only
    rejected lines are guaranteed to retain their ``content``.
    """
    violations = compact_errors(
        [_constraint_violation(name, tables) for name in merge_table_columns(tables)]
    )
    reasons = F.when(F.col("well_formed"), F.sort_array(violations)).otherwise(
        F.lit(["malformed"])
    )
    child_tables = [table for table in tables if table.foreign_keys]
    validated = materialize(
        parse_lines(lines, tables)
        .withColumn("reasons", reasons)
        .withColumn(
            "content",
            F.when(has_failure_reasons() | is_file_of(child_tables), F.col("content")),
        )
        .drop("well_formed", "mistyped")
    )

    def validate_foreign_keys(table: Table) -> DataFrame:
        df = validated.filter(is_file_of([table]))
        for column, parent in table.foreign_keys.items():
            incoming_keys = validated.filter(
                is_file_of([parent]) & ~has_failure_reasons()
            ).select(column)
            parent_keys = (
                incoming_keys.union(read_existing(parent).select(column))
                if read_existing
                else incoming_keys
            )
            df = lookup_join(
                df,
                broadcast_if_small(
                    parent_keys.distinct().withColumn("known", F.lit(True))
                ),
                column,
            )
            fk_violation = F.when(
                F.isnotnull(column) & F.isnull("known"), f"unknown:{column}"
            )
            df = df.withColumn(
                "reasons", F.array_compact(F.array_append("reasons", fk_violation))
            ).drop("known")
        return df.withColumn("reasons", F.sort_array("reasons"))

    return union_all(
        [
            validated.filter(~is_file_of(child_tables)),
            *map(validate_foreign_keys, child_tables),
        ]
    )


def _constraint_violation(name: str, tables: Sequence[Table]) -> Column:
    violation = F.when(F.col(f"mistyped.{name}"), f"bad_type:{name}")
    if required_by := [table for table in tables if name in table.required]:
        violation = violation.when(
            F.isnull(name) & is_file_of(required_by), f"null:{name}"
        )
    for table in tables:
        if name in table.max_length:
            violation = violation.when(
                F.length(name) > table.max_length[name], f"too_long:{name}"
            )
    return violation


def get_accepted_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Deduplicate a table's valid lines by key, keeping the first by ``drop_id`` and then ``line_no``."""
    valid_lines = validated.filter(is_file_of([table]) & ~has_failure_reasons()).select(
        "drop_id", "line_no", *table.columns
    )
    return first_per_key(valid_lines, table.key, ["drop_id", "line_no"]).select(
        *table.columns
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their original content and failure reasons."""
    return validated.filter(has_failure_reasons()).select(*LINE_COLUMNS, "reasons")
