"""Schema validation for incoming CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import total
from basketlake.ingest.csv_lines import (
    expected_columns,
    parse_headers,
    is_file_of,
    parse_lines,
)
from basketlake.operators.frames import union_all
from basketlake.tables import ALL_TABLES, merge_table_columns

_FILE_KEY = ["drop_id", "file_name"]


def check_file_schemas(lines: DataFrame) -> DataFrame:
    """Return a status (``missing``, ``extra``, ``mistyped`` or ``ok``) and cast failure count per file and column."""
    known_lines = lines.filter(is_file_of(ALL_TABLES))
    column_names = list(merge_table_columns(ALL_TABLES))
    files = known_lines.select(_FILE_KEY).distinct()
    counts = [F.count_if(f"mistyped.{name}").alias(name) for name in column_names]
    cast_failures = parse_lines(known_lines, ALL_TABLES).groupBy(_FILE_KEY).agg(*counts)
    column_metadata = [
        files.withColumns(
            {
                "column_name": F.explode(expected_columns(ALL_TABLES)),
                "expected": F.lit(True),
            }
        ),
        parse_headers(known_lines).withColumns(
            {"column_name": F.explode("header"), "in_header": F.lit(True)}
        ),
        cast_failures.unpivot(
            _FILE_KEY, column_names, "column_name", "uncastable_rows"
        ).filter("uncastable_rows > 0"),
    ]
    status = (
        F.when(F.count("in_header") == 0, "missing")
        .when(F.count("expected") == 0, "extra")
        .when(total("uncastable_rows") > 0, "mistyped")
        .otherwise("ok")
    )
    per_column = union_all(column_metadata).groupBy(*_FILE_KEY, "column_name")
    return per_column.agg(
        status.alias("status"), total("uncastable_rows").alias("uncastable_rows")
    )
