"""Sample datasets for tests and development."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null
from basketlake.operators.frames import union_all
from basketlake.operators.joins import lookup_join
from basketlake.operators.ranking import top_k
from basketlake.operators.sampling import with_sample_flag
from basketlake.session import map_concurrently, materialize
from basketlake.silver.zone import Silver
from basketlake.sources.lake import EXPORTS, Lake
from basketlake.tables import ALL_TABLES, LINE_SETS, ORDERS, Table

log = logging.getLogger(__name__)

SAMPLE_LINES = 1_000
SAMPLE_PERCENT = 15
MAX_SAMPLED_ORDERS = 500_000


def export_file_samples(
    lake: Lake, lines: DataFrame, n_lines: int = SAMPLE_LINES
) -> DataFrame:
    """Write the header and first ``n_lines`` lines of each source file's earliest delivery, unchanged.

    Output goes to ``exports/samples/NAME_sample.csv``. Returns ``(sample_name, position, content)``, with the
    header at position 0. A source with no delivered file is reported and skipped.
    """
    sample_names = {
        table.file_name: table.file_name.replace(".csv", "_sample.csv")
        for table in ALL_TABLES
    }
    source_lines = lines.filter(F.col("file_name").isin(*sample_names))
    earliest_drops = source_lines.groupBy("file_name").agg(
        F.min("drop_id").alias("drop_id")
    )
    selected = lookup_join(
        source_lines, earliest_drops, ["file_name", "drop_id"], "left_semi"
    )
    body = top_k(
        selected.filter((F.col("line_no") > 1) & (F.col("content") != "")),
        ["file_name"],
        ["line_no"],
        n_lines,
    )
    with_header = (
        selected.filter(F.col("line_no") == 1)
        .withColumn("rank", F.lit(0))
        .unionByName(body)
    )
    renamed = with_header.replace(sample_names, subset="file_name").select(
        "file_name", "rank", "content"
    )
    samples = materialize(renamed.toDF("sample_name", "position", "content"))

    # Collect to the driver to write each sample as a single named file: at most n_lines + 1 lines for each of six files.
    lines_by_sample: dict[str, list[str]] = {}
    for name, _, content in sorted(samples.collect()):
        lines_by_sample.setdefault(name, []).append(f"{content}\n")
    for name, rows in lines_by_sample.items():
        lake.files.write_text(lake.path(EXPORTS, "samples", name), "".join(rows))
    skipped = [
        file_name
        for file_name, name in sample_names.items()
        if name not in lines_by_sample
    ]
    if skipped:
        log.warning("no sample of %s: not delivered", ", ".join(skipped))
    lake.report(
        "file_samples",
        {
            "lines": {name: len(rows) for name, rows in lines_by_sample.items()},
            "skipped": skipped,
        },
    )
    return samples


def sample_orders(
    lake: Lake,
    silver: Silver,
    seed: int,
    percent: int = SAMPLE_PERCENT,
    most: int = MAX_SAMPLED_ORDERS,
) -> DataFrame:
    """Sample ``percent`` of the orders, rounded up and capped at ``most``, and write them with all their lines.

    Unlike the file samples, the tables under ``exports/dev_sample`` preserve referential integrity between orders
    and lines. Returns the line count of each sampled order.
    """

    def get_sample_size(n_orders: Column) -> Column:
        return F.least(F.floor((n_orders * percent + 99) / 100), F.lit(most))

    sampled = (
        with_sample_flag(
            silver.pin(ORDERS.name).orders, ["order_id"], get_sample_size, seed
        )
        .filter("drawn")
        .drop("drawn")
    )
    orders = lake.replace(EXPORTS, f"dev_sample/{ORDERS.name}", sampled)

    def write_lines(table: Table) -> DataFrame:
        sampled_lines = lookup_join(
            silver.table(table.name), orders.select("order_id"), "order_id", "left_semi"
        )
        return lake.replace(EXPORTS, f"dev_sample/{table.name}", sampled_lines)

    line_counts = (
        union_all(map_concurrently(write_lines, LINE_SETS.values()))
        .groupBy("order_id")
        .count()
    )
    orders_with_counts = orders.join(line_counts, "order_id", "left")
    return orders_with_counts.select(
        "order_id", "user_id", "eval_set", zero_if_null("count").alias("n_lines")
    )
