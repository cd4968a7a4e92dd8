"""Pipeline runs from a directory of raw exports into a scratch lake, stopping after silver and then resuming."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.frames import create_literal_df, record, aggregate_to_rows
from basketlake.operators.sampling import DEFAULT_SEED
from basketlake.plans.rebuild import Inputs, rebuild, count_table_rows
from basketlake.plans.retrain import SERVED, retrain
from basketlake.quality.gates import GATE_REPORT
from basketlake.sources.bronze import RawExports
from basketlake.sources.lake import REPORTS, SILVER, Lake

# Fixed because the run date determines which snapshot is the latest.
RUN_TIME = datetime(2026, 1, 21, 4, 30, tzinfo=UTC)

_METRICS_SCHEMA = "stage string, subject string, figure string, value double"


def lake_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a lake from the CSV files and clickstream, and return each bronze, silver and gold table's row count."""
    lake = Lake.scratch(spark)
    raw = RawExports(spark, sf_dir)
    inputs = Inputs(raw.csv_lines, raw.click_files())
    rebuild(lake, inputs, RUN_TIME, stop_after=SILVER)
    rebuild(lake, inputs, RUN_TIME)
    return count_table_rows(lake)
