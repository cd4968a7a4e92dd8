from basketlake.gold import reorder_rows
from basketlake.monitoring.queries import feature_drift
from basketlake.operators import grouping
from basketlake.statements import load_statement
from tests.helpers import assert_same_rows, records, select


def test_drift_matches_reference_sql_with_small_partitions(spark, awkward, monkeypatch):
    monkeypatch.setattr(grouping, "SMALL_BYTES", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 64)
    monkeypatch.setattr(reorder_rows, "LINES_PER_TASK", 64)
    assert_same_rows(
        records(feature_drift(spark, awkward)),
        select(awkward, load_statement("feature_drift")),
    )
