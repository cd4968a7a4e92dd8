"""Test sketch estimates against exact values, and drift detection against a known distribution shift."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlake.analytics.queries import buyer_reach_approx
from basketlake.monitoring import drift
from basketlake.monitoring.jobs import report_drift
from basketlake.monitoring.queries import feature_baseline_quantiles
from basketlake.statements import load_statement
from tests.helpers import records, rows, select


def test_buyer_reach_is_within_five_percent(spark, medium):
    actual = {
        (row["level"], row["label"]): row
        for row in records(buyer_reach_approx(spark, medium))
    }
    expected = {
        (row["level"], row["label"]): row
        for row in select(medium, load_statement("exact_buyer_reach"))
    }
    assert actual.keys() == expected.keys()
    for key, exact in expected.items():
        assert actual[key]["n_lines"] == exact["n_lines"]
        assert actual[key]["approx_buyers"] == pytest.approx(
            exact["buyers"], rel=0.05, abs=2
        )
        assert actual[key]["approx_orders"] == pytest.approx(
            exact["orders"], rel=0.05, abs=2
        )


def test_buyer_reach_is_zero_for_empty_input(spark, empty):
    assert rows(buyer_reach_approx(spark, empty)) == [("all", "all", 0, 0, 0)]


def test_feature_quantile_rank_error_is_within_half_a_percent(spark, medium):
    values_by_feature = defaultdict(list)
    for row in select(
        medium, f"FROM ({load_statement('feature_values')}) WHERE target_set = 'prior'"
    ):
        values_by_feature[row["feature"]].append(row["value"])
    actual = records(feature_baseline_quantiles(spark, medium))
    assert len(actual) == 12
    for row in actual:
        values = np.array(
            [value for value in values_by_feature[row["feature"]] if value is not None]
        )
        assert (row["n_values"], row["n_nulls"]) == (
            len(values),
            values_by_feature[row["feature"]].count(None),
        )
        assert (row["min_value"], row["max_value"]) == (values.min(), values.max())
        assert row["mean_value"] == pytest.approx(values.mean())
        for name, probability in drift.QUANTILES.items():
            assert row[name] in values
            assert (
                (values < row[name]).mean() - 0.005
                <= probability
                <= (values <= row[name]).mean() + 0.005
            )


def test_drifted_feature_triggers_alert(spark, lake, caplog):
    baseline_df = spark.range(100).selectExpr(
        "id AS same", "1 AS constant", "int(NULL) AS unknown"
    )
    current_df = baseline_df.withColumns(
        {"constant": F.col("same") % 2, "unknown": F.lit(3)}
    )
    drift_df = drift.feature_drift(
        drift.baseline_histograms(baseline_df, baseline_df.columns), current_df
    )

    def compute_psi_term(baseline, current):
        return (current - baseline) * math.log(current / baseline)

    assert rows(
        report_drift(lake, "check", drift_df, "feature"), "feature", "psi", "drifted"
    ) == [
        (
            "constant",
            pytest.approx(compute_psi_term(1, 0.5) + compute_psi_term(1e-6, 0.5)),
            True,
        ),
        ("same", 0, False),
        ("unknown", pytest.approx(2 * compute_psi_term(1, 1e-6)), True),
    ]
    assert "constant (PSI" in caplog.text
    assert "same" not in caplog.text
