"""Jobs that write monitoring baselines and log drift alerts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.gold.reorder_rows import FEATURES
from basketlake.monitoring import drift
from basketlake.sources.lake import MODELS, REPORTS, Lake

log = logging.getLogger(__name__)

STATISTICS = "baseline/statistics"
HISTOGRAMS = "baseline/histograms"
MAX_FINDINGS_IN_ALERT = 20


def write_statistics(lake: Lake, training_rows: DataFrame) -> DataFrame:
    """Write the training features' counts, means and quantiles."""
    return lake.replace(
        MODELS, STATISTICS, drift.feature_statistics(training_rows, FEATURES)
    )


def write_histograms(lake: Lake, training_rows: DataFrame) -> DataFrame:
    """Write the training features' bounds and bin shares, so drift checks do not have to read the training data."""
    return lake.replace(
        MODELS, HISTOGRAMS, drift.baseline_histograms(training_rows, FEATURES)
    )


def check_feature_drift(lake: Lake, current_df: DataFrame) -> DataFrame:
    """Compare current features with the baseline histograms, then write and return the drift report."""
    return report_drift(
        lake,
        "feature_drift",
        drift.feature_drift(lake.read(MODELS, HISTOGRAMS), current_df),
        "feature",
    )


def report_drift(lake: Lake, name: str, findings: DataFrame, key_col: str) -> DataFrame:
    """Write all findings to ``reports/NAME``. If any drifted, log their count and those with the highest PSI."""
    report = lake.replace(REPORTS, name, findings)
    drifted = (
        report.filter("drifted")
        .orderBy(F.desc("psi"), key_col)
        .select(F.col(key_col).cast("string"), "psi")
    )
    if alerts := drifted.take(MAX_FINDINGS_IN_ALERT):
        summary = ", ".join(f"{key} (PSI {psi:.2f})" for key, psi in alerts)
        log.warning(
            "%d drifted in reports/%s, the worst being %s",
            drifted.count(),
            name,
            summary,
        )
    return report
