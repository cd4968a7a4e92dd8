"""Baseline statistics and drift detection using the population stability index (PSI)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.numbers import zero_if_null, stability_term, total
from basketlake.operators.frames import create_literal_df, record, aggregate_to_rows
from basketlake.silver.clicks import EVENT_TYPES, is_event_type

PSI_THRESHOLD = 0.2
INNER_BINS = 10
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_ACCURACY = 2_000
BASELINE_DAYS = 7

_NULL_BIN = INNER_BINS
_BELOW_BIN = INNER_BINS + 1
_ABOVE_BIN = INNER_BINS + 2
# Prevents rounding error from assigning a value on a bin edge to the lower bin.
_BIN_EDGE_TOLERANCE = 1e-9

Bounds = Mapping[str, tuple[float | None, float | None]]


def feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact counts, min, max and mean, and its approximate quantiles, in one pass."""

    def build_statistics(name: str) -> Column:
        value = F.col(name).cast("double")
        quantiles = F.percentile_approx(
            value, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return record(
            feature=name,
            n_values=F.count(value),
            n_nulls=F.count("*") - F.count(value),
            min_value=F.min(value),
            max_value=F.max(value),
            mean_value=F.avg(value),
            **{label: quantiles[i] for i, label in enumerate(QUANTILES)},
        )

    return aggregate_to_rows(df, map(build_statistics, features))


def baseline_histograms(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``(feature, lo, hi, n_rows, shares)`` histograms, which are all that later drift checks need of ``df``."""
    min_max = df.agg(
        *[F.array(F.min(name), F.max(name)).cast("array<double>") for name in features]
    ).first()
    return _compute_histograms(df, dict(zip(features, min_max)))


def feature_drift(
    baseline: DataFrame, current_df: DataFrame, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Compute each feature's PSI between ``baseline_histograms`` output and ``current_df``; null if either has no rows."""
    bounds = {
        row.feature: (row.lo, row.hi)
        for row in baseline.select("feature", "lo", "hi").collect()
    }
    baseline_shares = baseline.select("feature", "n_rows", "shares").toDF(
        "feature", "n_baseline", "before"
    )
    current_shares = (
        _compute_histograms(current_df, bounds)
        .select("feature", "n_rows", "shares")
        .toDF("feature", "n_current", "after")
    )
    psi = F.when(
        (F.col("n_baseline") > 0) & (F.col("n_current") > 0), _psi("before", "after")
    )
    return _with_drift_flag(
        baseline_shares.join(current_shares, "feature")
        .withColumn("psi", psi)
        .drop("before", "after"),
        threshold,
    )


def _compute_histograms(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Compute row shares for ten equal-width bins within each feature's bounds, plus null, underflow and overflow bins."""
    bins = F.array(
        *[
            _bin_index(F.col(name).cast("double"), lo, hi)
            for name, (lo, hi) in bounds.items()
        ]
    )
    counts = (
        df.select(F.posexplode(bins).alias("number", "bin"))
        .groupBy("number", "bin")
        .count()
    )
    shares = [
        total(F.when(F.col("bin") == b, F.col("count"))) / F.sum("count")
        for b in range(_ABOVE_BIN + 1)
    ]
    histograms = counts.groupBy("number").agg(
        F.sum("count").alias("n_rows"), F.array(*shares).alias("shares")
    )
    features = create_literal_df(
        df.sparkSession,
        [
            record(number=i, feature=name, lo=lo, hi=hi)
            for i, (name, (lo, hi)) in enumerate(bounds.items())
        ],
        "number int, feature string, lo double, hi double",
    )
    return (
        features.join(histograms, "number", "left")
        .withColumn("n_rows", zero_if_null("n_rows"))
        .drop("number")
    )


def _bin_index(value: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None:
        return F.when(value.isNull(), _NULL_BIN).otherwise(_ABOVE_BIN)
    inner_bin = (
        F.least(
            F.lit(INNER_BINS - 1),
            F.floor(INNER_BINS * (value - lo) / (hi - lo) + _BIN_EDGE_TOLERANCE),
        )
        if hi > lo
        else 0
    )
    return (
        F.when(value.isNull(), _NULL_BIN)
        .when(value < lo, _BELOW_BIN)
        .when(value > hi, _ABOVE_BIN)
        .otherwise(inner_bin)
    )


def event_mix_drift(
    daily_counts: DataFrame, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Compute the daily PSI of event types against the first week, from ``(event_date, event_type, n_events)``."""
    shares = F.array(
        *[
            F.try_divide(
                total(F.when(is_event_type(event_type), F.col("n_events"))),
                F.sum("n_events"),
            )
            for event_type in EVENT_TYPES
        ]
    )
    first_day = daily_counts.agg(F.min("event_date")).scalar()
    baseline = (
        daily_counts.filter(F.date_diff("event_date", first_day) < BASELINE_DAYS)
        .agg(shares)
        .scalar()
    )
    daily_shares = daily_counts.groupBy("event_date").agg(
        F.sum("n_events").alias("n_events"), shares.alias("shares")
    )
    psi_df = daily_shares.withColumn("baseline", baseline).withColumn(
        "psi", _psi("baseline", "shares")
    )
    return _with_drift_flag(psi_df.drop("baseline", "shares"), threshold)


def _psi(baseline_shares: str, current_shares: str) -> Column:
    return F.aggregate(
        F.zip_with(baseline_shares, current_shares, stability_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _with_drift_flag(psi_df: DataFrame, threshold: float) -> DataFrame:
    return psi_df.withColumn("drifted", (F.col("psi") > threshold).eqNullSafe(True))
