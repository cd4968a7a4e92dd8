"""Numeric helpers shared by reports, metrics and rankings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_SCALE = 1_000_000
# Scores such as 11/128 fall on a rounding midpoint. The epsilon makes them round up despite floating-point error.
ROUNDING_OFFSET = 0.5 + 1e-7
MIN_SHARE = 1e-6


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def quantize_score(score_col: str) -> Column:
    """Quantize a score to integer millionths so that floating-point error cannot reorder ties in rankings."""
    return F.floor(F.col(score_col) * SCORE_SCALE + ROUNDING_OFFSET)


def stability_term(baseline_share: Column, current_share: Column) -> Column:
    """Compute one bin's population stability index (PSI) term, clipping shares to keep it finite for empty bins."""
    baseline = F.greatest(baseline_share, F.lit(MIN_SHARE))
    current = F.greatest(current_share, F.lit(MIN_SHARE))
    return (current - baseline) * F.ln(current / baseline)
