"""Row-level validation rules. A rule is a predicate that valid rows satisfy; a null result counts as a failure."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def present(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(F.isnotnull(name) for name in columns)


def in_range(column: str, min_value: int, max_value: int | None = None) -> Column:
    """Check that a column is within inclusive bounds. The upper bound is optional."""
    return (
        F.col(column) >= min_value
        if max_value is None
        else F.col(column).between(min_value, max_value)
    )


def fails(rule: Column) -> Column:
    """Check whether a rule evaluates to false or null."""
    return ~rule.eqNullSafe(True)


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules that a row fails, in the order given."""
    return compact_errors(
        [F.when(rule, None).otherwise(name) for name, rule in rules.items()]
    )


def compact_errors(errors: Sequence[Column]) -> Column:
    """Collect non-null errors into an array. Most rows have none and skip the slow ``array_compact`` call."""
    return F.when(F.isnull(F.coalesce(*errors)), F.array()).otherwise(
        F.array_compact(F.array(*errors))
    )


def has_failure_reasons() -> Column:
    """Check whether the ``reasons`` column lists at least one failed rule."""
    return F.array_size("reasons") > 0
