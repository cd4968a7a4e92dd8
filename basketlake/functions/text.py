"""Normalization and tokenization of product names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


def normalize_label(label: Column | str) -> Column:
    """Lowercase a label and trim leading and trailing spaces. Internal whitespace and tabs are preserved."""
    return F.trim(F.lower(label))


def normalize_name(name: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace to a single space, then lowercase and trim."""
    return normalize_label(F.regexp_replace(name, r"\s+", " "))


def terms(text: Column | str) -> Column:
    """Split text into tokens of consecutive Unicode letters and numbers, preserving order."""
    return F.regexp_extract_all(text, F.lit(f"{_ALPHANUMERIC_PATTERN}+"), 0)


def has_term(text: Column | str, term: str) -> Column:
    """Check whether the text contains ``term`` as a whole token."""
    return F.array_contains(terms(text), term)
