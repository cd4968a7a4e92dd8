"""Strict JSON parsing using Spark's variant type.

``from_json`` coerces numbers to strings and rejects quoted integers, so it cannot identify which field has the
wrong type. A variant preserves each value's JSON type. The ``as_`` functions return null on a type mismatch.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d{1,3}))?\z"
_MAX_EXACT_DOUBLE_INT = 2.0**53


def parse_document(text: Column | str) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value, so the text is wrapped in an array and followed by a sentinel to detect
    trailing content. The sentinel is the text's own hash, so the input cannot contain it.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda pair: F.try_variant_get(pair, "$[1]", "string") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def as_object(value: Column, fields: Iterable[str]) -> Column:
    """Cast a JSON object to a struct of variants. Field names are case-sensitive, and missing fields are null."""
    return value.try_cast(
        f"struct<{', '.join(f'`{name}`: variant' for name in fields)}>"
    )


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string without coercing other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_strict_integer(value: Column) -> Column:
    """Parse an unquoted 64-bit integer with no fractional part."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_integer(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer with no fractional part."""
    return F.coalesce(
        as_strict_integer(value),
        F.regexp_substr(as_string(value), F.lit(_INTEGER_PATTERN)).try_cast("bigint"),
    )


def as_whole_number(value: Column) -> Column:
    """Parse a 64-bit integer from its digits, accepting any notation such as ``12``, ``"12"`` or ``12.0``.

    Spark reads an unquoted number with an exponent as a double. It is accepted only if that conversion cannot have
    changed its value by 1 or more, or caused it to underflow to zero.
    """

    def parse_digits(text: Column) -> Column:
        sign, int_part, frac_part, exponent = (
            F.regexp_extract(text, _NUMBER_PATTERN, group) for group in range(1, 5)
        )
        digits = F.rtrim(F.concat(int_part, frac_part), F.lit("0"))
        n_trailing_zeros = (
            F.coalesce(exponent.try_cast("int"), F.lit(0))
            + F.length(int_part)
            - F.length(digits)
        )
        expanded = F.concat(
            sign, F.lit("0"), digits, F.repeat(F.lit("0"), n_trailing_zeros)
        )
        return F.when(
            (int_part != "") & ((digits == "") | (n_trailing_zeros >= 0)),
            expanded.try_cast("bigint"),
        )

    in_safe_range = F.abs(value.try_cast("double")).between(
        1, _MAX_EXACT_DOUBLE_INT - 1
    )
    number = F.transform(F.array(value.try_cast("string")), parse_digits)[0]
    return F.coalesce(
        as_strict_integer(value),
        F.when((F.schema_of_variant(value) != "DOUBLE") | in_safe_range, number),
    )


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)
