"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Column order varies
between deliveries and malformed lines must be reported, so the loaders use these functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"\A *([+-]?\d+)(?:\.0+)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as ``dtype``, returning null if it is invalid for that type.

    Numbers may be padded with spaces, integers may have a zero fractional part, and a numeric ``NaN`` becomes null.
    """
    if dtype == "string":
        return text
    if dtype == "double":
        number = text.try_cast(dtype)
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(dtype)


def has_type_mismatch(
    text: Column | str, parsed_value: Column | str, dtype: str
) -> Column:
    """Check whether ``parse_field`` returned null for a non-null field, excluding ``NaN`` for doubles."""
    parse_failed = F.isnotnull(text) & F.isnull(parsed_value)
    return (
        parse_failed & ~F.rlike(text, F.lit(r"\A *(?i:nan) *\z"))
        if dtype == "double"
        else parse_failed
    )
