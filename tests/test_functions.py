"""Tests for column expressions. All malformed input is synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from basketlake.functions import csv_fields, json_fields, rules, text, times
from tests.exports import MAX_BIGINT, RUN_TIME
from tests.helpers import records

VALUE = "value"


def check(spark, expression, cases: dict, data_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"{VALUE} {data_type}")
    actual = records(df.select(VALUE, expression(F.col(VALUE)).alias("result")))
    assert {row[VALUE]: row["result"] for row in actual} == cases


def test_normalize_name_collapses_only_ascii_whitespace(spark):
    cases = {
        "  Organic  Milk  ": "organic milk",
        "\tA\x0b\nB\r": "a b",
        "CAFÉ\u00a0 NOIR ": "café\u00a0 noir",
    }
    check(spark, text.normalize_name, cases)


def test_normalize_label_trims_only_leading_and_trailing_spaces(spark):
    check(
        spark,
        text.normalize_label,
        {" Dry  Goods\t ": "dry  goods\t", "": "", None: None},
    )


def test_has_term_matches_whole_words_only(spark):
    cases = {
        "non-organic": True,
        "organic_tea": True,
        "inorganic": False,
        "organicé": False,
        "organic2": False,
    }
    check(spark, lambda name: text.has_term(name, "organic"), cases)


def test_split_line_enforces_csv_quoting_rules(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""",c\\,""': ['a,"b"', "c\\", ""],
        '"open,b': None,
        '"a"b,c': None,
        'a"b,c': None,
    }
    check(spark, csv_fields.split_line, cases)


def test_split_line_handles_very_long_lines(spark):
    cases = {
        '"' + 'a""' * 20_000 + '"': ['a"' * 20_000],
        '"x",' * 20_000: ["x"] * 20_000 + [""],
    }
    check(spark, csv_fields.split_line, cases)


def test_parse_field_returns_null_for_invalid_or_out_of_range_numbers(spark):
    integers = {
        " 12 ": 12,
        "-3.00": -3,
        "32767": 32767,
        "32768": None,
        "1.5": None,
        "1e2": None,
        "1\t": None,
    }
    check(spark, lambda field: csv_fields.parse_field(field, "smallint"), integers)
    doubles = {
        " 7.5 ": 7.5,
        "1e1": 10.0,
        "NaN": None,
        "1e999": None,
        "1d": None,
        "0x1p3": None,
    }
    check(spark, lambda field: csv_fields.parse_field(field, "double"), doubles)


def test_parse_document_requires_exactly_one_json_value(spark):
    valid = [' {"a": 1} ', "[]", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        '{"a": 1} x',
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "cut',
    ]
    invalid.append('{"a": 1},"end of the document"] trailing')
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(spark, lambda body: json_fields.parse_document(body).isNotNull(), cases)


def test_json_readers_return_null_for_incompatible_values(spark):
    def apply_readers(body):
        value = json_fields.parse_document(body)
        readers = (
            json_fields.as_string,
            json_fields.as_integer,
            json_fields.as_whole_number,
        )
        return F.array(*[reader(value).cast("string") for reader in readers])

    cases = {
        "12": [None, "12", "12"],
        '"12"': ["12", "12", "12"],
        "12.0": [None, None, "12"],
        "1e3": [None, None, "1000"],
        "1e-30": [None, None, None],
        '"1e-30"': ["1e-30", None, None],
        "12.0000000000000000001": [None, None, None],
        "9007199254740993e0": [None, None, None],
        '"9007199254740993e0"': ["9007199254740993e0", None, "9007199254740993"],
        '"-1200e-2"': ["-1200e-2", None, "-12"],
        "0.0": [None, None, "0"],
        "100.0": [None, None, "100"],
        "12.5": [None, None, None],
        f"{MAX_BIGINT}.0": [None, None, str(MAX_BIGINT)],
        str(MAX_BIGINT + 1): [None, None, None],
        '" 12"': [" 12", None, None],
        "true": [None, None, None],
        "null": [None, None, None],
    }
    check(spark, apply_readers, cases)


def test_iso_instant_requires_valid_datetime_and_timezone(spark):
    cases = {
        "2026-01-01T05:30:00.25+05:30": datetime(2026, 1, 1, 0, 0, 0, 250_000, UTC),
        "2026-02-30T00:00:00Z": None,
        "2026-01-01T24:00:00Z": None,
        "2026-01-01T00:00:00": None,
        "2026-01-01T00:00:00Z\n": None,
    }
    check(spark, times.iso_instant, cases)


def test_dates_and_run_ids_use_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2025, 8999)
    ]
    check(spark, times.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp")
    assert times.run_date(RUN_TIME) == date(2026, 1, 21)
    assert times.run_id(RUN_TIME) == times.run_id(datetime(2026, 1, 21, 4, 30))


def test_rule_evaluating_to_null_counts_as_failed(spark):
    named_rules = {
        "present": rules.present([VALUE]),
        "weekday": rules.in_range(VALUE, 0, 6),
    }
    check(
        spark,
        lambda _: rules.failed_rules(named_rules),
        {0: [], 6: [], 7: ["weekday"], None: list(named_rules)},
        "int",
    )
