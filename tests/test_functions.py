from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tillstream.functions.numbers import in_range, parse_amount, parse_count
from tillstream.functions.payloads import (
    STRING_MAP_TYPE,
    has_field,
    parse_object,
    string_struct_type,
    to_message,
)
from tillstream.functions.text import java_hash, or_default, extract_delimited_part
from tillstream.functions.times import (
    format_processing_time,
    hour_key,
    parse_time,
    add_seconds,
    utc_date,
)


@pytest.fixture
def check(spark):
    """Assert that an expression on the ``text`` column maps each input in ``cases`` to its expected value."""

    def assert_cases(build_expr, cases: dict) -> None:
        df = spark.createDataFrame(list(enumerate(cases)), "id int, text string")
        results = collect_sorted_rows(df.select("id", build_expr(F.col("text"))))
        assert dict(zip(cases, [value for _, value in results], strict=True)) == cases

    return assert_cases


def test_parse_amount_rounds_to_cents_half_away_from_zero(check):
    cases = {
        "29.9": "29.90",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "29.799999999999997": "29.80",
        "007": "7",
        "1.5e2": "150",
        "25E-3": "0.03",
        "999999999999999.99": "999999999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
        "0000000000000000012": "12",
    }
    check(parse_amount, {text: Decimal(value) for text, value in cases.items()})


def test_parse_amount_returns_null_for_invalid_input(check):
    invalid_inputs = [
        None,
        "",
        " 1",
        "1\n",
        "+1",
        ".5",
        "1.",
        "1,5",
        "NaN",
        "1e15",
        "-1000000000000000",
        "1e999999999",
        "１",
    ]
    check(parse_amount, dict.fromkeys(invalid_inputs))


def test_parse_count(check):
    check(parse_count, {"2": 2, "-3": -3, "999999999": 999999999})
    check(parse_count, dict.fromkeys(["1234567890", "1.0", "", "2件", None]))


def test_parse_time_requires_valid_timestamp_and_ignores_suffix(check):
    valid_cases = {
        "2024-02-29 10:00:01": datetime(2024, 2, 29, 10, 0, 1),
        "2024-03-10 02:30:00.975+08:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid_inputs = [
        "2023-02-29 10:00:00",
        "2024-13-01 10:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid_inputs += ["2024-03-10", "2024/03/10 10:00:00", None]
    check(parse_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_dates_hours_and_durations_ignore_session_time_zone(check):
    check(hour_key, {"2019-04-13 10:33:57": "2019041310"})
    dates = {
        "2024-03-10 00:00:00": date(2024, 3, 10),
        "1969-12-31 23:59:59": date(1969, 12, 31),
    }
    check(lambda text: utc_date(parse_time(text)), dates)
    check(
        lambda text: add_seconds(parse_time(text), 72 * 3600),
        {"2024-03-09 12:00:00": datetime(2024, 3, 12, 12)},
    )
    check(
        lambda _: format_processing_time(datetime(2024, 3, 9, 1, 2, 3)),
        {"": "2024-03-09 01:02:03"},
    )


def test_java_hash_works_on_utf16_code_units(check):
    check(
        java_hash,
        {
            "hello": 99162322,
            "polygenelubricants": -(2**31),
            "😀": 0xD83D * 31 + 0xDE00,
            "": 0,
        },
    )


def test_or_default_and_extract_delimited_part(check):
    check(or_default, {"x": "x", " ": " ", "": "-1", None: "-1"})
    third_part_cases = {
        "23_Food_Snacks_X": "Snacks",
        "23_Food": "-1",
        "1_2__4": "-1",
        None: "-1",
    }
    check(lambda text: extract_delimited_part(text, 3), third_part_cases)


def test_parse_object_accepts_only_a_single_complete_json_object(check):
    # Synthetic malformed payloads.
    malformed = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":tr',
        '{"a":1}}',
        '{"a":1}{}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ",{}",
        ",null",
        '],"x":[{}',
        "]} junk",
        ',{"x":',
    ]
    malformed += ["5", '""', *['{"a":1}' + suffix for suffix in suffixes]]
    malformed += [
        '{"a":1.10,' + member + "}"
        for member in ("1.10:1", '"b":01.10', '"b":+1', '"b":.5', '"b":1.', '"b')
    ]
    valid_cases = {
        "{}": [],
        ' {"a" : 1} ': [("a", "1")],
        '{"\\u0061":null}': [("a", None)],
        '{"a":{"b": 2}}': [("a", '{"b":2}')],
    }
    check(
        lambda text: parse_object(text, STRING_MAP_TYPE),
        valid_cases | dict.fromkeys(malformed),
    )
    check(
        lambda text: parse_object(text, string_struct_type("a")),
        {"{}": {"a": None}} | dict.fromkeys(malformed),
    )


def test_parse_object_preserves_unquoted_numbers_verbatim(check):
    values = [
        "1.10",
        "1.1",
        "29.95",
        "7",
        "-0",
        "0.00",
        "1E2",
        "25e-3",
        "99999999999999.99",
        "1.0049999999999999",
        "12345678.5",
        "[1.10,2]",
        '{"b":1.10,"c":"1.10"}',
    ]
    cases = {f'{{"q":"\\":1.10,\\\\", "a": {value} }}': value for value in values}
    quoted_value = '":1.10,\\'
    check(
        lambda text: parse_object(text, string_struct_type("a", "b")),
        {payload: {"a": value, "b": None} for payload, value in cases.items()},
    )
    check(
        lambda text: parse_object(text, STRING_MAP_TYPE),
        {
            payload: [("q", quoted_value), ("a", value)]
            for payload, value in cases.items()
        },
    )


def test_has_field_is_true_for_null_value(check):
    check(
        lambda text: has_field(F.from_json(text, STRING_MAP_TYPE), "a"),
        {'{"a":null}': True, "{}": False, None: False},
    )


def test_to_message_keeps_null_fields_and_quotes_numbers(check):
    check(
        lambda text: to_message(a=text, b=F.lit(2)),
        {None: '{"a":null,"b":"2"}', "x\n": '{"a":"x\\n","b":"2"}'},
    )


@pytest.mark.parametrize(
    ("interval", "inside"),
    [
        ("[10,100]", {"10", "50", "100"}),
        ("(10,100)", {"50"}),
        ("(-inf,10]", {"-5", "10"}),
        ("[100.01,+inf)", {"101"}),
    ],
)
def test_in_range(check, interval, inside):
    cases = {number: number in inside for number in ("-5", "10", "50", "100", "101")}
    check(lambda text: in_range(parse_amount(text), interval), cases)
