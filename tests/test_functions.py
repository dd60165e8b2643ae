"""Tests that compare column expressions with Python's dates, rounding and parsers. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, reverse, struct, transform

from playtally.functions import clock, money, parsing, periods
from tests.support import parse_timestamp

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)
texts = st.text(
    st.one_of(st.sampled_from('",\\~ \n{}[]:'), st.characters(codec="utf-8")),
    max_size=8,
)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | texts
)
json_objects = st.dictionaries(
    texts,
    scalars
    | st.lists(scalars, max_size=2)
    | st.dictionaries(texts, scalars, max_size=2),
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_period_keys_match_strftime_over_four_decades(spark):
    days = [date(1990, 1, 1) + timedelta(days=offset) for offset in range(15_000)]
    for grain, pattern in zip(periods.GRAINS, ["%Y-%m-%d", "%Y-%W", "%Y-%m"]):
        keys = evaluate_expression(
            spark,
            lambda day: array(grain.key(day), grain.key(grain.start(day))),
            days,
            "date",
        )
        assert keys == [[day.strftime(pattern)] * 2 for day in days]


def test_week_key_is_null_for_null_date(spark):
    assert evaluate_expression(spark, periods.week_key, [None], "date") == [None]


def test_month_name_returns_invalid_keys_unchanged(spark):
    invalid_keys = [
        "2025",
        "2025-xx",
        "2025-01-02",
        "2025-00",
        "2025-13",
        "2025-99999999999",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, periods.month_name, ["2025-01", "2024-12", *invalid_keys]
    ) == ["Jan", "Dec", *invalid_keys]


def test_seasons_are_numbered_from_launch_date(spark):
    days = [
        date(2024, 11, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 3, 1),
        date(2025, 3, 2),
    ]
    assert evaluate_expression(spark, periods.season_of, days, "date") == [
        -1,
        0,
        1,
        1,
        2,
    ]


def test_clock_functions_ignore_session_time_zone_dst_gap(spark):
    def hour_start_and_seconds(timestamp):
        return struct(
            clock.hour_start(timestamp),
            clock.seconds_between(clock.day_start(timestamp), timestamp),
        )

    in_dst_gap = [parse_timestamp("2025-03-09 02:30:00.5")]
    assert evaluate_expression(
        spark, hour_start_and_seconds, in_dst_gap, "timestamp_ntz"
    ) == [(parse_timestamp("2025-03-09 02:00"), 9000)]


def test_seconds_between_floors_negative_intervals(spark):
    def seconds_to_day_start(timestamp):
        return clock.seconds_between(timestamp, clock.day_start(timestamp))

    assert evaluate_expression(
        spark,
        seconds_to_day_start,
        [parse_timestamp("2025-01-01 00:00:00.000001")],
        "timestamp_ntz",
    ) == [-1]


def test_zone_hours_is_null_for_invalid_labels(spark):
    invalid_labels = [
        "UTC+15",
        "utc+1",
        "UTC+5:30",
        " UTC-3",
        "UTC+1\n",
        "UTC",
        "UTC+001",
        "UTC+٣",
        "",
        None,
    ]
    hours = evaluate_expression(
        spark, clock.zone_hours, ["UTC-8", "UTC+14", "UTC+05", *invalid_labels]
    )
    assert hours == [-8, 14, 5] + [None] * len(invalid_labels)


def test_cents_round_half_to_even(spark):
    prices = [step / 1000 for step in range(0, 50_000, 5)]
    assert evaluate_expression(spark, money.cents, prices, "double") == [
        round(price * 100) for price in prices
    ]


def test_parses_only_valid_utc_timestamps(spark):
    invalid_timestamps = [
        "2025-03-04T18:30:00+09:00",
        "2025-03-04 18:30:00",
        "2025-03-04T18:30:00.5Z",
        "2025-03-04T18:30:00Z\n",
        "2025-02-30T10:00:00Z",
        "2025-03-04T24:00:00",
        "0000-01-01T00:00:00",
        "soon",
    ]
    timestamps = ["2025-03-04T18:30:00Z", "2025-03-04T18:30:00", *invalid_timestamps]
    parsed = evaluate_expression(
        spark, lambda text: parsing.parse_text(text, "timestamp_ntz"), timestamps
    )
    assert parsed == [parse_timestamp("2025-03-04 18:30")] * 2 + [None] * len(
        invalid_timestamps
    )


def test_parses_only_plain_64_bit_integers(spark):
    numbers = [
        "007",
        str(-(2**63)),
        str(2**63),
        " 1",
        "1\n",
        "1.0",
        ".0",
        "1e3",
        "",
        "-",
        "1 1",
        "0x10",
        "1L",
    ]
    assert (
        evaluate_expression(
            spark, lambda text: parsing.parse_text(text, "bigint"), numbers
        )
        == [7, -(2**63)] + [None] * 11
    )


def csv_texts(line):
    return transform(
        parsing.split_csv_line(line, 3),
        lambda field: parsing.parse_csv_field(field, "string"),
    )


@few_examples
@given(st.lists(st.tuples(texts, texts, texts), min_size=20, max_size=40))
def test_csv_parser_round_trips_python_csv_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate_expression(spark, csv_texts, map(to_csv_line, records)) == [
        [field or None for field in row] for row in records
    ]


def test_malformed_csv_lines_parse_to_null(spark):
    lines = [None, "", "a,b", "a,b,c,d", 'a,b,"c', 'a,"b,c', 'a,b,"c""', 'a,"b"x,c']
    assert evaluate_expression(spark, csv_texts, lines) == [None] * len(lines)


def json_kinds(text):
    def key_and_type(member):
        return array(
            parsing.parse_json_string(member["key"]), parsing.json_type(member["value"])
        )

    return reverse(transform(parsing.parse_json_members(text), key_and_type))


@few_examples
@given(st.lists(json_objects, min_size=5, max_size=10), st.booleans())
def test_json_parser_accepts_valid_objects_and_rejects_truncated_or_trailing_data(
    spark, objects, ascii_only
):
    json_types = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
    }
    valid = [json.dumps(document, ensure_ascii=ascii_only) for document in objects]
    truncated = [text[:length] for text in valid for length in range(len(text))]
    with_trailing_data = [
        text + suffix for text in valid for suffix in ("]", ",{}", ',{"":0}]', " x")
    ]
    expected = [
        [
            [key, json_types.get(type(value), "object")]
            for key, value in document.items()
        ]
        for document in objects
    ]
    assert evaluate_expression(
        spark, json_kinds, valid + truncated + with_trailing_data
    ) == expected + [None] * len(truncated + with_trailing_data)


def test_parses_very_long_values_without_truncation(spark):
    long_text = 'quote " and backslash \\ ' * 50_000

    def parse_note(text):
        return parsing.parse_json_value(
            parsing.get_json_member(parsing.parse_json_members(text), "note")["value"],
            "string",
        )

    line = json.dumps({"note": long_text})
    assert evaluate_expression(spark, parse_note, [line, line[:-2]]) == [
        long_text,
        None,
    ]
    quoted = '"' + long_text.replace('"', '""') + '"'
    assert evaluate_expression(spark, csv_texts, [f"a,{quoted},c"]) == [
        ["a", long_text, "c"]
    ]
