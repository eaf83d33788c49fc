from datetime import date, datetime

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from footfall.functions import envelopes, periods
from footfall.functions.calendar import calendar_attributes, is_us_holiday
from footfall.functions.devices import device_type
from footfall.functions.periods import Period
from footfall.functions.text import blank_to_null
from footfall.functions.users import user_id, user_type
from footfall.operators.spines import date_spine
from tests.helpers import make_df, rows, settings, to_tuples


def evaluate_expressions(spark, schema, cases, *expressions):
    """Return one tuple per test case: its inputs followed by the expression results."""
    inputs = make_df(spark, schema, [case[: -len(expressions)] for case in cases])
    return to_tuples(inputs.select("*", *expressions).toArrow())


def test_device_type(spark):
    cases = [
        ("Chrome", "Windows", "desktop"),
        ("Mobile Safari", "iOS", "mobile"),
        ("Chrome", "\tANDROID ", "mobile"),
        ("Chrome", "Android 10", "desktop"),
        ("Safari", "iOS", "desktop"),
        ("IE Mobile", "Windows Phone", "unknown"),
        ("Mobile Safari", None, "mobile"),
        (None, "Android", "mobile"),
        ("Chrome", " ", "unknown"),
        (None, None, "unknown"),
    ]
    assert (
        evaluate_expressions(spark, "browser string, os string", cases, device_type())
        == cases
    )


def test_user_id_and_type(spark):
    cases = [
        ("101", "101", "Authenticated"),
        ("a007b9", "007", "Authenticated"),
        ("-12.5", "12", "Authenticated"),
        ("9" * 40, "9" * 40, "Authenticated"),
        ("000", "000", "Unauthenticated"),
        ("u٣٤", "٣٤", "Unauthenticated"),
        ("guest", None, "Unauthenticated"),
        (None, None, "Unauthenticated"),
    ]
    assert (
        evaluate_expressions(
            spark, "ha_user_id string", cases, user_id(), user_type(user_id())
        )
        == cases
    )


def test_only_empty_or_whitespace_text_becomes_null(spark):
    cases = [
        ("", None),
        (" \t\n \u3000", None),
        (None, None),
        (" a ", " a "),
        ("\na", "\na"),
    ]
    assert (
        evaluate_expressions(spark, "text string", cases, blank_to_null("text"))
        == cases
    )


def test_holidays_match_pandas_federal_calendar(spark):
    start, end = date(1980, 1, 1), date(2060, 12, 31)
    holidays = rows(date_spine(spark, start, end).where(is_us_holiday("date")))
    assert holidays == [
        (day.date(),) for day in USFederalHolidayCalendar().holidays(start, end)
    ]


def test_calendar_attributes(spark):
    cases = [
        (date(2020, 10, 22), "October", False, 2020, "2020Q4", "Thursday"),
        (date(2021, 12, 31), "December", True, 2021, "2021Q4", "Friday"),
        (None,) * 6,
    ]
    assert (
        evaluate_expressions(
            spark, "date date", cases, *calendar_attributes("date").values()
        )
        == cases
    )


def test_slices_ignore_dst_gap_in_session_time_zone(spark):
    cases = [
        (
            datetime(2022, 3, 13, 2, 59, 59, 999_999),
            "2022-03-13 02:55:00::2022-03-13 03:00:00",
            "20220313T025500_20220313T030000",
        )
    ]
    start = periods.slice_start(F.col("time"))
    end = periods.slice_end(start)
    expressions = periods.format_timeperiod(start, end), periods.batch_id(start, end)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate_expressions(spark, "time timestamp_ntz", cases, *expressions)
            == cases
        )


def test_period_accepts_unpadded_and_reversed_bounds():
    period = Period.parse("2020-10-22 0:5:0::2020-1-2 00:00:00")
    assert period == Period(datetime(2020, 10, 22, 0, 5), datetime(2020, 1, 2))


@pytest.mark.parametrize(
    "timeperiod",
    [
        "2020-10-22 00:00:00",
        "2020-10-22::2020-10-23",
        "2020-02-30 00:00:00::2020-03-01 00:00:00",
        "2020-10-22 00:00:00 ::2020-10-23 00:00:00",
        "2020-10-22 00:00:00::2020-10-23 00:00:00.5",
        "2020-10-22 00:00:00::2020-10-23 00:00:00::",
    ],
)
def test_period_rejects_malformed_ranges(timeperiod):
    with pytest.raises(ValueError):
        Period.parse(timeperiod)


def test_job_period_allows_open_bounds_and_rejects_reversed_bounds():
    assert Period.of_job(None, None) == Period()
    with pytest.raises(ValueError, match="lies after"):
        Period.of_job("2020-10-23 00:00:00", "2020-10-22 00:00:00")


def test_accepts_only_a_single_strict_json_object(spark):
    # The malformed documents are synthetic test data.
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"end_of_list": 1}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{"a": 1,}',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        '{"a": 1',
    ]
    cases = [(text, text in valid) for text in valid + invalid]
    text = F.col("text")
    assert (
        evaluate_expressions(
            spark, "text string", cases, envelopes.is_json_object(text)
        )
        == cases
    )
    is_parsed = envelopes.parse_envelope(text).isNotNull()
    assert evaluate_expressions(spark, "text string", cases, is_parsed) == cases


def test_preserves_json_text_of_non_string_values(spark):
    values = [
        "123",
        "12345678.0",
        "1.50",
        "-0",
        "1e3",
        "1" + "0" * 40,
        "true",
        '{"a":[1,2]}',
    ]
    cases = [
        (f'{{"properties": {{"ha_user_id" : {value}}}}}', value) for value in values
    ]
    cases += [
        (f'{{"properties": {{"ha_user_id": {invalid}}}}}', None)
        for invalid in ("012", "1.")
    ]
    parsed = envelopes.parse_envelope(F.col("text")).properties.ha_user_id
    assert evaluate_expressions(spark, "text string", cases, parsed) == cases


def test_preserves_numeric_literals_in_nested_values_and_under_escaped_keys(spark):
    fields = [
        ('"os":{"os":10,"v":10}', '{"os":10,"v":10}'),
        ('"os":{"os":1.0,"v":[1e400,-0]}', '{"os":1.0,"v":[1e400,-0]}'),
        ('"os":[12345678.0]', "[12345678.0]"),
        ('"\\u006fs":12345678.0', "12345678.0"),
        ('"os":"\\"os\\":1.50,","browser":2.50', '"os":1.50,'),
        ('"os":["1.0]",1.0]', '["1.0]",1.0]'),
        ('1.0:"a","os":1.0', None),
        ('"os":01.0', None),
    ]
    cases = [(f'{{"properties":{{{field}}}}}', value) for field, value in fields]
    parsed = envelopes.parse_envelope(F.col("text")).properties.os
    assert evaluate_expressions(spark, "text string", cases, parsed) == cases
    list_cases = [(f'{{"data":[7.0,{text}]}}', value) for text, value in cases]
    second_item_os = F.get(
        envelopes.parse_envelope_list(F.col("text")), 1
    ).properties.os
    assert (
        evaluate_expressions(spark, "text string", list_cases, second_item_os)
        == list_cases
    )


def test_rejects_injected_end_of_list_sentinel(spark):
    # The malformed document is synthetic test data.
    cases = [('{"event":"a"},{"end_of_list":""}]} junk', False, None)]
    checks = envelopes.is_json_object(F.col("text")), envelopes.parse_envelope(
        F.col("text")
    )
    assert evaluate_expressions(spark, "text string", cases, *checks) == cases


def test_double_encoded_envelope_parses_as_null(spark):
    items = '[{"event":"a"},"{\\"event\\":\\"b\\"}",[{"event":"c"}],"",null,1.50]'
    event_names = envelopes.parse_envelope_list(F.col("text")).event
    cases = [(f'{{"data":{items}}}', ["a", None, None, None, None, None])]
    assert evaluate_expressions(spark, "text string", cases, event_names) == cases

    expected_texts = [
        '{"event":"a"}',
        '"{\\"event\\":\\"b\\"}"',
        '[{"event":"c"}]',
        '""',
        None,
        "1.50",
    ]
    cases = [(items, expected_texts), ('[],"more":[]', None)]
    parsed_texts = envelopes.parse_envelope_texts(F.col("text"))
    assert evaluate_expressions(spark, "text string", cases, parsed_texts) == cases
