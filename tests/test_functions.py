"""Tests for column expressions. All names and malformed values are synthetic."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS
from staylake.functions import clock, rentals
from staylake.functions.csv_text import CsvGrammar, strip_byte_order_mark
from staylake.functions.parsing import parse
from staylake.session import create_local_df
from tests.helpers import at, booking, deliveries

GRAMMAR = CsvGrammar()


@pytest.fixture
def assert_maps(spark) -> Callable:
    """Return a helper asserting that an expression maps each dict key (an input of the given type) to its value."""

    def assert_mapping(
        expression: Callable[[Column], Column], data_type: str, expected: dict
    ) -> None:
        input_df = create_local_df(
            spark, [(value,) for value in expected], {"value": data_type}
        )
        assert (
            dict(input_df.select("value", expression(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


CAST_CASES = {
    "bigint": {
        "7": 7,
        "+007": 7,
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999999999999999999999999": 2,
        "999999999999999999": 999_999_999_999_999_999,
        "-9223372036854775808.4": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "9223372036854775807.5",
                "1e3",
                " 1",
                "1\n",
                "1,000",
                "-",
                "٣",
            ]
        ),
    },
    "boolean": {
        "TRUE": True,
        "y": True,
        "On": True,
        "f": False,
        "0": False,
        "oFF": False,
        "2": None,
        "truee": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2026-02-29", "2026", "2026-3-4", "2026-03-04 10:00"]),
    },
    "timestamp_ntz": {
        "2026-03-04": at("03-04"),
        "2026-03-08 02:30:00": at("03-08 02:30"),
        "2026-03-04T10:00:00.5": at("03-04 10:00:00.5"),
        **dict.fromkeys(
            [
                "2026-03-04 24:00:00",
                "2026-03-04 10:00",
                "2026-03-04 10:00:00Z",
                "04/03/2026",
            ]
        ),
        "2026-03-04 10:00:00.1234567": None,
    },
}


@pytest.mark.parametrize("kind", CAST_CASES)
def test_parse_accepts_only_supported_formats(assert_maps, kind):
    assert_maps(
        lambda text: parse(text, kind), "string", {None: None, **CAST_CASES[kind]}
    )


def test_price_band_boundaries(assert_maps):
    bands = {
        -1: "low",
        99: "low",
        100: "medium",
        199: "medium",
        200: "high",
        None: "high",
    }
    assert_maps(rentals.price_band, "bigint", bands)


def test_response_band_boundaries(assert_maps):
    bands = {
        96: "Excellent",
        95: "Good",
        81: "Good",
        80: "Fair",
        61: "Fair",
        60: "Poor",
        None: "Poor",
    }
    assert_maps(rentals.response_band, "bigint", bands)


def test_total_is_null_if_any_component_is_null(spark):
    columns = ("nights_booked", "booking_amount", "cleaning_fee", "service_fee")
    rows = [
        booking("a", "03-04"),
        *(booking("b", "03-04", **{column: None}) for column in columns),
    ]
    result_df = deliveries(spark, BOOKINGS, *rows).select(
        rentals.booking_total(), rentals.is_total_missing()
    )
    assert result_df.collect() == [(230, False), *[(None, True)] * 4]


def test_name_normalization_is_correct_and_idempotent(assert_maps):
    names = {
        " Ab c": "_AB_C",
        "\tStraße\r\n": "STRASSE",
        "a\tb\xa0é": "A\tB\xa0É",
        " \t": "_",
        "": "",
        None: None,
    }
    assert_maps(rentals.normalize_name, "string", names)
    assert_maps(
        rentals.normalize_name, "string", {name: name for name in names.values()}
    )


def test_status_ignores_only_case_and_surrounding_spaces(spark):
    statuses = {
        " Confirmed ": True,
        "CONFIRMED": True,
        "confirmed\t": False,
        "unconfirmed": False,
        None: None,
    }
    df = deliveries(
        spark,
        BOOKINGS,
        *(booking("a", "03-04", booking_status=status) for status in statuses),
    )
    assert (
        dict(
            df.select("booking_status", rentals.has_status(rentals.CONFIRMED)).collect()
        )
        == statuses
    )


def test_time_functions_use_wall_clock_time_across_dst_gap(assert_maps):
    before_gap = at("03-08 01:59:59.999999")
    gap_start = at("03-08 02:00")
    in_gap = at("03-08 02:30")
    assert_maps(
        clock.hour_of,
        "timestamp_ntz",
        {before_gap: at("03-08 01:00"), gap_start: gap_start, in_gap: gap_start},
    )
    assert_maps(
        clock.hour_from,
        "timestamp_ntz",
        {before_gap: gap_start, gap_start: gap_start, in_gap: at("03-08 03:00")},
    )
    assert_maps(
        clock.hour_after,
        "timestamp_ntz",
        {before_gap: gap_start, gap_start: at("03-08 03:00")},
    )
    midnight = clock.timestamp_literal(at("03-08"))
    elapsed = {at("03-08 04:00:00.000001"): Decimal("14400.000001")}
    assert_maps(
        lambda end: clock.seconds_between(midnight, end), "timestamp_ntz", elapsed
    )


def test_timestamp_text_always_has_six_fractional_digits(assert_maps):
    timestamps = [
        at("03-08 02:30"),
        at("03-04 10:00:00.5"),
        at("03-04 10:00:00.000001"),
        datetime.min,
        datetime.max,
    ]
    expected = {
        timestamp: timestamp.isoformat(" ", "microseconds") for timestamp in timestamps
    }
    assert_maps(clock.timestamp_text, "timestamp_ntz", {None: None, **expected})


def test_to_utc_ignores_session_time_zone(assert_maps):
    expected = {1_500_000: datetime(1970, 1, 1, 0, 0, 1, 500_000)}
    assert_maps(
        lambda micros: clock.to_utc(F.timestamp_micros(micros)), "bigint", expected
    )


def test_only_leading_quote_opens_quoted_field(assert_maps):
    open_lines = ['1,"two', '1, \t"', '"a",b,"say ""hi""', '5" nail,"two']
    closed_lines = ["1,two", '1,"a,b",c', '1,5" nail', '1,""', '"a,""b"']
    expected = dict.fromkeys(open_lines, True) | dict.fromkeys(closed_lines, False)
    assert_maps(GRAMMAR.ends_inside_quotes, "string", expected)


def test_text_is_split_into_records_and_fields(assert_maps):
    records = {
        "": [],
        " \r\n\n": [],
        "a\n\n,\r\nb": ["a", ",\r", "b"],
        '1,"x\n\ny"\n2\n ': ['1,"x\n\ny"', "2"],
    }
    assert_maps(GRAMMAR.split_records, "string", records)
    fields = {
        "a,,b,": ["a", "", "b", ""],
        " a b\t,c\r": ["a b", "c"],
        ' " a,""b""" ,""': [' a,"b"', ""],
    }
    assert_maps(GRAMMAR.split_fields, "string", fields)


def test_chunks_contain_fixed_number_of_complete_records(assert_maps):
    def split_into_record_chunks(text: Column) -> Column:
        return F.transform(
            GRAMMAR.split_pieces(strip_byte_order_mark(text), 2), GRAMMAR.split_records
        )

    expected = {
        '\ufeff\nh\n"1\n"\n\n2\n3\n4\n': [["h", '"1\n"'], ["2", "3"], ["4"]],
        "\ufeff": [],
    }
    assert_maps(split_into_record_chunks, "string", expected)
