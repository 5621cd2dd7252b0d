import base64
import hashlib
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from weirhouse.functions import parsing, text, times
from weirhouse.functions.decimals import decimal_from_base64


@pytest.fixture
def check(table):
    """Assert that an expression maps each input to its expected value."""

    def assert_results(expression, cases, input_type="string"):
        input_df = table([[value] for value in cases], f"value {input_type}")
        assert (
            dict(input_df.select("value", expression(F.col("value"))).collect())
            == cases
        )

    return assert_results


def test_parse_date_requires_exact_format_and_valid_date(check):
    invalid = [
        "2023-02-29",
        "2024-7-01",
        "2024-07-01 ",
        "2024-07-01\n",
        "0000-01-01",
        "2024",
        None,
    ]
    check(
        parsing.parse_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    )


def test_parse_leading_date_accepts_space_or_t_separator(check):
    valid = dict.fromkeys(
        ["2024-01-02", "2024-01-02 late", "2024-01-02T"], date(2024, 1, 2)
    )
    check(
        parsing.parse_leading_date,
        {**valid, "2024-01-023": None, "2024-02-30 10:00": None},
    )


def test_parse_month_requires_exact_format_and_valid_month(check):
    invalid = dict.fromkeys(["13/2016", "1/2016", "00/2016", "01/2016 ", "01/0000"])
    check(parsing.parse_month, {"12/2016": date(2016, 12, 1), **invalid})


def test_parse_time_requires_exact_format_and_valid_timestamp(check):
    invalid = [
        "2024-07-01 24:00:00",
        "2024-07-01 10:00:60",
        "2024-07-01T10:00:00",
        "2024-07-01",
    ]
    dst_gap_cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(parsing.parse_time, {**dst_gap_cases, **dict.fromkeys(invalid)})


def test_parse_local_time_ignores_z_suffix(check):
    cases = {
        "2024-07-01T07:30:00Z": datetime(2024, 7, 1, 7, 30),
        "unknown": None,
        "2024": None,
    }
    check(parsing.parse_local_time, cases)


def test_parse_decimal_rounds_half_up_and_returns_null_for_invalid_input(check):
    valid = {
        " +300.005 ": Decimal("300.01"),
        "-0.005": Decimal("-0.01"),
        "007": Decimal(7),
    }
    invalid = dict.fromkeys(["12,50", "1e2", ".5", "5.", "\t5", "n/a", "", "999.995"])
    check(partial(parsing.parse_decimal, precision=5, scale=2), {**valid, **invalid})


def test_parse_whole_number_truncates_toward_zero(check):
    cases = {
        "12.9": 12,
        "-12.9": -12,
        " 026000 ": 26000,
        "9223372036854775808": None,
        "x": None,
    }
    check(parsing.parse_whole_number, cases)


def test_comma_separated_field_extraction_and_normalized_hash(check):
    check(
        partial(text.comma_piece, index=1),
        {"A, B, C": "B", "A,": "", "A": None, "A,\tB": "\tB"},
    )
    check(text.normalized_hash, {" ÖST\t ": hashlib.md5("öst\t".encode()).hexdigest()})


def test_instants_truncate_toward_zero_and_use_utc_dates(check):
    def to_seconds_and_date(epoch_ms):
        instant = times.epoch_to_instant(epoch_ms, times.MILLIS)
        return F.struct(F.unix_seconds(instant), times.utc_date(instant))

    cases = {
        1_719_792_000_999: (1_719_792_000, date(2024, 7, 1)),
        -1_500: (-1, date(1969, 12, 31)),
        -999: (0, date(1970, 1, 1)),
        2**63 - 1: (None, None),
    }
    check(to_seconds_and_date, cases, "bigint")


def test_epochs_outside_calendar_range_round_trip(check):
    def round_trip(epoch_ms):
        instant_ms = F.unix_millis(times.epoch_to_instant(epoch_ms, times.MILLIS))
        timestamp = times.epoch_to_wall_clock(epoch_ms, times.MILLIS)
        return F.struct(instant_ms, times.wall_clock_to_epoch(timestamp, times.MILLIS))

    check(
        round_trip, {epoch: (epoch, epoch) for epoch in (10**15, -(10**15))}, "bigint"
    )


def test_timestamp_ntz_epoch_conversions_preserve_microseconds(check):
    timestamps = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_999),
        1_710_037_800_000_005: datetime(2024, 3, 10, 2, 30, 0, 5),
    }
    check(
        partial(times.epoch_to_wall_clock, per_second=times.MICROS),
        timestamps,
        "bigint",
    )
    epochs = {timestamp: epoch for epoch, timestamp in timestamps.items()}
    check(
        partial(times.wall_clock_to_epoch, per_second=times.MICROS),
        epochs,
        "timestamp_ntz",
    )


def test_timestamp_ntz_truncation_rounds_down_before_1970(check):
    timestamp = datetime(1969, 12, 31, 23, 59, 58, 500_000)
    check(times.hour_start, {timestamp: datetime(1969, 12, 31, 23)}, "timestamp_ntz")
    check(
        times.second_start,
        {timestamp: timestamp.replace(microsecond=0)},
        "timestamp_ntz",
    )


def test_date_literals_support_full_date_range(check):
    cases = {date.min: True, date(1582, 10, 10): True, date(2024, 7, 1): False}
    check(partial(times.is_among, days=[date.min, date(1582, 10, 10)]), cases, "date")


def test_decimal_from_base64_supports_any_byte_length(check):
    cases = {"MDk=": Decimal("123.45"), "z8c=": Decimal("-123.45")}
    for cents in (
        0,
        -1,
        128,
        -129,
        10**10 - 1,
        1 - 10**10,
        10**10,
        2**63,
        -(2**64),
        2**64 + 5,
    ):
        min_length = cents.bit_length() // 8 + 1
        for length in (min_length, min_length + 1, 20):
            encoded = base64.b64encode(cents.to_bytes(length, signed=True)).decode()
            cases[encoded] = Decimal(cents) / 100 if abs(cents) < 10**10 else None
    invalid = dict.fromkeys(["", "MDk", "M===", "MD k", "####", None])
    check(partial(decimal_from_base64, precision=10, scale=2), {**cases, **invalid})
