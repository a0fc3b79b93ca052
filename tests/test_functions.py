"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

from noonhouse.functions.calendar import (
    FIRST_RUN,
    date_key,
    month_start,
    months_between,
    next_run_timestamp,
    seconds_between,
)
from noonhouse.functions.codes import decode_date, decode_datetime
from noonhouse.functions.identifiers import binary_to_uuid, uuid_to_binary
from noonhouse.functions.measures import discount_amount, gross_amount, net_amount
from noonhouse.functions.text import (
    clean_label,
    clean_name,
    normalize_email,
    normalize_phone,
)
from tests.builders import at, make_df


def check(spark, ddl: str, expression, cases: dict) -> None:
    """Assert ``expression`` matches ``cases``, a map of input value or tuple to expected result."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    actual = [row[0] for row in make_df(spark, ddl, rows).select(expression).collect()]
    assert dict(zip(cases, actual)) == cases


def test_timestamp_at_exactly_noon_maps_to_next_run(spark):
    cases = {
        "2015-03-12 11:59:59.999999": at("2015-03-12 12:00"),
        "2015-03-12 12:00": at("2015-03-13 12:00"),
        "2015-03-07 23:30": at("2015-03-08 12:00"),
        "2015-11-01 11:30": at("2015-11-01 12:00"),
        "1969-12-31 11:00": at("1969-12-31 12:00"),
    }
    check(spark, "ts timestamp_ntz", next_run_timestamp("ts"), cases)


def test_timestamp_before_first_run_maps_to_first_run(spark):
    cases = {"2013-01-01": FIRST_RUN, "2015-03-12 12:00": at("2015-03-13 12:00")}
    check(spark, "ts timestamp_ntz", next_run_timestamp("ts", FIRST_RUN), cases)


def test_calendar_functions_are_unaffected_by_dst_gap(spark):
    dst_gap_ts = "2015-03-08 02:30:00.000001"
    ddl = "ts timestamp_ntz"
    check(spark, ddl, date_key("ts"), {dst_gap_ts: 20150308})
    check(spark, ddl, month_start("ts"), {dst_gap_ts: date(2015, 3, 1)})
    cases = {(dst_gap_ts, "2015-03-08 03:30"): Decimal("3599.999999")}
    check(spark, "a timestamp_ntz, b timestamp_ntz", seconds_between("a", "b"), cases)


def test_months_between_counts_calendar_months(spark):
    cases = {("2015-12-31", "2016-01-01"): 1, ("2015-01-01", "2015-01-31"): 0}
    check(spark, "a timestamp_ntz, b timestamp_ntz", months_between("a", "b"), cases)


def test_decode_date_parses_valid_codes_and_returns_null_otherwise(spark):
    valid = {
        20160229: date(2016, 2, 29),
        19000101: date(1900, 1, 1),
        99991231: date.max,
    }
    invalid = [20150229, 20151332, 20150100, 18991231, 100000101, 0, -20150312, None]
    check(spark, "code int", decode_date("code"), valid | dict.fromkeys(invalid))


def test_decode_datetime_parses_time_codes_without_leading_zeros(spark):
    valid = {0: "00:00", 500: "00:05", 120000: "12:00", 235959: "23:59:59"}
    cases = {(20150312, code): at(f"2015-03-12 {time}") for code, time in valid.items()}
    cases |= {
        (20150312, code): None for code in (60, 6000, 240000, -1, 2**31 - 1, None)
    }
    check(spark, "day int, time int", decode_datetime("day", "time"), cases)


def test_uuid_binary_round_trip(spark):
    canonical = "0123abcd-4567-89ef-0123-456789abcdef"
    hex_digits = canonical.replace("-", "")
    malformed = [
        f"{{{canonical}}}",
        canonical.replace("-", "", 1),
        f"{canonical}\n",
        hex_digits[1:],
        f"g{hex_digits[1:]}",
    ]
    cases = dict.fromkeys(
        [canonical, f" {canonical.upper()} ", hex_digits], canonical
    ) | dict.fromkeys(malformed)
    check(spark, "uid string", binary_to_uuid(uuid_to_binary("uid")), cases)
    check(
        spark,
        "uid string",
        uuid_to_binary("uid"),
        {canonical: bytes.fromhex(hex_digits)},
    )
    check(
        spark, "uid binary", binary_to_uuid("uid"), {bytes(15): None, bytes(17): None}
    )


def test_amounts_are_exact_at_type_limits(spark):
    ddl = "quantity int, unit_price decimal(10,2), discount_rate decimal(3,2)"
    boundary_values = (-(2**31), "99999999.99", "-9.99")
    cases = {
        (3, "0.33", "0.15"): Decimal("0.8415"),
        (3, "0.33", None): Decimal("0.99"),
        (None, "0.33", "0"): None,
        boundary_values: -(2**31) * Decimal("99999999.99") * Decimal("10.99"),
    }
    check(spark, ddl, net_amount(), cases)
    check(spark, ddl, gross_amount() - discount_amount(), cases)


def test_text_cleaning_trims_only_ascii_spaces(spark):
    missing = dict.fromkeys([None, "", "  "], "UNKNOWN")
    check(
        spark,
        "t string",
        clean_label("t"),
        missing | {" été ": "ÉTÉ", "\ta\xa0": "\tA\xa0"},
    )
    check(spark, "t string", clean_name("t"), missing | {" Été ": "Été"})


def test_normalizes_email_and_phone(spark):
    # The contact details are synthetic.
    check(
        spark,
        "t string",
        normalize_email("t"),
        {" A@X.example ": "a@x.example", " ": None},
    )
    check(spark, "t string", normalize_phone("t"), {"+1 (0) 2-٣": "102", "n/a": None})
