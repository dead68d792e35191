from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aquifold.functions import dates, measurements, numbers, projection, text
from tests.comparison import collect_rows


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a column expression on the given rows, preserving their order."""
    return lambda expression, schema, rows: [
        value for (value,) in collect_rows(frame(schema, rows).select(expression))
    ]


@pytest.fixture
def check(evaluate):
    """Return a helper that asserts an expression maps each input in ``cases`` to its expected value."""

    def check_cases(expression, schema, cases):
        assert dict(zip(cases, evaluate(expression, schema, cases))) == cases

    return check_cases


def test_parse_number_accepts_only_dot_decimal_notation_by_default(check):
    valid = {" 2.5 ": 2.5, "-1e3": -1000.0, "+.5": 0.5, "7.": 7.0, "007": 7.0}
    invalid = dict.fromkeys(
        ["0,5", "12 000", "NaN", "Infinity", "1d", "0x10", "", ".", "1\n", "<1", None]
    )
    check(numbers.parse_number("v"), "v string", valid | invalid)


def test_thousands_separators_and_decimal_commas_are_opt_in(check):
    cases = {
        "12 000": 12000.0,
        "1\u00a0234,5": 1234.5,
        "6\u202f789\u202f166": 6789166.0,
        "1,2,3": None,
    }
    check(
        numbers.parse_number("v", grouped=True, decimal_comma=True), "v string", cases
    )
    check(
        numbers.parse_integer("v"),
        "v string",
        {"120\u00a0000": 120000, "1.5": None, "<100": None, None: None},
    )


def test_format_decimal_omits_exponent_and_trailing_zeros(check):
    cases = {
        5.0: "5",
        100.0: "100",
        0.25: "0,25",
        -0.0: "0",
        -1e-7: "-0,0000001",
        1e21: "1" + "0" * 21,
        None: None,
    }
    check(
        numbers.format_decimal("v", ","),
        "v double",
        cases | {0.1 + 0.2: "0,3", 1234567.5: "1234567,5"},
    )


def test_format_decimal_keeps_fifteen_significant_digits(check):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 13) for _ in range(2000)] + [
        123456789012345678.0
    ]
    check(
        numbers.format_decimal("v"),
        "v double",
        {v: format(Decimal(f"{v:.15g}"), "f") for v in values},
    )


def test_two_sided_normal_tail_matches_erfc(evaluate):
    scores = [step / 20 for step in range(300)]
    expected = [math.erfc(z / math.sqrt(2)) for z in scores]
    assert evaluate(
        numbers.two_sided_normal_tail("z"), "z double", scores
    ) == pytest.approx(expected, rel=1e-11, abs=0)


def test_pad_code_pads_without_truncating(check):
    check(
        text.pad_code("v"),
        "v string",
        {"4178000": "04178000", "123456789": "123456789", None: None},
    )


def test_clean_code_strips_then_truncates(check):
    check(
        text.clean_code("v", strip="-", length=10),
        "v string",
        {"90000-X-0001/PZ": "90000X0001", None: None},
    )


def test_build_label_returns_null_if_any_field_is_null(check):
    check(
        text.build_label("Indice - {a} ({b})"),
        "a string, b int",
        {("x", 3): "Indice - x (3)", ("x", None): None},
    )


def test_sample_key_is_generated_only_when_code_is_null(check):
    day = date(2020, 1, 2)
    cases = {
        ("B1", "S", day): "B1",
        ("", "S", day): "",
        (None, "S", day): "S200102",
        (None, None, day): None,
    }
    check(
        text.sample_key("code", "{site}{day:yyMMdd}"),
        "code string, site string, day date",
        cases,
    )


def test_recode_keeps_or_nulls_unmapped_values(check):
    check(
        text.recode("v", {"VAN": "VAR"}),
        "v string",
        {"VAN": "VAR", "van": "van", None: None},
    )
    boolean_expr = text.recode("v", {"oui": True, "non": False}, keep_other=False)
    check(boolean_expr, "v string", {"oui": True, "non": False, "OUI": None})


def test_has_code_never_returns_null(evaluate):
    arrays = [["1", "2"], ["1", None], [], None]
    assert evaluate(text.has_code("v", "2"), "v array<string>", arrays) == [
        True,
        False,
        False,
        False,
    ]


def test_invalid_dates_and_timestamps_parse_to_null(check):
    days = {
        "29/02/2020": date(2020, 2, 29),
        "31/02/2020": None,
        "2020-02-01": None,
        "": None,
    }
    check(dates.parse_date("v", dates.DAY_FIRST), "v string", days)
    times = {
        "2019-12-31T23:30:00Z": datetime(2019, 12, 31, 23, 30),
        "2019-12-31T25:00:00Z": None,
        "inconnue": None,
    }
    check(dates.parse_timestamp("v"), "v string", times)


def test_calendar_keys(check):
    check(
        dates.month_end_key("v"),
        "v date",
        {date(2020, 2, 3): 20200229, date(2021, 12, 31): 20211231, None: None},
    )
    check(
        dates.date_parts("v")["month"],
        "v date",
        {date(2020, 2, 3): "02", date(2020, 11, 3): "11"},
    )


def test_overlap_days_with_season_window(check):
    window = dates.Season((6, 15), (9, 15)).window(F.lit(2020))
    cases = {
        (date(2020, 6, 1), date(2020, 6, 20)): 5,
        (date(2020, 6, 1), date(2020, 6, 15)): 0,
        (date(2020, 1, 1), date(2020, 12, 1)): 92,
        (date(2020, 5, 1), date(2020, 5, 10)): None,
        (date(2020, 7, 9), date(2020, 7, 1)): None,
        (date(2020, 7, 1), None): None,
    }
    check(dates.overlap_days("a", "b", window), "a date, b date", cases)


def test_decodes_censored_values(frame):
    cases = {
        "<100": (0.0, "9", 100.0),
        "<0,3": (0.0, "10", 0.3),
        "<5": (0.0, "10", None),
        "N.D.": (0.0, "2", None),
        "n.d.": (None, "1", None),
        " <1 ": (None, "1", None),
        None: (None, "0", None),
        "TRUE": (1.0, "1", None),
        "FALSE": (0.0, "1", None),
        "2.5": (2.5, "1", None),
    }
    df = frame("cell string", cases)
    assert collect_rows(
        df.withColumns(measurements.decode_censored("cell")).drop("cell")
    ) == list(cases.values())
    presence_df = df.withColumns(
        measurements.decode_censored("cell", presence_only=F.lit(True))
    )
    assert collect_rows(presence_df.where("cell = 'TRUE'")) == [
        ("TRUE", 1.0, "4", None)
    ]


def test_total_flora_rounds_half_to_even(check):
    check(
        measurements.total_flora("a", "b"),
        "a double, b double",
        {(50, 5): 2.0, (50, 7): 4.0, (None, 7): None},
    )


def test_any_above_uses_three_valued_logic(check):
    cases = {
        ("2", "<1"): True,
        ("1", "<1"): None,
        ("1", "0.3"): False,
        (None, "0.31"): True,
    }
    check(measurements.any_above({"a": 1, "b": 0.3}), "a string, b string", cases)


def test_bin_label_supports_right_and_left_closed_intervals(check):
    right_closed = {0: None, 5: "low", 5.1: "high", 16: "high", 17: None, None: None}
    check(
        measurements.bin_label("v", [0, 5, 16], ["low", "high"]),
        "v double",
        right_closed,
    )
    left_closed = {-1: None, 0: "low", 5: "high", 16: None}
    check(
        measurements.bin_label("v", [0, 5, 16], ["low", "high"], right=False),
        "v double",
        left_closed,
    )


def test_abundance_classes(check):
    bounds = [F.lit(bound) for bound in (2, 5, 10, 20, 40)]
    check(
        measurements.abundance_class("v", bounds),
        "v int",
        {0: None, 1: "", 2: "1", 39: "4", 40: "5", None: None},
    )


def test_to_lambert93_matches_reference_coordinates(frame):
    points_df = frame(
        "lon double, lat double", [(3, 46.5), (-1.68, 48.11), (-4.49, 48.39)]
    )
    expected = [(700000, 6600000), (351895.90, 6789166.41), (146341.35, 6836245.40)]
    actual = collect_rows(points_df.select(*projection.to_lambert93("lon", "lat")))
    assert actual == [pytest.approx(point, abs=0.005) for point in expected]


def test_projection_round_trip(frame):
    points = [
        (float(lon), float(lat))
        for lon in range(-10, 15, 2)
        for lat in range(38, 56, 2)
    ]
    df = frame("lon double, lat double", points).select(
        *projection.to_wgs84(*projection.to_lambert93("lon", "lat"))
    )
    assert collect_rows(df) == [pytest.approx(point, abs=1e-10) for point in points]


def test_reproject_rejects_unsupported_crs_and_incomplete_coordinates(frame):
    points_df = frame(
        "x double, y double, epsg int",
        [(1, 2, 2154), (1, None, 2154), (1, 2, 27572), (1, 2, None)],
    )
    reprojected_df = points_df.select(
        *projection.reproject("x", "y", "epsg", projection.LAMBERT_93)
    )
    assert collect_rows(reprojected_df) == [
        (1, 2),
        (None, None),
        (None, None),
        (None, None),
    ]
    with pytest.raises(ValueError, match="27572"):
        projection.reproject("x", "y", "epsg", 27572)
