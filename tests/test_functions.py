"""Test row-level SQL expressions against Python's exact arithmetic and datetime handling."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from fractions import Fraction

import pyarrow as pa
import pytest

from pileon.errors import SettingsError
from pileon.functions import numbers, text, times
from pileon.functions.engagement import reaches_share
from pileon.functions.sql import literal
from tests.conftest import session_options
from tests.rows import INF, RUN_TIME


def evaluate(spark, expression: str, **columns: list) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .selectExpr(f"{expression} AS value")
        .toArrow()["value"]
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_infinity_or_nan(spark, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            numbers.divide("a", "b"),
            a=[0, 1, 3, -3, None, 1],
            b=[0, 4, 0, 0, 0, None],
        )
    assert math.isnan(actual[0])
    assert actual[1:] == [0.25, INF, -INF, None, None]


def test_follower_share_threshold_is_inclusive_and_null_when_undefined(spark):
    actual = evaluate(
        spark,
        reaches_share("n", 0.0001),
        n=[1, 1, 1, 0, 1],
        followers_count=[10_000, 10_001, 0, 0, None],
    )
    assert actual == [True, False, True, None, None]


@pytest.mark.parametrize("decimals", [2, 3])
def test_decimal_formatting_matches_python(spark, decimals):
    rng = random.Random(0)
    ties = [n / 2000 for n in range(4000)] + [n / 16 + 2**40 for n in range(16)]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, INF)
    ]
    other_values = [rng.uniform(0, 10 ** rng.randint(-8, 18)) for _ in range(2000)] + [
        5e-324,
        9e18,
        1e19,
        INF,
    ]
    other_values += [
        math.ldexp(mantissa, exponent)
        for exponent in (63, 64, 70, 71, 500, 1023)
        for mantissa in (1, 1.1, 2 - 2**-52)
    ]
    values = [
        sign * value for value in ties + near_ties + other_values for sign in (1, -1)
    ]
    expected = [f"{value:.{decimals}f}".replace("inf", "Inf") for value in values]
    assert evaluate(spark, numbers.format_decimal("x", decimals), x=values) == expected


@pytest.mark.parametrize("decimals", [0, 1, 5])
def test_rounded_quotients_are_exact(spark, decimals):
    pairs = [
        (a, b)
        for a in (*range(-30, 30), 2**62 + 1)
        for b in (-200_000, 200_000, 400_000, 2**61)
    ]
    pairs += [(a, b) for a in range(-30, 30) for b in (-2, 2, 3, 20, 40_000)]
    numerators, denominators = map(list, zip(*pairs))
    actual = evaluate(
        spark,
        numbers.rounded_quotient("a", "b", decimals),
        a=numerators,
        b=denominators,
    )
    assert actual == pytest.approx(
        [float(round(Fraction(a, b), decimals)) for a, b in pairs], rel=1e-15
    )


_TIMESTAMPS = [
    start + timedelta(minutes=37 * step, microseconds=999_999)
    for start in (
        datetime(1969, 12, 31, tzinfo=UTC),
        datetime(2023, 9, 30, tzinfo=UTC),
        RUN_TIME - timedelta(days=1),
    )
    for step in range(80)
]


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [*_TIMESTAMPS, None]
    expected_display = [
        timestamp.strftime("%I:%M %p, %m/%d/%Y") for timestamp in _TIMESTAMPS
    ]
    assert evaluate(spark, times.format_display_time("t"), t=timestamps) == [
        *expected_display,
        "NA",
    ]
    expected_iso = [
        timestamp.strftime("%Y-%m-%dT%H:%M:%SZ") for timestamp in _TIMESTAMPS
    ]
    assert evaluate(spark, times.format_iso_time("t"), t=timestamps) == [
        *expected_iso,
        None,
    ]


@pytest.mark.parametrize("unit", times.TIME_UNITS)
def test_time_parts_and_truncation_use_utc(spark, unit):
    field_minimums = {
        "month": 1,
        "day": 1,
        "hour": 0,
        "minute": 0,
        "second": 0,
        "microsecond": 0,
    }
    reset_fields = dict(list(field_minimums.items())[times.TIME_UNITS.index(unit) :])
    assert evaluate(spark, times.time_part("t", unit), t=_TIMESTAMPS) == [
        getattr(t, unit) for t in _TIMESTAMPS
    ]
    assert evaluate(spark, times.truncate_time("t", unit), t=_TIMESTAMPS) == [
        t.replace(**reset_fields) for t in _TIMESTAMPS
    ]


def test_unknown_time_unit_raises():
    with pytest.raises(SettingsError, match="fortnight"):
        times.truncate_time("t", "fortnight")


def test_next_daily_run_includes_exact_run_time(spark):
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    actual = evaluate(
        spark,
        times.next_daily_run("t", RUN_TIME),
        t=[
            RUN_TIME,
            RUN_TIME + microsecond,
            RUN_TIME - day,
            RUN_TIME - day + microsecond,
        ],
    )
    assert actual == [RUN_TIME, RUN_TIME + day, RUN_TIME - day, RUN_TIME]


@pytest.mark.parametrize(
    ("run", "resolution", "stamp"),
    [
        ("05:01:00", 1, "04:59"),
        ("05:10:29", 1, "05:08"),
        ("05:10:30", 1, "05:09"),
        ("05:43:00", 15, "05:30"),
    ],
)
def test_scrape_timestamp_precedes_run_time(run, resolution, stamp):
    run_time = datetime.fromisoformat(f"2024-03-01T{run}Z")
    assert times.get_scrape_timestamp(run_time, resolution) == datetime.fromisoformat(
        f"2024-03-01T{stamp}Z"
    )


@pytest.mark.parametrize(
    "value",
    [
        'it\'s \\ "x"\n😀',
        "${env:HOME}",
        0.1,
        -INF,
        -(2**63),
        RUN_TIME.astimezone(timezone(timedelta(hours=9))),
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), any_row=[1]) == [value]


def test_name_tokens_are_whole_ascii_words(spark):
    actual = evaluate(
        spark,
        text.extract_name_tokens("t"),
        t=["@Ann #ann ann's ann_fan", "\u212aay éBo", "", None],
    )
    assert actual == [["ann", "s", "ann_fan"], ["ay", "bo"], [], []]
