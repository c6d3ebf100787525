"""Tests for scalar and aggregate expressions."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from gaugeworks import functions as fn
from gaugeworks.sources.dataset import create_local_df
from tests.compare import collect_rows


def evaluate(spark, *expressions):
    return list(
        collect_rows(
            spark.range(1).select(
                *fn.named(**{f"c{i}": e for i, e in enumerate(expressions)})
            )
        )[0]
    )


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "a\\b\\",
        "${env:HOME}",
        "é\n%_",
        "",
        0.1 + 0.2,
        -(2**63),
        True,
        None,
        date(2024, 3, 5),
    ]
    assert evaluate(spark, *map(fn.literal, values)) == values
    tz_aware_time = datetime(2024, 3, 10, 4, 30, 0, 7, timezone(timedelta(hours=2)))
    assert evaluate(spark, fn.literal(tz_aware_time)) == [
        datetime(2024, 3, 10, 2, 30, 0, 7)
    ]


def test_has_name_ignores_only_case_and_trailing_spaces(spark):
    spellings = ["KÜHLER  ", "kühler", "kuhler", " kühler", "kühler\t", None]
    matches = evaluate(
        spark, *(fn.has_name(fn.literal(name), "Kühler ") for name in spellings)
    )
    assert matches == [True, True, False, False, False, None]


@pytest.mark.parametrize(
    "time",
    [
        datetime(2024, 3, 10, 2, 30, 59, 999_999),
        datetime(2024, 11, 3, 1, 30, 0, 999),
        datetime(1969, 12, 31, 23, 59, 1, 5000),
    ],
    ids=["skipped hour", "repeated hour", "before the epoch"],
)
def test_time_functions_ignore_session_time_zone(spark, time):
    time_expr = fn.literal(time)
    expected = {
        fn.floor_time(time_expr): time.replace(microsecond=0),
        fn.floor_time(time_expr, 3600): time.replace(minute=0, second=0, microsecond=0),
        fn.floor_time(time_expr, 86_400): datetime(time.year, time.month, time.day),
        fn.millisecond_part(time_expr): time.microsecond // 1000,
        fn.add_milliseconds(time_expr, -1500): time - timedelta(milliseconds=1500),
        fn.from_instant(fn.to_instant(time_expr)): time,
        f"unix_micros({fn.to_instant(time_expr)})": (time - datetime(1970, 1, 1))
        // timedelta(microseconds=1),
    }
    assert evaluate(spark, *expected) == list(expected.values())


@pytest.mark.parametrize("width", [1, 7, 900, 604_800])
def test_floor_time_drop_nulls_preserves_buckets(spark, width):
    times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 29, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 1),
    ]
    df = create_local_df(
        spark,
        zip([*times, datetime(1, 2, 1, 0, 0, 0, 1), datetime.max, None]),
        "t timestamp_ntz",
    )
    expected = collect_rows(
        df.filter("t IS NOT NULL").selectExpr("t", fn.floor_time("t", width))
    )
    assert (
        collect_rows(df.selectExpr("t", fn.floor_time("t", width, drop_nulls=True)))
        == expected
    )


def test_is_finite_excludes_null_nan_and_infinity(spark):
    values = [
        "1.5D",
        "double(NULL)",
        "double('nan')",
        "double('-inf')",
        "-9223372036854775808L",
    ]
    assert evaluate(spark, *map(fn.is_finite, values)) == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert evaluate(spark, *map(fn.is_present, values)) == [
        True,
        False,
        True,
        True,
        True,
    ]


def test_regression_metrics(spark):
    df = create_local_df(spark, [(1, 1), (2, 2), (3, 3), (4, 5)], "y double, p double")
    metrics_df = df.selectExpr(
        fn.mean_squared_error("y", "p"),
        fn.r_squared("y", "p"),
        fn.r_squared("0.1D", "p"),
    )
    assert tuple(metrics_df.first()) == (0.25, pytest.approx(0.8), None)


def test_random_integers_are_uniform_and_depend_only_on_id_and_seed(spark):
    def generate_values(num_partitions, seed):
        return dict(
            collect_rows(
                spark.range(0, 500_000, 10, num_partitions).selectExpr(
                    "id", fn.random_integer("id", 100, seed)
                )
            )
        )

    baseline = generate_values(1, seed=3)
    assert baseline == generate_values(7, seed=3) != generate_values(1, seed=4)
    counts = Counter(baseline.values())
    assert set(counts) == set(range(100)) and all(
        abs(count - 500) < 120 for count in counts.values()
    )
