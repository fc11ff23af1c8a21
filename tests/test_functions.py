"""Edge case tests for the column functions."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, struct, unix_date

from perkwise.functions import numbers, timing
from perkwise.functions.geo import EARTH_RADIUS_KM, great_circle_km
from perkwise.functions.parsing import parse, parse_mixed_timestamp
from perkwise.sources.sinks import create_local_df

# Input strings and expected parsed values for each data type. The malformed inputs are synthetic.
PARSE_CASES = {
    "boolean": {
        "true": True,
        "FaLsE": False,
        "?": None,
        "yes": None,
        "1": None,
        " true": None,
    },
    "int": {
        "3": 3,
        "+3": 3,
        "-03.0": -3,
        "3.00": None,
        "3.5": None,
        "3 ": None,
        "3\n": None,
    }
    | {"2147483647": 2**31 - 1, "2147483648": None, "٣": None, "two": None, "": None},
    "bigint": {"2147483648": 2**31, "9223372036854775807.0": 2**63 - 1, "9" * 20: None},
    "double": {
        "80.5": 80.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1E3": -1000.0,
        "1e999": None,
        "NaN": None,
    }
    | {
        "Infinity": None,
        "1d": None,
        "$80.5": None,
        "80,5": None,
        "0x10": None,
        ".": None,
    },
    "date": {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None}
    | {"2024-02-29 00:00:00": None, "0000-01-01": None},
    "timestamp_ntz": {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-03-12": None,
    }
    | {
        "2023-03-12T02:30:00": None,
        "2023-03-12 24:00:00": None,
        "2023-03-12 02:30:00.5": None,
    },
}


def evaluate(spark, column_fn, data_type, values):
    df = create_local_df(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_accepts_only_strict_formats(shuffling_spark, kind):
    parsed = evaluate(
        shuffling_spark, lambda text: parse(text, kind), "string", PARSE_CASES[kind]
    )
    assert dict(zip(PARSE_CASES[kind], parsed)) == PARSE_CASES[kind]


def test_parses_mixed_timestamp_formats(spark):
    cases = {
        "2023-05-01": datetime(2023, 5, 1),
        "2023-05-01T10:00:01": datetime(2023, 5, 1, 10, 0, 1),
        "2023-05-01 10:00:01.25": datetime(2023, 5, 1, 10, 0, 1, 250_000),
        "2023-05-01 10:00:01.1234567": None,
        "2023-05-01 10:00": None,
        "2023-05-01T10:00:01Z": None,
    }
    assert evaluate(spark, parse_mixed_timestamp, "string", cases) == list(
        cases.values()
    )


def test_days_between_floors_elapsed_time(spark):
    noon = datetime(2023, 5, 1, 12)
    end_times = [
        noon + timedelta(hours=hours) for hours in (-25, -22, 0, 23.999, 24)
    ] + [None]
    start = timing.local_time(noon)
    days = evaluate(
        spark, lambda end: timing.days_between(start, end), "timestamp_ntz", end_times
    )
    assert days == [-2, -1, 0, 0, 1, None]


def test_time_functions_ignore_session_timezone_dst(shuffling_spark):
    start = timing.local_time(datetime(2023, 3, 12, 1, 30))
    dst_gap_time = datetime(2023, 3, 12, 2, 30)

    def build_time_fields(end):
        return struct(timing.minutes_between(start, end), timing.hour_start(end))

    [actual] = evaluate(
        shuffling_spark, build_time_fields, "timestamp_ntz", [dst_gap_time]
    )
    assert tuple(actual) == (60, datetime(2023, 3, 12, 2))


def test_age_uses_365_day_years_and_rounds_down(spark):
    birthdates = [
        timing.AGE_DATE - timedelta(days) for days in (-1, 364, 365, 365 * 30)
    ]

    def compute_age(birthdate):
        return timing.age_in_whole_years(unix_date(birthdate), timing.AGE_DATE)

    assert evaluate(spark, compute_age, "date", birthdates) == [-1, 0, 1, 30]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_bucketize_excludes_upper_bound(spark):
    def assign_bucket(value):
        return numbers.bucketize(value, [0, 24, 120], ["young", "old"])

    actual = evaluate(spark, assign_bucket, "int", [-1, 0, 23, 24, 119, 120, None])
    assert actual == [None, "young", "young", "old", "old", None, None]


def test_great_circle_distance(spark):
    km_per_degree = math.pi * EARTH_RADIUS_KM / 180
    routes = {
        (48.1, 11.6, 48.1, 11.6): 0,
        (0, 179.5, 0, -179.5): km_per_degree,
        (30, 10, -30, -170): 180 * km_per_degree,
        (91, 0, 0, 0): None,
        (0, 0, 0, -181): None,
        (0, None, 0, 0): None,
    }

    def compute_distance(route):
        return great_circle_km(*(route[i] for i in range(4)))

    assert evaluate(spark, compute_distance, "array<double>", routes) == pytest.approx(
        [*routes.values()]
    )
