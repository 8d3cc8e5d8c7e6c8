"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from farelake.functions import fares, numbers, text, times
from tests.compare import values
from tests.rows import make_dataframe, trip


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(
        spark.range(1, numPartitions=1).select(*columns).first()
    )


def test_title_case_splits_words_on_spaces_only(evaluate):
    names = ["  o'NEIL mc-DONALD ", "élodie  ЖУКОВА", "\ttab", ""]
    assert evaluate(*(text.title_case(lit(name)) for name in names)) == [
        "O'neil Mc-donald",
        "Élodie  Жукова",
        "\ttab",
        "",
    ]


def test_ratio_rounds_half_away_from_zero_and_is_null_for_zero_divisor(evaluate):
    pairs = [(201, 200), (-201, 200), (1, 3), (1, 0)]
    ratios = evaluate(*(numbers.rounded_ratio(lit(a), lit(b)) for a, b in pairs))
    assert ratios == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), None]


def test_quality_score_is_100_for_empty_input_and_can_be_negative(evaluate):
    pairs = [(0, 0), (350, 2), (2, 5)]
    scores = evaluate(*(numbers.quality_score(lit(a), lit(b)) for a, b in pairs))
    assert scores == [100, Decimal("99.43"), -150]


def test_bucketize_lower_bound_is_inclusive(evaluate):
    lower_bounds = {"high": 1000, "mid": 300}
    buckets = evaluate(
        *(
            numbers.bucketize(lit(v), lower_bounds, "low")
            for v in (1000, 999.99, 300, None)
        )
    )
    assert buckets == ["high", "mid", "mid", "low"]


def test_seconds_between_truncates_timestamps_even_before_epoch(evaluate):
    start = times.timestamp(datetime(1969, 12, 31, 23, 59, 59, 900_000))
    end = times.timestamp(datetime(1970, 1, 1, 0, 0, 0, 100_000))
    assert evaluate(
        times.seconds_between(start, end), times.seconds_between(end, start)
    ) == [1, -1]


def test_timestamps_ignore_session_time_zone_dst(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    before_dst, in_dst_gap = (
        times.hour_start(lit(date(2026, 3, 29)), lit(hour)) for hour in (1, 2)
    )
    actual = (
        session.range(1)
        .select(in_dst_gap, times.seconds_between(before_dst, in_dst_gap))
        .first()
    )
    assert tuple(actual) == (datetime(2026, 3, 29, 2), 3600)


def test_sum_fare_components_treats_null_as_zero(spark):
    trips_df = make_dataframe(spark, "trips", trip(1, tip_amount=None))
    assert values(trips_df.select(fares.sum_fare_components())) == [(9,)]
