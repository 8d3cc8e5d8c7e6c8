"""Tests for mart, star schema and report edge cases that typical extracts do not cover."""

import bisect
from datetime import date, datetime

from farelake.gold import marts, star
from farelake.gold.build import publish
from farelake.reporting import customers, places, queries, revenue
from farelake.reporting.sql import EXACT_ACTIVE_COUNTS, SORTED_AMOUNTS_BY_CITY
from farelake.silver.entities import ENTITIES
from farelake.sources.lake import Lake
from tests.compare import column, run_sql, values
from tests.rows import at, customer, driver, make_dataframe, location, on, payment, trip


def silver(spark, entity_name, *records):
    return ENTITIES[entity_name].cleanse(make_dataframe(spark, entity_name, *records))


def test_drivers_with_duplicate_id_share_trips_and_rank(spark):
    trips_df = silver(
        spark, "trips", trip(1), trip(2), trip(3, driver_id=2), trip(4, driver_id=9)
    )
    duplicate = driver(1, 2, driver_code="twin", driver_status="Inactive")
    mart_df = marts.build_driver_performance(
        trips_df, silver(spark, "drivers", driver(1), duplicate, driver(2))
    )
    ranks = values(
        mart_df, "driver_code", "revenue_rank_overall", "revenue_rank_within_status"
    )
    assert ranks == [("D1", 1, 1), ("D2", 3, 2), ("twin", 1, 1)]


def test_payment_usage_uses_skew_join_for_hot_trip_id(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    trips_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS trip_id",
        "id % 9000 AS customer_id",
        "'COMPLETED' AS trip_status",
    )
    payments_df = session.range(90_000).selectExpr(
        "id AS trip_id", "string(id % 2) AS payment_method", "1.00 AS amount"
    )
    usage_df = marts.payment_usage(trips_df, payments_df.union(payments_df.limit(1)))
    assert sum(row.usage_count for row in usage_df.collect()) == 120_000
    usage_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_tied_hours_are_all_peak_and_utilization_is_null_without_active_drivers(spark):
    trips_df = silver(
        spark, "trips", *(trip(hour, pickup_datetime=at(1, hour)) for hour in range(4))
    )
    mart_df = marts.build_peak_hours(
        trips_df, silver(spark, "drivers", driver(1, driver_status="Inactive"))
    )
    assert (
        values(mart_df, "is_peak_hour", "driver_utilization_pct") == [(True, None)] * 4
    )


def test_preferred_payment_method_breaks_ties_by_name_and_is_nullable(spark):
    mart_df = marts.build_customer_behavior(
        silver(spark, "trips", trip(1, total_amount=300.0), trip(2, customer_id=2)),
        silver(spark, "customers", customer(1), customer(2), customer(3)),
        silver(
            spark,
            "payments",
            payment(1, payment_method="wallet"),
            payment(7, trip_id=1),
        ),
    )
    columns = [
        "ride_frequency_per_month",
        "actual_preferred_payment_method",
        "clv_segment",
    ]
    assert values(mart_df, *columns) == [
        (30, "CARD", "Mid Value"),
        (30, None, "Low Value"),
    ]


def test_fact_trips_keeps_unmatched_trips_with_null_dimension_keys(spark):
    unmatched_trip = trip(2, driver_id=9, dropoff_location_id=9, pickup_datetime=at(6))
    facts_df = star.fact_trips(
        silver(
            spark, "trips", trip(1), unmatched_trip, trip(3, trip_status="Cancelled")
        ),
        silver(spark, "drivers", driver(1), driver(1, 2, driver_code="twin")),
        silver(spark, "customers", customer(1)),
        silver(spark, "locations", location(1)),
        as_of=on(5),
    )
    keys = values(
        facts_df,
        "driver_key",
        "pickup_location_key",
        "dropoff_location_key",
        "date_key",
    )
    assert keys == [(1, 1, 1, 20260301), (None, 1, None, None)]
    assert len(set(column(facts_df, "trip_key"))) == 2


def test_catalog_view_reflects_latest_published_data(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), catalog_schema="default")
    for size in (3, 0):
        publish(lake, "gold_numbers", spark.range(size), "run")
        new_session_df = spark.newSession().table("default.gold_numbers")
        assert column(new_session_df, "id") == list(range(size))


def test_revenue_yoy_compares_leap_day_with_february_28(spark):
    days = [datetime(2023, 2, 28), datetime(2024, 2, 29)]
    records = (
        trip(n, pickup_datetime=day, total_amount=10.0 + n)
        for n, day in enumerate(days)
    )
    yoy_df = revenue.revenue_yoy(silver(spark, "trips", *records)).filter(
        "grain = 'day'"
    )
    assert values(yoy_df, "period_start", "yoy_ratio") == [
        (date(2023, 2, 28), None),
        (date(2024, 2, 29), 0.1),
    ]


def test_reports_return_default_rows_for_empty_input(spark):
    trips_df = silver(spark, "trips")
    assert values(revenue.kpi_summary(trips_df)) == [(0, 0, None, None, None, None)]
    assert (
        values(revenue.hour_weekday_heatmap(trips_df), "trip_count", "revenue")
        == [(0, 0)] * 168
    )


def test_churn_risk_recency_ignores_future_dated_trips(spark):
    trips_df = silver(
        spark, "trips", trip(1), trip(2, pickup_datetime=at(400), total_amount=990.0)
    )
    risk_df = customers.churn_risk(
        trips_df, silver(spark, "customers", customer(1)), as_of=on(32)
    )
    assert values(risk_df, "lifetime_value", "days_since_ride", "at_risk") == [
        (1000, 31, True)
    ]


def test_report_scan_prunes_unused_columns(spark, source_dir, capsys):
    queries.revenue_trend(spark, source_dir).explain("formatted")
    (read_schema,) = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert "total_amount" in read_schema and "tip_amount" not in read_schema


def test_approx_counts_are_within_five_percent(spark, large_source_dir):
    estimated = values(queries.approx_active_counts(spark, large_source_dir))
    exact = values(run_sql(EXACT_ACTIVE_COUNTS, large_source_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, large_source_dir
):
    amounts_by_city = dict(values(run_sql(SORTED_AMOUNTS_BY_CITY, large_source_dir)))
    estimated = values(queries.approx_amount_percentiles(spark, large_source_dir))
    assert [row[0] for row in estimated] == list(amounts_by_city)
    for city, count, *estimates in estimated:
        amounts = amounts_by_city[city]
        rank_tolerance = 0.001 * count + 1
        assert count == len(amounts)
        for estimate, quantile in zip(estimates, places.PERCENTILES.values()):
            min_rank = amounts.index(estimate) + 1
            max_rank = bisect.bisect_right(amounts, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
