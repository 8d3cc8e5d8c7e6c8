"""DuckDB reference queries for model inputs and labels, used to evaluate the models."""

from farelake.reporting.sql import WITH_LABELS

CHURN_LABELS = f"""{WITH_LABELS}
    SELECT customer_id, customer_id % 5 = 0 AS held_out,
           NOT bool_or(trip_date BETWEEN DATE '2026-07-01' AND DATE '2026-09-30') AS churned
    FROM completed GROUP BY customer_id
    HAVING bool_or(trip_date BETWEEN DATE '2015-01-01' AND DATE '2026-06-30')"""

HOURLY_REQUESTS = f"""{WITH_LABELS}
    SELECT city, date_trunc('hour', request_datetime) AS hour_start, count(*) AS requests
    FROM trips_in_city GROUP BY ALL"""

RATED_TRIPS = f"""{WITH_LABELS}
    SELECT vehicle_make || '/' || vehicle_model AS vehicle, location_code,
           driver_rating::DOUBLE AS rating
    FROM completed
    JOIN dim_driver ON driver_id = driver_key
    JOIN silver_locations ON pickup_location_id = location_id
    WHERE driver_rating BETWEEN 1 AND 5"""
