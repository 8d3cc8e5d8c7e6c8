"""DuckDB reference queries over the raw tables, used to verify the reports independently."""

from farelake.gold.sql import WITH_GOLD

# WITH clause defining CTEs for Silver, Gold and the trips labelled by city and by period.
WITH_LABELS = f"""{WITH_GOLD},
    trips_in_city AS (
        SELECT t.*, coalesce(city, 'UNKNOWN') AS city
        FROM silver_trips t LEFT JOIN silver_locations ON pickup_location_id = location_id),
    completed_in_city AS (SELECT * FROM trips_in_city WHERE trip_status = 'COMPLETED'),
    completed_in_period AS (
        SELECT *, date_trunc(grain, trip_date)::DATE AS period_start
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM completed))"""

KPI_SUMMARY = f"""{WITH_LABELS}
    SELECT count(*) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue,
           avg(total_amount) AS average_fare, avg(customer_rating) AS average_customer_rating,
           sum(total_amount)::DOUBLE / count(DISTINCT trip_date) AS revenue_per_day,
           (SELECT avg((trip_status = 'CANCELLED')::INT) FROM silver_trips) AS cancellation_rate
    FROM completed"""

REVENUE_TREND = f"""{WITH_LABELS}
    SELECT *,
           sum(revenue) OVER (PARTITION BY date_trunc('month', trip_date) ORDER BY trip_date)
               AS revenue_mtd,
           lag(trip_date) OVER (ORDER BY trip_date) AS previous_date,
           revenue - lag(revenue) OVER (ORDER BY trip_date) AS revenue_change
    FROM (SELECT trip_date, count(*) AS trip_count, sum(total_amount) AS revenue
          FROM completed GROUP BY 1)"""

REVENUE_YOY = f"""{WITH_LABELS},
    totals AS (
        SELECT grain, period_start, sum(total_amount) AS revenue
        FROM completed_in_period WHERE grain <> 'year' GROUP BY ALL)
    SELECT now.*, earlier.revenue AS prior_revenue,
           (now.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS yoy_ratio
    FROM totals now
    LEFT JOIN totals earlier
           ON earlier.grain = now.grain
          AND earlier.period_start = now.period_start - INTERVAL 1 YEAR"""

HOUR_WEEKDAY_HEATMAP = f"""{WITH_LABELS}
    SELECT slot // 24 + 1 AS day_of_week, slot % 24 AS pickup_hour, count(trip_code) AS trip_count,
           coalesce(sum(total_amount), 0) AS revenue
    FROM range(168) slots(slot)
    LEFT JOIN completed ON slot = (isodow(trip_date) - 1) * 24 + completed.pickup_hour
    GROUP BY slot"""

STAR_MEASURES_BY_SLICE = f"""{WITH_LABELS},
    labelled AS (
        SELECT f.*, strptime(date_key::VARCHAR, '%Y%m%d') AS day,
               coalesce(year(day) || '-Q' || quarter(day), 'UNKNOWN') AS q,
               coalesce(city, 'UNKNOWN') AS c, coalesce(loyalty_tier, 'UNKNOWN') AS t
        FROM fact_trips f
        LEFT JOIN silver_locations ON pickup_location_key = location_id
        LEFT JOIN dim_customer USING (customer_key))
    SELECT grouping(q, c, t) AS slice_no, coalesce(q, 'ALL') AS quarter_label,
           coalesce(c, 'ALL') AS city, coalesce(t, 'ALL') AS loyalty_tier,
           count(*) AS total_trips, sum(total_amount) AS total_revenue,
           avg(customer_rating) AS average_customer_rating,
           sum(total_amount)::DOUBLE / nullif(count(DISTINCT date_key), 0) AS revenue_per_day,
           count(DISTINCT driver_key) AS distinct_drivers
    FROM labelled GROUP BY CUBE (q, c, t) HAVING count(*) > 0"""

REVENUE_BY_ZONE_MAP = f"""{WITH_LABELS}
    SELECT location_id AS location_key, location_code, zone_name, borough, city, state_code,
           latitude, longitude, count(trip_code) AS trip_count,
           coalesce(sum(total_amount), 0) AS revenue, avg(total_amount) AS average_fare
    FROM silver_locations LEFT JOIN completed ON pickup_location_id = location_id GROUP BY ALL"""

ZONE_FLOWS = f"""{WITH_LABELS}
    SELECT coalesce(p.city, 'UNKNOWN') AS pickup_city,
           coalesce(p.zone_name, 'UNKNOWN') AS pickup_zone,
           coalesce(d.city, 'UNKNOWN') AS dropoff_city,
           coalesce(d.zone_name, 'UNKNOWN') AS dropoff_zone,
           count(*) AS trip_count, sum(total_amount) AS revenue,
           avg(trip_distance_miles) AS avg_distance, avg(trip_duration_min_calc) AS avg_duration_min
    FROM completed
    LEFT JOIN silver_locations p ON pickup_location_id = p.location_id
    LEFT JOIN silver_locations d ON dropoff_location_id = d.location_id
    GROUP BY ALL"""

PEAK_HOUR_FLAG = f"""{WITH_LABELS}
    SELECT city, pickup_hour, sum(total_amount) AS revenue,
           rank() OVER (PARTITION BY city ORDER BY sum(total_amount) DESC) AS revenue_rank,
           IF(revenue_rank <= 3, 'Peak', 'Off-Peak') AS peak_flag
    FROM completed_in_city GROUP BY 1, 2"""

CANCELLATION_RATE = f"""{WITH_LABELS}
    SELECT city, date_trunc('month', trip_date)::DATE AS month_start, count(*) AS total_trips,
           count(*) FILTER (trip_status = 'CANCELLED') AS cancelled_trips,
           count(*) FILTER (trip_status = 'NOSHOW') AS no_show_trips,
           cancelled_trips / total_trips AS cancellation_rate
    FROM trips_in_city GROUP BY 1, 2"""

SUPPLY_DEMAND = f"""{WITH_LABELS}
    SELECT city, zone_name, hour(request_datetime) AS request_hour, count(*) AS requests,
           count(*) FILTER (trip_status = 'COMPLETED') AS completed_trips,
           count(DISTINCT (driver_id, request_datetime::DATE)) FILTER (trip_status = 'COMPLETED')
               AS driver_days,
           requests / nullif(driver_days, 0) AS requests_per_driver
    FROM silver_trips JOIN silver_locations ON pickup_location_id = location_id GROUP BY 1, 2, 3"""

TOP_DRIVERS = f"""{WITH_LABELS}
    SELECT row_number() OVER (ORDER BY total_revenue DESC, driver_code) AS place, driver_code,
           first_name || ' ' || last_name AS full_name, total_trips, total_revenue, average_rating,
           revenue_per_day
    FROM gold_driver_performance QUALIFY place <= 10"""

DRIVER_RANK_BY_HOME_CITY = f"""{WITH_GOLD}
    SELECT coalesce(city, 'UNKNOWN') AS home_city, driver_code, total_trips, total_revenue,
           rank() OVER (PARTITION BY home_city ORDER BY total_revenue DESC) AS revenue_rank
    FROM gold_driver_performance LEFT JOIN silver_locations ON home_location_id = location_id"""

DRIVER_OUTLIERS = f"""{WITH_LABELS},
    rated AS (SELECT * FROM gold_driver_performance WHERE average_rating IS NOT NULL)
    SELECT *, total_trips >= trips_threshold AND average_rating <= rating_threshold AS is_outlier
    FROM (SELECT driver_code, total_trips, average_rating,
                 (SELECT list_sort(list(total_trips))[(3 * count(*) + 3) // 4] FROM rated)
                     AS trips_threshold,
                 (SELECT list_sort(list(average_rating))[(count(*) + 3) // 4] FROM rated)
                     AS rating_threshold
          FROM rated)"""

DRIVER_UTILIZATION = f"""{WITH_LABELS}
    SELECT *, drivers_in_period / nullif(active_drivers, 0) AS utilization
    FROM (SELECT grain, period_start, count(DISTINCT driver_id) AS drivers_in_period,
                 (SELECT count(DISTINCT driver_id) FROM silver_drivers
                  WHERE driver_status = 'ACTIVE') AS active_drivers
          FROM completed_in_period GROUP BY 1, 2)"""

EXACT_ACTIVE_COUNTS = f"""{WITH_LABELS}
    SELECT grain, period_start, count(*) AS trip_count, count(DISTINCT driver_id) AS drivers,
           count(DISTINCT customer_id) AS customers
    FROM completed_in_period GROUP BY 1, 2"""

SORTED_AMOUNTS_BY_CITY = f"""{WITH_LABELS}
    SELECT city, list_sort(list(total_amount)) AS amounts FROM completed_in_city GROUP BY 1"""

UNDERUTILIZED_HOURS = f"""{WITH_LABELS},
    grid AS (
        SELECT city, count(DISTINCT (driver_id, trip_date)) AS working_driver_days,
               unnest(range(24)) AS pickup_hour
        FROM completed_in_city GROUP BY city),
    busy AS (
        SELECT city, pickup_hour, count(DISTINCT (driver_id, trip_date)) AS days
        FROM completed_in_city GROUP BY 1, 2)
    SELECT city, pickup_hour, working_driver_days, coalesce(days, 0) AS busy_driver_days,
           busy_driver_days / working_driver_days AS utilization,
           48 * busy_driver_days < sum(days) OVER (PARTITION BY city) AS is_underutilized
    FROM grid LEFT JOIN busy USING (city, pickup_hour)"""

RATING_BY_VEHICLE_AND_ZONE = f"""{WITH_LABELS}
    SELECT factor, group_name, member_name, count(*) AS rated_trips,
           avg(driver_rating) AS average_rating, avg((driver_rating <= 3)::INT) AS low_share
    FROM (SELECT 'vehicle' AS factor, vehicle_make AS group_name, vehicle_model AS member_name,
                 driver_rating
          FROM completed JOIN dim_driver ON driver_id = driver_key
          UNION ALL
          SELECT 'zone', city, zone_name, driver_rating
          FROM completed JOIN silver_locations ON pickup_location_id = location_id)
    WHERE driver_rating IS NOT NULL GROUP BY ALL"""

CUSTOMER_LIFETIME_VALUE = f"""{WITH_LABELS}
    SELECT *, revenue::DOUBLE / nullif(lifetime_value, 0) AS lifetime_share
    FROM (SELECT customer_id, date_trunc('month', trip_date)::DATE AS month_start,
                 count(*) AS rides, sum(total_amount) AS revenue
          FROM completed GROUP BY ALL)
    JOIN (SELECT customer_id, sum(total_amount) AS lifetime_value FROM completed GROUP BY ALL)
    USING (customer_id)"""

PAYMENT_USAGE = f"{WITH_LABELS} SELECT * FROM payment_usage"

CLV_SEGMENTS = f"""{WITH_LABELS}
    SELECT clv_segment, count(*) AS customer_count, sum(total_rides)::BIGINT AS total_rides,
           sum(lifetime_value) AS revenue, count(*) / sum(count(*)) OVER () AS customer_share,
           revenue::DOUBLE / nullif(sum(sum(lifetime_value)) OVER (), 0) AS revenue_share
    FROM gold_customer_behavior GROUP BY 1"""

RIDE_FREQUENCY_HISTOGRAM = f"""{WITH_LABELS}
    SELECT floor(ride_frequency_per_month)::BIGINT AS bucket_start, count(*) AS customer_count,
           count(*) / sum(count(*)) OVER () AS customer_share
    FROM gold_customer_behavior GROUP BY 1"""

CHURN_RISK = f"""{WITH_LABELS}
    SELECT customer_code, customer_id, loyalty_tier, sum(total_amount) AS lifetime_value,
           max(trip_date) FILTER (trip_date <= DATE '2026-10-01') AS last_ride_date,
           DATE '2026-10-01' - last_ride_date AS days_since_ride,
           (days_since_ride <= 30) IS NOT TRUE AS at_risk
    FROM completed JOIN silver_customers USING (customer_id)
    GROUP BY 1, 2, 3 HAVING lifetime_value >= 1000"""
