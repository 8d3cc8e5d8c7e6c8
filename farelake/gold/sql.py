"""Reference DuckDB SQL over the raw tables, used to independently verify the Gold queries."""

from farelake.silver.sql import WITH_SILVER, rounded_ratio

# WITH clause that defines the Silver and Gold tables as common table expressions (CTEs).
WITH_GOLD = f"""{WITH_SILVER},
    gold_driver_performance AS (
        SELECT driver_code, driver_id, first_name, last_name, driver_status, home_location_id,
               count(*) AS total_trips, sum(total_amount) AS total_revenue,
               (sum(driver_rating) * 10)::BIGINT / (count(driver_rating) * 10) AS average_rating,
               avg(trip_distance_miles) AS avg_trip_distance,
               count(DISTINCT trip_date) AS active_days,
               min(trip_date) AS first_trip_date, max(trip_date) AS last_trip_date,
               {rounded_ratio("total_revenue", "active_days")} AS revenue_per_day,
               rank() OVER (ORDER BY sum(total_amount) DESC) AS revenue_rank_overall,
               rank() OVER (PARTITION BY driver_status ORDER BY sum(total_amount) DESC)
                   AS revenue_rank_within_status
        FROM completed JOIN silver_drivers USING (driver_id) GROUP BY 1, 2, 3, 4, 5, 6),
    payment_usage AS (
        SELECT customer_id, payment_method, count(*) AS usage_count, sum(amount) AS amount,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method)
                   = 1 AS is_preferred
        FROM completed JOIN silver_payments USING (trip_id) GROUP BY 1, 2),
    gold_customer_behavior AS (
        SELECT customer_code, customer_id, first_name, last_name, loyalty_tier,
               count(*) AS total_rides, sum(total_amount) AS lifetime_value,
               avg(trip_distance_miles) AS avg_trip_distance,
               min(trip_date) AS first_ride_date, max(trip_date) AS last_ride_date,
               count(DISTINCT trip_date) AS active_days,
               {rounded_ratio("30 * total_rides", "greatest(last_ride_date - first_ride_date, 1)")}
                   AS ride_frequency_per_month,
               min(payment_method) AS actual_preferred_payment_method,
               CASE WHEN lifetime_value >= 1000 THEN 'High Value'
                    WHEN lifetime_value >= 300 THEN 'Mid Value' ELSE 'Low Value' END AS clv_segment
        FROM completed JOIN silver_customers USING (customer_id)
        LEFT JOIN (SELECT * FROM payment_usage WHERE is_preferred) USING (customer_id)
        GROUP BY 1, 2, 3, 4, 5),
    gold_peak_hours AS (
        SELECT pickup_hour, count(*) AS trip_count, sum(total_amount) AS revenue,
               count(DISTINCT driver_id) AS distinct_drivers_active,
               {rounded_ratio("100 * distinct_drivers_active", "fleet")} AS driver_utilization_pct,
               rank() OVER (ORDER BY sum(total_amount) DESC) AS revenue_rank,
               revenue_rank <= 3 AS is_peak_hour
        FROM (SELECT *, (SELECT count(*) FROM silver_drivers WHERE driver_status = 'ACTIVE')
                            AS fleet FROM completed)
        GROUP BY pickup_hour, fleet),
    gold_peak_zones AS (
        SELECT zone_name, city, count(*) AS pickup_count, sum(total_amount) AS zone_revenue,
               rank() OVER (ORDER BY count(*) DESC) AS zone_rank, zone_rank <= 5 AS is_peak_zone
        FROM completed JOIN silver_locations ON pickup_location_id = location_id GROUP BY 1, 2),
    dim_driver AS (
        SELECT driver_id AS driver_key, driver_code, first_name || ' ' || last_name AS full_name,
               driver_status, vehicle_make, vehicle_model, hire_date,
               location_id AS home_location_key
        FROM silver_drivers LEFT JOIN silver_locations ON home_location_id = location_id
        QUALIFY driver_code = max(driver_code) OVER (PARTITION BY driver_id)),
    dim_customer AS (
        SELECT customer_id AS customer_key, customer_code,
               first_name || ' ' || last_name AS full_name, loyalty_tier, signup_date,
               location_id AS home_location_key
        FROM silver_customers LEFT JOIN silver_locations ON home_location_id = location_id
        QUALIFY customer_code = max(customer_code) OVER (PARTITION BY customer_id)),
    fact_trips AS (
        SELECT trip_code, driver_key, customer_key, pickup.location_id AS pickup_location_key,
               dropoff.location_id AS dropoff_location_key,
               CASE WHEN trip_date BETWEEN DATE '2015-01-01' AND DATE '2026-10-01'
                    THEN strftime(trip_date, '%Y%m%d')::BIGINT END AS date_key,
               trip_distance_miles, fare_amount, tip_amount, total_amount, customer_rating,
               driver_rating, trip_duration_min
        FROM completed
        LEFT JOIN dim_driver ON driver_id = driver_key
        LEFT JOIN dim_customer ON customer_id = customer_key
        LEFT JOIN silver_locations pickup ON pickup_location_id = pickup.location_id
        LEFT JOIN silver_locations dropoff ON dropoff_location_id = dropoff.location_id)"""

GOLD_DRIVER_PERFORMANCE = f"{WITH_GOLD} SELECT * FROM gold_driver_performance"
GOLD_CUSTOMER_BEHAVIOR = f"{WITH_GOLD} SELECT * FROM gold_customer_behavior"
GOLD_PEAK_HOURS = f"{WITH_GOLD} SELECT * FROM gold_peak_hours"
GOLD_PEAK_ZONES = f"{WITH_GOLD} SELECT * FROM gold_peak_zones"
DIM_DRIVER = f"{WITH_GOLD} SELECT * FROM dim_driver"
DIM_CUSTOMER = f"{WITH_GOLD} SELECT * FROM dim_customer"
FACT_TRIPS_WITHOUT_SURROGATE = f"{WITH_GOLD} SELECT * FROM fact_trips"

SILVER_TO_GOLD_RUN = WITH_GOLD + " UNION ALL ".join(
    f"""
    SELECT '{mart_name}' AS mart, count(*) AS row_count, coalesce(sum({trips_column}), 0)::BIGINT AS trip_count,
           coalesce(sum({revenue_column}), 0) AS revenue
    FROM {mart_name}"""
    for mart_name, trips_column, revenue_column in (
        ("gold_driver_performance", "total_trips", "total_revenue"),
        ("gold_customer_behavior", "total_rides", "lifetime_value"),
        ("gold_peak_hours", "trip_count", "revenue"),
        ("gold_peak_zones", "pickup_count", "zone_revenue"),
    )
)

DIM_LOCATION = f"""{WITH_SILVER}
    SELECT location_id AS location_key, location_code, zone_name, borough, city, state_code,
           latitude, longitude
    FROM silver_locations"""

GOLD_DRIVER_DAILY = f"""{WITH_SILVER}
    SELECT driver_id, trip_date, count(*) AS daily_trips, sum(total_amount) AS daily_revenue
    FROM completed GROUP BY ALL"""

GOLD_DRIVER_DAILY_REFRESH = f"""{WITH_SILVER},
    old AS (
        SELECT driver_id, trip_date, count(*) AS trips, sum(total_amount) AS revenue
        FROM baseline_trips WHERE trip_status = 'COMPLETED' GROUP BY ALL),
    new AS (
        SELECT driver_id, trip_date, count(*) AS daily_trips, sum(total_amount) AS daily_revenue
        FROM completed GROUP BY ALL)
    SELECT new.*, CASE WHEN trips IS NULL THEN 'inserted'
                       WHEN trips = daily_trips AND revenue = daily_revenue THEN 'kept'
                       ELSE 'updated' END AS refresh_action
    FROM new LEFT JOIN old USING (driver_id, trip_date)"""

DIM_DATE = """
    WITH years AS (
        SELECT year(pickup_datetime) AS year_no FROM trips
        WHERE pickup_datetime::DATE BETWEEN DATE '2015-01-01' AND DATE '2026-10-01')
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS calendar_date,
           year(day) AS year_no, quarter(day) AS quarter_no, month(day) AS month_no,
           monthname(day) AS month_name, week(day) AS week_no, isodow(day) AS day_of_week,
           dayname(day) AS day_name, isodow(day) >= 6 AS is_weekend,
           strftime(day, '%m-%d') IN ('01-01', '05-01', '12-25') AS is_holiday
    FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) days(day)
    WHERE year(day) BETWEEN (SELECT min(year_no) FROM years) AND (SELECT max(year_no) FROM years)"""
