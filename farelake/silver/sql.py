"""DuckDB reference queries over the raw tables, used to verify the Silver jobs independently."""


def latest(table: str, key: str, id_column: str, where: str = "true") -> str:
    """Return a subquery that selects the latest row per key."""
    return f"""(
        SELECT * FROM {table} WHERE {where}
        QUALIFY row_number() OVER (
            PARTITION BY {key}
            ORDER BY modified_date DESC, load_date DESC, {id_column} DESC) = 1)"""


def title_case(column: str) -> str:
    """Return SQL that trims a column and capitalises each space-separated word."""
    words = f"string_split(trim({column}, ' '), ' ')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' ')"
    )


def seconds_between(start: str, end: str) -> str:
    """Return SQL for ``end - start`` in seconds, truncating both to whole seconds first."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def rounded_ratio(numerator: str, count: str) -> str:
    """Return SQL for a ratio rounded half away from zero to two decimals, using integer maths."""
    cents = f"CAST(({numerator}) * 100 AS HUGEINT)"
    rounded_cents = (
        f"sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * nullif({count}, 0)))"
    )
    return f"(CAST({rounded_cents} AS DECIMAL(22, 0)) * 0.01)"


def silver_trips_sql(where: str) -> str:
    """Return a query that builds Silver trips from the raw rows matching ``where``."""
    return f"""
        SELECT * REPLACE (
                   CASE WHEN dropoff_datetime >= pickup_datetime THEN dropoff_datetime END
                       AS dropoff_datetime,
                   CASE WHEN fare_amount >= 0 THEN fare_amount END AS fare_amount,
                   greatest(trip_distance_miles, 0) AS trip_distance_miles,
                   upper(trim(trip_status, ' ')) AS trip_status),
               pickup_datetime::DATE AS trip_date,
               hour(pickup_datetime) AS pickup_hour,
               CASE WHEN raw.dropoff_datetime >= pickup_datetime
                    THEN {seconds_between("pickup_datetime", "raw.dropoff_datetime")} / 60
                    ELSE trip_duration_min END AS trip_duration_min_calc
        FROM {latest("trips", "trip_code", "trip_id", where)} raw
        WHERE driver_id IS NOT NULL AND customer_id IS NOT NULL"""


def silver_payments_sql(where: str) -> str:
    """Return a query that builds Silver payments from the raw rows matching ``where``."""
    return f"""
        SELECT * REPLACE (upper(trim(payment_method, ' ')) AS payment_method,
                          upper(trim(payment_status, ' ')) AS payment_status)
        FROM {latest("payments", "payment_code", "payment_id", where)} WHERE amount >= 0"""


BASELINE_FILTER = "load_date <= DATE '2026-07-01'"

TRIP_SUMMARY_COLUMNS = """trip_code, trip_id, driver_id, customer_id, trip_date, trip_status,
    fare_amount, total_amount, modified_date"""

# WITH clause defining the Silver tables as common table expressions (CTEs).
WITH_SILVER = f"""
    WITH latest_trips AS {latest("trips", "trip_code", "trip_id")},
    latest_payments AS {latest("payments", "payment_code", "payment_id")},
    latest_drivers AS {latest("drivers", "driver_code", "driver_id")},
    latest_customers AS {latest("customers", "customer_code", "customer_id")},
    locations_by_id AS {latest("locations", "location_id", "location_id")},
    latest_locations AS {latest("locations_by_id", "location_code", "location_id")},
    silver_trips AS ({silver_trips_sql("true")}),
    baseline_trips AS ({silver_trips_sql(BASELINE_FILTER)}),
    completed AS (SELECT * FROM silver_trips WHERE trip_status = 'COMPLETED'),
    silver_payments AS ({silver_payments_sql("true")}),
    silver_drivers AS (
        SELECT * REPLACE ({title_case("first_name")} AS first_name,
                          {title_case("last_name")} AS last_name,
                          lower(trim(email, ' ')) AS email,
                          upper(trim(driver_status, ' ')) AS driver_status,
                          coalesce(vehicle_make, 'UNKNOWN') AS vehicle_make,
                          coalesce(vehicle_model, 'UNKNOWN') AS vehicle_model)
        FROM latest_drivers WHERE regexp_full_match(license_number, 'LIC-[0-9]{{6}}')),
    silver_customers AS (
        SELECT * REPLACE ({title_case("first_name")} AS first_name,
                          {title_case("last_name")} AS last_name,
                          lower(trim(email, ' ')) AS email,
                          coalesce(preferred_payment_method, 'Unspecified')
                              AS preferred_payment_method,
                          coalesce(loyalty_tier, 'Standard') AS loyalty_tier)
        FROM latest_customers),
    silver_locations AS (
        SELECT * REPLACE ({title_case("zone_name")} AS zone_name,
                          {title_case("city")} AS city,
                          upper(trim(state_code, ' ')) AS state_code)
        FROM latest_locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

SILVER_TRIPS = f"{WITH_SILVER} SELECT * FROM silver_trips"
SILVER_DRIVERS = f"{WITH_SILVER} SELECT * FROM silver_drivers"
SILVER_CUSTOMERS = f"{WITH_SILVER} SELECT * FROM silver_customers"
SILVER_LOCATIONS = f"{WITH_SILVER} SELECT * FROM silver_locations"

SILVER_PAYMENTS = f"""{WITH_SILVER}
    SELECT * EXCLUDE (load_date), 'dispatch' AS _source_system, 'payments' AS _source_table,
           'manual-run' AS _ingestion_run_id, load_date::VARCHAR AS _load_date, true AS _is_current
    FROM silver_payments"""

SILVER_REJECTED_ROWS = f"""{WITH_SILVER}
    SELECT 'trips' AS source_table, trip_code AS record_code, trip_id AS record_id,
           IF(driver_id IS NULL, 'missing_driver', 'missing_customer') AS reason,
           modified_date, load_date
    FROM latest_trips ANTI JOIN silver_trips USING (trip_code)
    UNION ALL
    SELECT 'payments', payment_code, payment_id,
           IF(amount IS NULL, 'missing_amount', 'negative_amount'), modified_date, load_date
    FROM latest_payments ANTI JOIN silver_payments USING (payment_code)
    UNION ALL
    SELECT 'drivers', driver_code, driver_id, 'bad_license', modified_date, load_date
    FROM latest_drivers ANTI JOIN silver_drivers USING (driver_code)
    UNION ALL
    SELECT 'locations', location_code, location_id, 'missing_coordinates', modified_date, load_date
    FROM latest_locations ANTI JOIN silver_locations USING (location_code)"""

BRONZE_TO_SILVER_RUN = WITH_SILVER + " UNION ALL ".join(
    f"""
    SELECT 'silver_{name}' AS target_table, raw AS rows_read, raw - winners AS rows_superseded,
           winners - kept AS rows_rejected, kept AS rows_written
    FROM (SELECT (SELECT count(*) FROM {name}) AS raw,
                 (SELECT count(*) FROM latest_{name}) AS winners,
                 (SELECT count(*) FROM silver_{name}) AS kept)"""
    for name in ("trips", "payments", "drivers", "customers", "locations")
)

SILVER_TRIPS_UPSERT = f"""{WITH_SILVER}
    SELECT {TRIP_SUMMARY_COLUMNS}, load_date,
           CASE WHEN trip_code NOT IN (SELECT trip_code FROM baseline_trips) THEN 'inserted'
                WHEN {BASELINE_FILTER} THEN 'kept' ELSE 'updated' END AS merge_action
    FROM silver_trips"""

REPLACE_TRIP_DATE_RANGE = f"""{WITH_SILVER}
    SELECT {TRIP_SUMMARY_COLUMNS}, true AS replaced FROM silver_trips
    WHERE trip_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    UNION ALL
    SELECT {TRIP_SUMMARY_COLUMNS}, false FROM baseline_trips
    WHERE trip_date NOT BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'"""

LATEST_CHANGES = """(
    SELECT * FROM trip_changes
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY change_version DESC) = 1)"""

CHANGE_FEED_APPLY = f"""
    SELECT trip_id, trip_code, driver_id, customer_id, pickup_datetime, total_amount, trip_status,
           change_version
    FROM {LATEST_CHANGES} WHERE change_operation <> 'D'
    UNION ALL
    SELECT trip_id, trip_code, driver_id, customer_id, pickup_datetime, total_amount, trip_status,
           NULL
    FROM {latest("trips", "trip_id", "trip_id", BASELINE_FILTER)}
    WHERE trip_id NOT IN (SELECT trip_id FROM trip_changes)"""
