"""Reference DuckDB SQL over the raw tables, used to independently verify the access policies."""

from farelake.silver.sql import WITH_SILVER

MASKED_CUSTOMERS = f"""{WITH_SILVER}
    SELECT reader_role, customer_code, customer_id, first_name, last_name,
           IF(reader_role = 'analysts', '***MASKED***', email) AS email,
           IF(reader_role = 'analysts', '***MASKED***', phone) AS phone, loyalty_tier
    FROM (SELECT *, unnest(['data_engineers', 'analysts']) AS reader_role FROM silver_customers)"""

MASKED_BY_TAG = f"""{WITH_SILVER},
    earnings AS (
        SELECT driver_code, driver_status, email, phone, license_number,
               count(trip_code) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue
        FROM silver_drivers LEFT JOIN completed USING (driver_id) GROUP BY ALL)
    SELECT * REPLACE (
        IF(reader_role = 'data_engineers', email, '***MASKED***') AS email,
        IF(reader_role = 'data_engineers', phone, '***MASKED***') AS phone,
        IF(reader_role = 'data_engineers', license_number, '***MASKED***') AS license_number,
        IF(reader_role = 'analysts', NULL, total_revenue) AS total_revenue)
    FROM (SELECT unnest(['data_engineers', 'finance', 'analysts']) AS reader_role, *
          FROM earnings)"""

ROW_FILTER_VIEW = f"""{WITH_SILVER},
    located AS (
        SELECT trip_code, state_code, trip_date, total_amount
        FROM silver_trips LEFT JOIN silver_locations ON pickup_location_id = location_id)
    SELECT 'auditors' AS reader_role, * FROM located
    UNION ALL SELECT 'unit_north', * FROM located WHERE state_code = 'XN'
    UNION ALL SELECT 'unit_south', * FROM located WHERE state_code IN ('XS', 'XE')"""
