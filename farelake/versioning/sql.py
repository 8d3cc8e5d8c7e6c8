"""Reference DuckDB SQL over the raw tables, used to independently verify the versioning queries."""

from farelake.silver.sql import (
    BASELINE_FILTER,
    TRIP_SUMMARY_COLUMNS,
    WITH_SILVER,
    silver_payments_sql,
    silver_trips_sql,
)

_EARLIER_VERSIONS = " UNION ALL ".join(
    f"SELECT {version} AS version, * FROM ({silver_trips_sql(f'load_date <= DATE {day!r}')})"
    for version, day in enumerate(
        ("2025-10-01", "2026-01-01", "2026-04-01", "2026-07-01")
    )
)

# Shared CTEs that define the five commits and the rows of each version.
WITH_VERSIONS = f"""{WITH_SILVER},
    commits AS (
        SELECT version, TIMESTAMP '2025-10-01 01:00:00' + to_months(3 * version::INT)
                            AS committed_at
        FROM range(5) numbers(version)),
    versions AS ({_EARLIER_VERSIONS} UNION ALL SELECT 4, * FROM silver_trips)"""

TABLE_HISTORY = f"""{WITH_VERSIONS},
    steps AS (
        SELECT version, count(is_there) AS row_count,
               count(*) FILTER (was_there IS NULL) AS rows_added,
               count(*) FILTER (is_there IS NULL) AS rows_removed
        FROM (SELECT version, trip_code, true AS is_there FROM versions)
        FULL JOIN (SELECT version + 1 AS version, trip_code, true AS was_there FROM versions)
        USING (version, trip_code) GROUP BY ALL)
    SELECT version, committed_at, IF(version = 0, 'WRITE', 'MERGE') AS operation,
           coalesce(row_count, 0) AS row_count, coalesce(rows_added, 0) AS rows_added,
           coalesce(rows_removed, 0) AS rows_removed
    FROM commits LEFT JOIN steps USING (version)"""

READ_VERSION = f"{WITH_SILVER} SELECT {TRIP_SUMMARY_COLUMNS} FROM baseline_trips"

READ_AS_OF = f"""{WITH_VERSIONS},
    moments AS (
        SELECT as_of, (SELECT max(version) FROM commits WHERE committed_at <= as_of) AS version
        FROM unnest(['2025-09-30', '2026-01-01 01:00:00', '2026-08-01', '2026-10-02']::TIMESTAMP[])
             AS given(as_of)),
    figures AS (
        SELECT version, count(trip_code) AS row_count,
               count(*) FILTER (trip_status = 'COMPLETED') AS completed_trips,
               sum(IF(trip_status = 'COMPLETED', total_amount, 0)) AS revenue
        FROM commits LEFT JOIN versions USING (version) GROUP BY version)
    SELECT * FROM moments LEFT JOIN figures USING (version)"""

RESTORE_VERSION = f"""{WITH_VERSIONS}
    SELECT number::BIGINT AS version, trip_status, restored_from::BIGINT AS restored_from,
           count(*) AS row_count, sum(total_amount) AS total_amount
    FROM (VALUES (3, NULL), (4, NULL), (5, 3), (6, 4)) restores(number, restored_from)
    JOIN versions ON versions.version = coalesce(restored_from, number)
    GROUP BY 1, 2, 3"""

VERSIONS_WITHOUT_FILES = f"""{WITH_VERSIONS}
    SELECT number AS version, number >= 3 AS retained,
           IF(retained, count(trip_code), NULL) AS row_count,
           IF(retained, coalesce(sum(total_amount), 0), NULL) AS total_amount
    FROM range(6) numbers(number) LEFT JOIN versions ON versions.version = least(number, 4)
    GROUP BY number"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"IF(old.{column} IS DISTINCT FROM new.{column}, '{column}', NULL)"
    for column in """customer_id driver_id driver_rating fare_amount pickup_datetime tip_amount
                     total_amount trip_status""".split()
)

VERSION_DIFF = f"""{WITH_SILVER}
    SELECT trip_code,
           CASE WHEN old.trip_id IS NULL THEN 'added' WHEN new.trip_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           IF(change_type = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns,
           old.total_amount AS old_total, new.total_amount AS new_total
    FROM baseline_trips old FULL JOIN silver_trips new USING (trip_code)
    WHERE changed_columns IS DISTINCT FROM ''"""

SHALLOW_CLONE = f"""{WITH_SILVER}
    SELECT snapshot, trip_status, count(*) AS row_count, sum(total_amount) AS total_amount
    FROM (SELECT 'clone_initial' AS snapshot, * FROM silver_trips
          UNION ALL SELECT 'clone', * FROM completed
          UNION ALL SELECT 'source', * FROM silver_trips WHERE trip_date >= DATE '2026-01-01')
    GROUP BY ALL"""

DEEP_CLONE = f"""
    SELECT payment_code, payment_id, trip_id, payment_method, payment_status, amount,
           processed_datetime, gateway_reference, modified_date
    FROM ({silver_payments_sql(BASELINE_FILTER)})"""

SCHEMA_EVOLUTION = f"""{WITH_SILVER}
    SELECT trip_code, trip_date, pickup_hour, total_amount,
           CASE WHEN {BASELINE_FILTER} THEN NULL WHEN pickup_hour IN (7, 8, 17, 18) THEN 1.5
                ELSE 1.0 END::DOUBLE AS surge_multiplier
    FROM silver_trips"""

TRIPS_WITHOUT_FILES = f"""{WITH_SILVER}
    SELECT trip_code, driver_id, trip_date, total_amount FROM silver_trips"""
