"""DuckDB SQL equivalents of the Bronze queries, run on the raw tables as an independent check."""

from farelake.silver.sql import (
    LATEST_CHANGES,
    TRIP_SUMMARY_COLUMNS,
    latest,
    silver_trips_sql,
)
from farelake.sources.schemas import SOURCE_TABLES


def watermark_subquery(table: str) -> str:
    """Build a subquery for a table's watermark, which is null if it has no active control row."""
    return f"""(SELECT min(last_watermark_value) FROM watermark_control
                WHERE is_active AND source_table = '{table}')"""


BRONZE_INGEST_TRIPS = f"""
    SELECT *, DATE '2026-10-01' AS run_date FROM trips
    WHERE modified_date > {watermark_subquery("trips")}"""

BRONZE_LOAD_ACTIVE_TABLES = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, {watermark_subquery(name)} AS watermark_before,
           count(*) AS rows_read, count(*) AS rows_written,
           coalesce(max(modified_date), {watermark_subquery(name)}) AS watermark_after,
           'Success' AS load_status
    FROM {name} WHERE modified_date > {watermark_subquery(name)}
    HAVING {watermark_subquery(name)} IS NOT NULL""" for name in SOURCE_TABLES)

SOURCE_RANGE_EXTRACT = """
    SELECT (4 * (trip_id - low) // (high - low + 1))::BIGINT AS range_no, count(*) AS row_count,
           min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id,
           sum(total_amount) AS total_amount
    FROM (SELECT *, min(trip_id::HUGEINT) OVER () AS low, max(trip_id) OVER () AS high FROM trips)
    GROUP BY 1"""

BACKFILL_DAILY_WINDOWS = """
    SELECT day::DATE AS window_date, count(payment_id) AS row_count,
           coalesce(sum(amount), 0) AS amount, max(modified_date) AS max_modified_date,
           (SELECT count(*) FROM payments) AS bronze_rows
    FROM generate_series(TIMESTAMP '2026-04-01', TIMESTAMP '2026-06-29', INTERVAL 1 DAY) days(day)
    LEFT JOIN payments ON modified_date > day AND modified_date <= day + INTERVAL 1 DAY
    GROUP BY day"""

BRONZE_REPROCESS_DAY = f"""
    SELECT {TRIP_SUMMARY_COLUMNS}, rows_in_load, (SELECT count(*) FROM trips) AS bronze_rows
    FROM ({silver_trips_sql("load_date = DATE '2026-08-12'")})
    JOIN (SELECT trip_code, count(*) AS rows_in_load FROM trips
          WHERE load_date = DATE '2026-08-12' GROUP BY trip_code) USING (trip_code)"""

CHANGE_FEED_EXTRACT = f"""
    SELECT c.trip_id, change_version, change_operation,
           (SELECT count(DISTINCT change_version) FROM trip_changes every
            WHERE every.trip_id = c.trip_id) AS change_count,
           t.trip_code, t.driver_id, t.customer_id, t.trip_status, t.total_amount, t.modified_date
    FROM {LATEST_CHANGES} c
    LEFT JOIN {latest("trips", "trip_id", "trip_id")} t
           ON t.trip_id = IF(change_operation = 'D', NULL, c.trip_id)"""

MERGE_COUNTS_BY_LOAD = """
    WITH deliveries AS (
        SELECT load_date, payment_code, count(*) AS copies, max(modified_date) AS newest
        FROM payments GROUP BY ALL),
    compared AS (
        SELECT *, (SELECT max(newest) FROM deliveries earlier
                   WHERE earlier.payment_code = d.payment_code
                     AND earlier.load_date < d.load_date) AS known
        FROM deliveries d)
    SELECT load_date, sum(copies)::BIGINT AS records_processed,
           count(*) FILTER (known IS NULL) AS records_inserted,
           count(*) FILTER (newest > known) AS records_updated,
           count(*) FILTER (newest = known) AS records_resent,
           count(*) FILTER (newest < known) AS records_stale,
           (SELECT count(DISTINCT payment_code) FROM deliveries d
            WHERE d.load_date <= compared.load_date) AS target_rows
    FROM compared GROUP BY load_date"""

WATERMARK_BLIND_SPOTS = f"""
    SELECT trip_id, 'late_commit' AS reason, max(modified_date) AS event_time
    FROM (SELECT trip_id, modified_date, min(load_date) AS arrived FROM trips GROUP BY ALL) version
    WHERE modified_date <= (SELECT max(modified_date) FROM trips WHERE load_date < version.arrived)
    GROUP BY trip_id
    UNION ALL
    SELECT trip_id, 'hard_delete', changed_at FROM {LATEST_CHANGES}
    WHERE change_operation = 'D' AND trip_id IN (SELECT trip_id FROM trips)
    UNION ALL
    SELECT trip_id, 'never_extracted', changed_at FROM {LATEST_CHANGES}
    WHERE trip_id NOT IN (SELECT trip_id FROM trips)"""

_TIME_COLUMNS = [
    ("trip_corrections", "decided_at"),
    ("trip_corrections", "pickup_datetime"),
    *(
        (name, field.name)
        for name, table in SOURCE_TABLES.items()
        for field in table.fields
        if field.type == "timestamp_ntz"
    ),
]
_TIME_VALUES = " UNION ALL ".join(
    f"SELECT '{t}', '{c}', {c} FROM {t}" for t, c in _TIME_COLUMNS
)


def _ingestion_summary_sql(control_table: str, upper_bound: str) -> str:
    return f"""
        SELECT source_table, watermark_column, watermark_before, count(moment) AS rows_written,
               coalesce(max(moment), watermark_before) AS watermark_after,
               IF((source_table, watermark_column) IN {tuple(_TIME_COLUMNS)}, 'Success', 'Failed')
                   AS load_status
        FROM {control_table} LEFT JOIN times
          ON (table_name, column_name) = (source_table, watermark_column)
         AND moment > watermark_before AND moment <= TIMESTAMP '{upper_bound}'
        GROUP BY 1, 2, 3"""


BRONZE_ONBOARD_SOURCE = f"""
    WITH times (table_name, column_name, moment) AS ({_TIME_VALUES}),
    given AS (
        SELECT DISTINCT ON (source_table)
               source_table, watermark_column, last_watermark_value AS watermark_before
        FROM watermark_control WHERE is_active ORDER BY last_watermark_value, watermark_id),
    first_run AS ({_ingestion_summary_sql("given", "2026-07-01")}),
    extended AS (
        SELECT source_table, watermark_column, watermark_after AS watermark_before
        FROM first_run WHERE source_table <> 'trip_corrections'
        UNION ALL SELECT 'trip_corrections', 'decided_at', TIMESTAMP '1900-01-01')
    SELECT 1::BIGINT AS run_no, * FROM first_run
    UNION ALL SELECT 2, * FROM ({_ingestion_summary_sql("extended", "infinity")})"""
