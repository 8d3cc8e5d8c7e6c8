"""DuckDB SQL equivalents of the end-to-end jobs, run on the raw tables as an independent check."""

from farelake.bronze.sql import watermark_subquery
from farelake.gold.sql import DIM_DATE
from farelake.quality.sql import WITH_GATE
from farelake.silver.sql import BASELINE_FILTER, LATEST_CHANGES
from farelake.sources.schemas import SOURCE_TABLES

MART_NAMES = (
    "gold_driver_performance",
    "gold_customer_behavior",
    "gold_peak_hours",
    "gold_peak_zones",
)

DAILY_MASTER_RUN = WITH_GATE + " UNION ALL ".join(
    [
        """
        SELECT 'gate' AS stage, 'dq_quarantine_trips' AS target, failed AS row_count,
               overall_score, alert
        FROM gate""",
        *(
            f"""SELECT 'bronze', '{name}', count(*), NULL, NULL FROM {name}
                WHERE modified_date > {watermark_subquery(name)}"""
            for name in SOURCE_TABLES
        ),
        *(
            f"SELECT 'silver', 'silver_{name}', count(*), NULL, NULL FROM silver_{name}"
            for name in SOURCE_TABLES
        ),
        *(
            f"SELECT 'gold', '{name}', count(*), NULL, NULL FROM {name}"
            for name in MART_NAMES
        ),
    ]
)

UP_TO_FIRST_DAY = "modified_date <= TIMESTAMP '2026-09-30 01:00:00'"

_SILVER_NAMES = [f"silver_{name}" for name in SOURCE_TABLES]

# Table name -> (key expression, revenue column), for tables that contain revenue.
_REVENUE = {
    "silver_trips": ("trip_code", "total_amount"),
    "fact_trips": ("trip_code", "total_amount"),
    "gold_driver_performance": ("driver_code", "total_revenue"),
    "gold_customer_behavior": ("customer_code", "lifetime_value"),
    "gold_peak_hours": ("pickup_hour::VARCHAR", "revenue"),
    "gold_peak_zones": ("zone_name, city", "zone_revenue"),
}


def control_totals_sql(*tables: str, **extra_amount_columns: str) -> str:
    """Build a query for each table's name (``target``), ``row_count`` and revenue ``amount``."""
    columns = {
        table: revenue for table, (_, revenue) in _REVENUE.items()
    } | extra_amount_columns
    amount_exprs = {
        table: f"coalesce(sum({column}), 0)" for table, column in columns.items()
    }
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS target, count(*) AS row_count,
                   {amount_exprs.get(table, "NULL")}::DECIMAL(22, 2) AS amount FROM {table}"""
        for table in tables
    )


def with_table_overrides(statement: str, **tables: str) -> str:
    """Wrap a statement as a subquery, shadowing the given raw tables with CTEs that read them."""
    ctes = ", ".join(f"{name} AS ({query})" for name, query in tables.items())
    return f"(WITH {ctes} SELECT * FROM ({statement}))" if tables else f"({statement})"


def _with_source_filter(statement: str, condition: str) -> str:
    return with_table_overrides(
        statement, **{n: f"FROM {n} WHERE {condition}" for n in SOURCE_TABLES}
    )


def _compare_totals_sql(targets: list[str], **overrides: str) -> str:
    totals_sql = f"{WITH_GATE} {control_totals_sql(*targets)}"
    return f"""
        SELECT target, earlier.row_count AS rows_before, later.row_count AS rows_after,
               earlier.amount AS amount_before, later.amount AS amount_after
        FROM ({totals_sql}) earlier JOIN {with_table_overrides(totals_sql, **overrides)} later USING (target)"""


def _run_totals_sql(new_row_filter: str) -> str:
    star_tables = [
        "fact_trips",
        "dim_driver",
        "dim_customer",
        "dim_location",
        "dim_date",
    ]
    new_rows_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS target, count(*) AS new_rows FROM {name} WHERE {new_row_filter}"
        for name in (*SOURCE_TABLES, *_SILVER_NAMES)
    )
    return f"""{WITH_GATE},
        dim_location AS (FROM silver_locations), dim_date AS ({DIM_DATE}), news AS ({new_rows_sql})
        SELECT IF(target IN {tuple(star_tables)}, 'star', split_part(target, '_', 1)) AS stage, target,
               row_count, new_rows, amount, NULL::DECIMAL(5, 2) AS overall_score
        FROM ({control_totals_sql(*_SILVER_NAMES, *MART_NAMES, *star_tables)}) LEFT JOIN news USING (target)
        UNION ALL
        SELECT 'bronze', target, new_rows, NULL, NULL, NULL FROM news
        WHERE target IN {tuple(SOURCE_TABLES)}
        UNION ALL
        SELECT 'gate', 'dq_quarantine_trips', failed, NULL, NULL, overall_score FROM gate"""


DAILY_RUN_SECOND_DAY = f"""
    SELECT 1::BIGINT AS run_no, *
    FROM {_with_source_filter(_run_totals_sql("true").replace("2026-10-01", "2026-09-30"), UP_TO_FIRST_DAY)}
    UNION ALL SELECT 2, * FROM ({_run_totals_sql(f"NOT {UP_TO_FIRST_DAY}")})"""

# Null out driver_id for deleted trip IDs. A deleted row that survives deduplication is then
# dropped, without an older version taking its place.
HARD_DELETES_TO_GOLD = _compare_totals_sql(
    list(_REVENUE),
    trips=f"""
        SELECT * REPLACE (
            IF(trip_id IN (SELECT trip_id FROM {LATEST_CHANGES} WHERE change_operation = 'D'),
               NULL, driver_id) AS driver_id)
        FROM trips""",
)

_REVISED_SOURCES = {
    "drivers": "SELECT * REPLACE (upper(trim(license_number, ' ')) AS license_number) FROM drivers",
    "trips": """
        SELECT * REPLACE (
            IF(fare_amount >= 0, fare_amount, 0) + coalesce(tip_amount, 0)
                + coalesce(tax_amount, 0) AS total_amount)
        FROM trips""",
}
_PRICES = WITH_GATE + " UNION ALL ".join(
    f" SELECT '{table}' AS target, [{key}] AS row_key, {revenue} AS price FROM {table}"
    for table, (key, revenue) in _REVENUE.items()
)

REPLAY_FROM_BRONZE = f"""
    SELECT totals.*, IF(amount_after IS NULL, NULL, coalesce(repriced, 0)) AS rows_repriced
    FROM ({_compare_totals_sql([*_SILVER_NAMES, *MART_NAMES], **_REVISED_SOURCES)}) totals
    LEFT JOIN (
        SELECT target, count(*) AS repriced
        FROM ({_PRICES}) earlier JOIN {with_table_overrides(_PRICES, **_REVISED_SOURCES)} later
        USING (target, row_key) WHERE earlier.price <> later.price GROUP BY target)
    USING (target)"""

_CATALOG_TABLES = f"""{WITH_GATE}
    SELECT target AS table_name, split_part(target, '_', 1) AS layer, row_count, amount,
           'data-engineering' AS owner_tag, 'daily' AS refresh_tag,
           target IN ('silver_drivers', 'silver_customers') AS has_pii
    FROM ({control_totals_sql(*_SILVER_NAMES, *MART_NAMES, silver_payments="amount")})"""

CATALOG_LASTING_NAMES = f"""
    SELECT 1::BIGINT AS phase, * FROM {_with_source_filter(_CATALOG_TABLES, BASELINE_FILTER)}
    UNION ALL SELECT 2, * FROM ({_CATALOG_TABLES})"""

LAKE_TOTALS_WITHOUT_FILES = f"""{WITH_GATE}, dq_quarantine_trips AS (FROM quarantine)
    SELECT 'bronze' AS stage, * FROM ({control_totals_sql(*SOURCE_TABLES)})
    UNION ALL SELECT 'silver', * FROM ({control_totals_sql(*_SILVER_NAMES)})
    UNION ALL SELECT 'gate', * FROM ({control_totals_sql("dq_quarantine_trips")})
    UNION ALL SELECT 'gold', * FROM ({control_totals_sql(*MART_NAMES)})"""
