"""DuckDB SQL equivalents of the quality queries, run on raw tables as an independent check."""

from farelake.gold.sql import WITH_GOLD
from farelake.silver.sql import WITH_SILVER, rounded_ratio

# Row-level trip rules as (name, category, severity, failure condition).
SINGLE_TRIP_RULES = (
    ("NullCheck_trip_id", "Null", "Critical", "trip_id IS NULL"),
    ("NullCheck_driver_id", "Null", "Critical", "driver_id IS NULL"),
    ("NullCheck_customer_id", "Null", "Critical", "customer_id IS NULL"),
    (
        "RangeCheck_fare_amount",
        "Range",
        "Warning",
        "fare_amount NOT BETWEEN 0 AND 1000",
    ),
    (
        "RangeCheck_trip_distance_miles",
        "Range",
        "Warning",
        "trip_distance_miles NOT BETWEEN 0 AND 500",
    ),
    (
        "DateValidityCheck_pickup_datetime",
        "Format",
        "Critical",
        "pickup_datetime NOT BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2026-10-01 01:00:00'",
    ),
    (
        "ReferentialCheck_driver_id",
        "Referential",
        "Critical",
        "(driver_id IN (SELECT driver_id FROM silver_drivers)) IS NOT TRUE",
    ),
    (
        "ReferentialCheck_customer_id",
        "Referential",
        "Critical",
        "(customer_id IN (SELECT customer_id FROM silver_customers)) IS NOT TRUE",
    ),
)
_DUPLICATE_RULE = (
    "DuplicateCheck_trip_code",
    "Duplicate",
    "Warning",
    "trip_code IN (SELECT trip_code FROM silver_trips GROUP BY 1 HAVING count(*) > 1)",
)
_TRIP_RULES = (*SINGLE_TRIP_RULES, _DUPLICATE_RULE)
_RULES_FAILED = " + ".join(
    f"(({condition}) IS TRUE)::INT" for *_, condition in SINGLE_TRIP_RULES
)
_FAILING_TRIPS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS rule_name, '{severity}' AS severity FROM silver_trips WHERE {condition}"
    for name, _, severity, condition in _TRIP_RULES
)


def score(checked: str, failed: str) -> str:
    """Return SQL for the pass percentage, rounded to two decimals; 100 if nothing was checked."""
    return f"coalesce({rounded_ratio(f'100 * ({checked} - {failed})', checked)}, 100)"


# WITH clause defining the Silver, Gold, quarantine and quality gate score CTEs.
WITH_GATE = f"""{WITH_GOLD},
    quarantine AS ({_FAILING_TRIPS}),
    gate AS (
        SELECT *, {score("checked", "failed")} AS overall_score, overall_score < 95 AS alert
        FROM (SELECT (SELECT count(*) FROM silver_trips) AS checked,
                     (SELECT count(*) FROM quarantine) AS failed))"""

QUALITY_GATE_RUN = WITH_GATE + " UNION ALL ".join(f"""
    SELECT '{name}' AS rule_name, '{category}' AS rule_category, '{severity}' AS severity,
           checked AS records_checked, records_failed,
           {score("checked", "records_failed")} AS rule_score, overall_score, alert
    FROM (SELECT *, (SELECT count(*) FROM quarantine WHERE rule_name = '{name}') AS records_failed
          FROM gate)""" for name, category, severity, _ in _TRIP_RULES)

DQ_QUARANTINE_TRIPS = f"""{WITH_GATE}
    SELECT trip_code, rule_name, severity, 'manual-run' AS run_id, trip_id, driver_id, customer_id,
           pickup_datetime, trip_distance_miles, fare_amount
    FROM quarantine"""

DQ_SCORES_BY_LOAD = f"""{WITH_SILVER},
    judged AS (
        SELECT load_date, {_RULES_FAILED}
               + (count(*) OVER (PARTITION BY load_date, trip_code) > 1)::INT AS failures
        FROM trips)
    SELECT load_date, count(*) AS records_checked, sum(failures)::BIGINT AS rule_failures,
           count(*) FILTER (failures > 0) AS rows_failed,
           {score("records_checked", "rule_failures")} AS sum_score,
           {score("records_checked", "rows_failed")} AS row_score, sum_score < 95 AS alert
    FROM judged GROUP BY load_date"""

DQ_GATED_PUBLISH = f"""{WITH_SILVER}
    SELECT trip_date, count(*) AS records_checked, count(*) FILTER (failures > 0) AS rows_failed,
           {score("records_checked", "rows_failed")} AS row_score, row_score >= 95 AS published,
           IF(published, count(*) FILTER (trip_status = 'COMPLETED'), NULL) AS completed_trips,
           IF(published, sum(IF(trip_status = 'COMPLETED', total_amount, 0)), NULL) AS revenue
    FROM (SELECT *, {_RULES_FAILED} AS failures FROM silver_trips) GROUP BY trip_date"""

_AMOUNT_COMPONENTS_SUM = (
    "coalesce(fare_amount, 0) + coalesce(tip_amount, 0) + coalesce(tax_amount, 0)"
)

DQ_CUSTOM_AMOUNT_RULES = f"""{WITH_SILVER},
    compared AS (
        SELECT trip_code, 'TotalMatchesParts' AS rule_name, trip_id, total_amount,
               {_AMOUNT_COMPONENTS_SUM} AS compared_amount
        FROM silver_trips
        UNION ALL
        SELECT trip_code, 'TotalMatchesPayments', trip_id, total_amount,
               (SELECT coalesce(sum(amount), 0) FROM silver_payments
                WHERE trip_id = completed.trip_id AND payment_status = 'SUCCESS')
        FROM completed)
    SELECT *, compared_amount - total_amount AS difference FROM compared WHERE difference <> 0"""

QUARANTINE_REPLAY = f"""{WITH_GATE},
    decided AS (
        SELECT t.*, correction_id, decision, fix FROM silver_trips t
        LEFT JOIN (SELECT * FROM trip_corrections QUALIFY row_number() OVER (
            PARTITION BY trip_code ORDER BY decided_at DESC, correction_id DESC) = 1) fix
        ON t.trip_code = fix.trip_code
        WHERE t.trip_code IN (SELECT trip_code FROM quarantine)),
    corrected AS (
        SELECT * REPLACE (
            coalesce(fix.driver_id, driver_id) AS driver_id,
            coalesce(fix.customer_id, customer_id) AS customer_id,
            coalesce(fix.pickup_datetime, pickup_datetime) AS pickup_datetime,
            coalesce(fix.trip_distance_miles, trip_distance_miles) AS trip_distance_miles,
            coalesce(fix.fare_amount, fare_amount) AS fare_amount)
        FROM decided WHERE decision = 'Replay'),
    replayed AS (SELECT * FROM corrected WHERE {_RULES_FAILED} = 0)
    SELECT trip_code, 'replayed' AS outcome, correction_id, driver_id, customer_id, pickup_datetime,
           trip_distance_miles, fare_amount, {_AMOUNT_COMPONENTS_SUM} AS total_amount
    FROM replayed
    UNION ALL
    SELECT trip_code, CASE decision WHEN 'WriteOff' THEN 'written_off'
                                    WHEN 'Replay' THEN 'still_failing' ELSE 'open' END,
           correction_id, driver_id, customer_id, pickup_datetime, trip_distance_miles, fare_amount,
           total_amount
    FROM decided ANTI JOIN replayed USING (trip_code)"""

_REQUIRED_COLUMNS = {
    "trips": ("driver_id", "customer_id", "fare_amount", "tip_amount", "tax_amount"),
    "payments": ("amount",),
    "customers": ("loyalty_tier",),
    "locations": ("latitude", "longitude"),
}
_PERSON_LENGTHS = {"first_name": 50, "last_name": 50, "email": 100, "phone": 20}
_LENGTHS = {
    "drivers": _PERSON_LENGTHS,
    "customers": _PERSON_LENGTHS,
    "payments": {"gateway_reference": 50},
    "locations": {"zone_name": 100},
}

DQ_REQUIRED_AND_LENGTH = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, '{kind}' AS rule_kind,
           count(*) AS records_checked, count(*) FILTER ({condition}) AS records_failed
    FROM {table}"""
    for table, column, kind, condition in (
        *(
            (t, c, "required", f"{c} IS NULL")
            for t in _REQUIRED_COLUMNS
            for c in _REQUIRED_COLUMNS[t]
        ),
        *(
            (t, c, "max_length", f"length({c}) > {max_length}")
            for t in _LENGTHS
            for c, max_length in _LENGTHS[t].items()
        ),
    )
)

_ACCEPTED_VALUES = (
    ("trips", "trip_status", "'COMPLETED', 'CANCELLED', 'NOSHOW'"),
    ("payments", "payment_method", "'CARD', 'WALLET', 'CASH', 'CORPORATE'"),
    ("payments", "payment_status", "'SUCCESS', 'FAILED', 'REFUNDED', 'PENDING'"),
    ("drivers", "driver_status", "'ACTIVE', 'INACTIVE', 'SUSPENDED'"),
)
_OUT_OF_BOUNDS = (
    ("trips", "customer_rating", "NOT BETWEEN 1 AND 5"),
    ("trips", "driver_rating", "NOT BETWEEN 1 AND 5"),
    ("trips", "trip_distance_miles", "< 0"),
    ("payments", "amount", "< 0"),
)

DQ_CHECK_CONSTRAINTS = " UNION ALL ".join(
    [
        f"""
        SELECT '{table}' AS source_table, '{column}' AS column_name,
               (SELECT count(*) FROM {table}) AS records_checked,
               coalesce(sum(copies), 0)::BIGINT AS records_failed,
               first(value ORDER BY copies DESC, value) AS top_bad_value
        FROM (SELECT upper(trim({column}, ' ')) AS value, count(*) AS copies
              FROM {table} GROUP BY 1)
        WHERE value NOT IN ({accepted_values})"""
        for table, column, accepted_values in _ACCEPTED_VALUES
    ]
    + [f"""
        SELECT '{table}', '{column}', count(*), count(*) FILTER ({column} {condition}), NULL
        FROM {table}""" for table, column, condition in _OUT_OF_BOUNDS]
)

DQ_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{entity}s' AS source_table, '{column}' AS column_name, load_date, {column} AS key_value,
           count(*) AS records_failed, count(DISTINCT whole_row) AS distinct_rows,
           count(DISTINCT {entity}_id) AS distinct_ids
    FROM {entity}s whole_row GROUP BY load_date, {column} HAVING count(*) > 1"""
    for entity, column in (
        ("trip", "trip_code"),
        ("payment", "payment_code"),
        ("customer", "customer_code"),
        ("location", "location_code"),
        ("driver", "driver_code"),
        ("driver", "license_number"),
    )
)

DQ_FOREIGN_KEYS = WITH_SILVER + " UNION ALL ".join(
    f"""
    SELECT 'silver_{child}' AS child_table, '{column}' AS column_name,
           'silver_{parent}s' AS parent_table, count(*) AS records_checked,
           count(*) - count({column}) AS null_keys, count(orphan) AS records_failed,
           count(DISTINCT orphan) AS missing_parents
    FROM (SELECT *, IF({column} IN (SELECT {parent}_id FROM silver_{parent}s), NULL, {column})
                        AS orphan FROM silver_{child})"""
    for child, column, parent in (
        ("trips", "driver_id", "driver"),
        ("trips", "customer_id", "customer"),
        ("trips", "pickup_location_id", "location"),
        ("trips", "dropoff_location_id", "location"),
        ("payments", "trip_id", "trip"),
        ("drivers", "home_location_id", "location"),
        ("customers", "home_location_id", "location"),
    )
)

VOLUME_ANOMALY = """
    WITH loads AS (
        SELECT 'trips' AS source_table, load_date FROM trips
        UNION ALL SELECT 'payments', load_date FROM payments),
    calendar AS (
        SELECT source_table,
               unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day
        FROM loads GROUP BY source_table),
    counted AS (
        SELECT calendar.source_table, day AS load_date, count(loads.load_date) AS row_count
        FROM calendar
        LEFT JOIN loads ON loads.source_table = calendar.source_table AND loads.load_date = day
        GROUP BY 1, 2),
    compared AS (
        SELECT *, IF(count(*) OVER week = 7, sum(row_count) OVER week, NULL) AS week_rows
        FROM counted
        WINDOW week AS (PARTITION BY source_table ORDER BY load_date
                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    SELECT source_table, load_date, row_count, week_rows / 7 AS baseline,
           7 * row_count / nullif(week_rows, 0) AS volume_ratio,
           CASE WHEN volume_ratio IS NULL THEN 'OK'
                WHEN 70 * row_count <= week_rows THEN 'Critical'
                WHEN 14 * row_count < week_rows OR 7 * row_count > 2 * week_rows THEN 'Warning'
                ELSE 'OK' END AS severity
    FROM compared"""


def _duplicate_rule(table: str, column: str) -> tuple[str, ...]:
    condition = f"{column} IN (SELECT {column} FROM silver_{table} GROUP BY 1 HAVING count(*) > 1)"
    return f"DuplicateCheck_{column}", "Duplicate", "Warning", condition


def _referential_rule(column: str, parent: str) -> tuple[str, ...]:
    condition = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent}_id FROM silver_{parent}s)"
    return f"ReferentialCheck_{column}", "Referential", "Critical", condition


_TABLE_RULES = {
    "trips": _TRIP_RULES,
    "payments": (
        _duplicate_rule("payments", "payment_id"),
        [
            part.replace("pickup_datetime", "processed_datetime")
            for part in SINGLE_TRIP_RULES[5]
        ],
        _referential_rule("trip_id", "trip"),
    ),
    "drivers": (
        _duplicate_rule("drivers", "driver_id"),
        _duplicate_rule("drivers", "license_number"),
        _referential_rule("home_location_id", "location"),
    ),
    "customers": (
        _duplicate_rule("customers", "customer_id"),
        _referential_rule("home_location_id", "location"),
    ),
    "locations": (
        ("RangeCheck_latitude", "Range", "Warning", "abs(latitude) > 90"),
        ("RangeCheck_longitude", "Range", "Warning", "abs(longitude) > 180"),
    ),
}
_ROW_RULE_COUNTS = " UNION ALL ".join(
    f"""SELECT 'silver_{table}', '{name}', '{category}', '{severity}', count(*),
               count(*) FILTER (fails)
        FROM (SELECT {condition} AS fails FROM silver_{table})"""
    for table, rules in _TABLE_RULES.items()
    for name, category, severity, condition in rules
)

QUALITY_GATE_ALL_TABLES = f"""{WITH_SILVER},
    row_rules (checked_table, rule_name, rule_category, severity, records_checked, records_failed)
        AS ({_ROW_RULE_COUNTS}),
    days AS (SELECT 'silver_' || source_table AS checked_table, severity FROM ({VOLUME_ANOMALY})),
    all_rules AS (
        FROM row_rules UNION ALL
        SELECT checked_table, 'VolumeCheck_load_date', 'Volume',
               IF(bool_or(severity = 'Critical'), 'Critical', 'Warning'), count(*),
               count(*) FILTER (severity <> 'OK')
        FROM days GROUP BY 1),
    scores AS (
        SELECT checked_table,
               {score("max(records_checked)", "sum(records_failed)")} AS overall_score
        FROM row_rules GROUP BY 1)
    SELECT all_rules.*, {score("records_checked", "records_failed")} AS rule_score, overall_score,
           (overall_score < 95)::BIGINT + (
               SELECT count(*) FROM days
               WHERE days.checked_table = scores.checked_table AND days.severity = 'Critical')
               AS alert_count
    FROM all_rules JOIN scores USING (checked_table)"""
