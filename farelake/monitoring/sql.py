"""DuckDB reference SQL over the raw logs, used to independently verify the monitoring queries."""

from farelake.quality.sql import score
from farelake.silver.sql import seconds_between

_DURATION_SECONDS = seconds_between("start_time", "end_time")

AUDIT_STORE_APPEND = f"""
    SELECT audit_id, flow_name, run_id, trigger_type, source_table, start_time, end_time,
           {_DURATION_SECONDS} AS duration_seconds, run_status, records_read, records_written,
           records_rejected, error_message
    FROM run_audit"""

RUN_TRACE = """
    WITH steps (log_no, audit_id, run_id, event_time, step_name, target, outcome, records) AS (
        SELECT 1, audit_id, run_id, start_time, flow_name, source_table, run_status, records_read
        FROM run_audit
        UNION ALL
        SELECT 2, audit_id, run_id, start_time, job_name, target_table, run_status,
               records_processed
        FROM job_audit
        UNION ALL
        SELECT 3, audit_id, run_id, execution_datetime, rule_name, checked_table,
               IF(records_failed > 0, severity, 'Passed'), records_checked
        FROM quality_audit)
    SELECT ['run', 'job', 'quality'][log_no] AS audit_log, audit_id, run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY event_time, log_no, audit_id) AS step_no,
           event_time, step_name, target, outcome, records,
           bool_or(log_no < 3 AND outcome = 'Failed') OVER (PARTITION BY run_id) AS run_has_failure
    FROM steps"""

FAILURE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{log_type}' AS audit_log, {step_column} AS step_name, coalesce({target_column}, 'none') AS target,
           date_trunc('month', start_time)::DATE AS month_start, count(*) AS attempts,
           count(*) FILTER (run_status = 'Succeeded') AS succeeded,
           count(*) FILTER (run_status = 'Failed') AS failed,
           count(*) FILTER (run_status = 'Running') AS running,
           count(DISTINCT run_id) FILTER (run_status = 'Failed') AS failed_runs,
           avg({_DURATION_SECONDS}) FILTER (run_status = 'Succeeded') AS avg_seconds,
           max({_DURATION_SECONDS}) FILTER (run_status = 'Succeeded') AS max_seconds,
           last(error_message ORDER BY start_time, audit_id) FILTER (run_status = 'Failed')
               AS last_error
    FROM {log_type}_audit GROUP BY 2, 3, 4"""
    for log_type, step_column, target_column in (
        ("run", "flow_name", "source_table"),
        ("job", "job_name", "target_table"),
    )
)

UNRESOLVED_STEPS = f"""
    WITH entries AS (
        SELECT flow_name AS step_name, source_table AS target, * FROM run_audit
        UNION ALL BY NAME
        SELECT job_name AS step_name, target_table AS target, * FROM job_audit),
    steps AS (
        SELECT *, count(DISTINCT start_time) OVER step AS attempts,
               {seconds_between("start_time", "TIMESTAMP '2026-10-01 01:00:00'")} AS age,
               CASE step_name WHEN 'table_ingest' THEN 7200 WHEN 'cleanse' THEN 5400
                              ELSE 43200 END AS timeout,
               CASE step_name WHEN 'table_ingest' THEN 3 WHEN 'cleanse' THEN 2
                              WHEN 'build_marts' THEN 2 ELSE 0 END AS retries
        FROM entries WINDOW step AS (PARTITION BY run_id, step_name, target)
        QUALIFY row_number() OVER (step ORDER BY start_time DESC, end_time DESC, audit_id DESC) = 1)
    SELECT run_id, step_name, target, attempts, start_time, error_message,
           CASE WHEN run_status = 'Running' THEN 'timed_out'
                WHEN attempts <= retries THEN 'retry_due' ELSE 'out_of_retries' END AS state
    FROM steps WHERE run_status = 'Failed' OR (run_status = 'Running' AND age > timeout)"""

ROW_COUNT_RECONCILIATION = """
    SELECT r.run_id, source_table, records_read, records_written, records_processed,
           CASE WHEN records_read + records_written IS NULL THEN 'COUNT_MISSING'
                WHEN records_read <> records_written THEN 'BRONZE_ROWCOUNT_MISMATCH'
                WHEN records_processed IS NULL THEN 'SILVER_MISSING'
                WHEN records_processed = records_written THEN 'OK'
                ELSE 'SILVER_MISMATCH' END AS verdict
    FROM run_audit r
    LEFT JOIN job_audit j ON j.run_id = r.run_id AND target_table = 'silver_' || source_table
                         AND j.run_status = 'Succeeded'
    WHERE r.run_status = 'Succeeded' AND flow_name = 'table_ingest' AND source_table IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.run_id, source_table
        ORDER BY r.start_time DESC, r.audit_id DESC, j.start_time DESC, j.audit_id DESC) = 1"""

QUALITY_SCORE_TREND = """
    SELECT *, lag(score) OVER (PARTITION BY layer_name, checked_table, rule_name
                               ORDER BY check_date) AS previous_score
    FROM (SELECT layer_name, checked_table, rule_name, execution_datetime::DATE AS check_date,
                 count(*) AS executions, sum(checked)::BIGINT AS records_checked,
                 sum(failed)::BIGINT AS records_failed,
                 IF(sum(checked) = 0, 100, 100 * sum(checked - failed) / sum(checked)) AS score,
                 min(IF(checked = 0, 100, 100 * (checked - failed) / checked)) AS worst_score
          FROM (SELECT * RENAME (records_checked AS checked, records_failed AS failed)
                FROM quality_audit)
          GROUP BY 1, 2, 3, 4)"""

ALERT_EVENTS_WITHOUT_PAYLOAD = f"""
    SELECT 'PipelineFailure' AS alert_type, audit_id, run_id, flow_name AS source_name,
           error_message AS failure_reason, NULL AS quality_score,
           coalesce(end_time, start_time) AS alert_time
    FROM run_audit WHERE run_status = 'Failed'
    UNION ALL
    SELECT 'JobFailure', audit_id, run_id, job_name, error_message, NULL,
           coalesce(end_time, start_time)
    FROM job_audit WHERE run_status = 'Failed'
    UNION ALL
    SELECT 'DataQualityBelowThreshold', max(audit_id), run_id, 'daily_master', NULL,
           {score("max(records_checked)", "sum(records_failed)")} AS run_score,
           max(execution_datetime)
    FROM (SELECT * FROM quality_audit WHERE checked_table = 'silver_trips'
          QUALIFY row_number() OVER (PARTITION BY run_id, rule_name
                                     ORDER BY execution_datetime DESC, audit_id DESC) = 1)
    GROUP BY run_id HAVING run_score < 95"""


def _json_string_field(name: str) -> str:
    return f"IF(json_type(body, '$.{name}') = 'VARCHAR', body ->> '$.{name}', NULL)"


_WITH_ROUTED = f"""
    WITH members AS (
        SELECT request_id, received_at, {_json_string_field("alertType")} AS alert_type,
               {_json_string_field("runId")} AS run_id, {_json_string_field("timestamp")} AS sent_at,
               coalesce({_json_string_field("pipelineName")}, '') AS source_name,
               body ->> '$.qualityScore' AS score,
               alert_type IN ('PipelineFailure', 'JobFailure') AS critical
        FROM (SELECT *, IF(json_valid(payload), payload, NULL) AS body FROM alert_requests)),
    routed AS (
        SELECT request_id, alert_type, run_id, IF(critical, 'CRITICAL', 'WARNING') AS severity,
               IF(critical, '[CRITICAL] ' || alert_type, '[WARNING] Data Quality Below Threshold')
                   || ' - ' || source_name AS subject,
               IF(critical, 'High', 'Normal') AS importance, critical AS post_to_chat,
               critical AND (isodow(received_at) > 5 OR hour(received_at) NOT BETWEEN 9 AND 16)
                   AS page_on_call
        FROM members WHERE alert_type || run_id || sent_at IS NOT NULL)"""

ALERT_ROUTING = f"""{_WITH_ROUTED}
    SELECT request_id, severity IS NOT NULL AS is_valid, routed.* EXCLUDE (request_id)
    FROM alert_requests LEFT JOIN routed USING (request_id)"""

ALERT_DIGEST = f"""{_WITH_ROUTED}
    SELECT received_at::DATE AS digest_date, subject, count(*) AS alert_count,
           count(DISTINCT routed.run_id) AS run_count,
           min(TRY_CAST(score AS DECIMAL(22, 2))) AS lowest_score,
           max(received_at) AS last_received_at
    FROM routed JOIN members USING (request_id) WHERE NOT critical GROUP BY 1, 2"""
