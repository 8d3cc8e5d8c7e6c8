"""End-to-end tests for the daily pipeline and the CLI."""

from dataclasses import replace

import pytest

from farelake import cli
from farelake.bronze.bulk import backfill
from farelake.bronze.watermarks import WatermarkControl
from farelake.monitoring.alerts import alert_log
from farelake.monitoring.audit import audit_log
from farelake.plans.daily import DailyRun, catch_up_silver
from farelake.plans.queries import daily_master_run
from farelake.quality.gate import GateMode, QualityBelowThreshold
from farelake.silver.entities import TRIPS
from farelake.silver.tables import stored
from farelake.sources.lake import GOLD, QUARANTINE, Lake
from tests.compare import column, values
from tests.rows import (
    MemorySource,
    change_record,
    customer,
    driver,
    make_dataframe,
    location,
    on,
    trip,
)


def test_halted_run_resumes_and_next_run_loads_incrementally(spark, lake):
    source = MemorySource(
        spark,
        trips=[trip(1), trip(2, driver_id=2)],
        drivers=[driver(1)],
        customers=[customer(1)],
        locations=[location(1)],
    )
    WatermarkControl(lake).start()
    monday_run = DailyRun(lake, source, "monday", on(2))
    with pytest.raises(QualityBelowThreshold):
        replace(monday_run, gate_mode=GateMode.HALT).execute()
    assert lake.tables(GOLD) == []

    stages_df = monday_run.execute().select("attempt", "stage", "run_status").distinct()
    assert values(stages_df) == [
        (1, "bronze", "Succeeded"),
        (1, "gate", "Failed"),
        (1, "silver", "Succeeded"),
        (2, "gate", "Succeeded"),
        (2, "gold", "Succeeded"),
    ]
    alert_types = column(alert_log(lake).read(), "alert_type")
    assert alert_types == ["DataQualityBelowThreshold", "PipelineFailure"]
    for _ in range(2):
        monday_run.execute()
    audit_ids = column(audit_log(lake, "run_audit").read(), "audit_id")
    assert len(audit_ids) == len(set(audit_ids))

    source.tables["drivers"].append(driver(2, 2))
    source.tables["trips"] += [trip(1, 2, total_amount=15.0), trip(3, 2)]
    DailyRun(lake, source, "tuesday", on(3)).execute()
    mart_df = spark.table("gold_driver_performance")
    assert values(mart_df, "driver_id", "total_trips", "total_revenue") == [
        (1, 2, 25),
        (2, 1, 10),
    ]
    assert column(lake.table(QUARANTINE, "silver_trips").read(), "_dq_run_id") == [
        "monday"
    ]


def test_silver_processes_each_backfill_once(spark, lake):
    source = MemorySource(
        spark, trips=[trip(1, 1), trip(2, 2), trip(1, 3, total_amount=30.0)]
    )
    for start_day, end_day in ((3, 3), (1, 2)):
        backfill(lake, source, "trips", on(start_day), on(end_day))
        catch_up_silver(lake, f"from day {start_day}", {"trips": TRIPS})
    assert values(stored(lake)("trips"), "trip_id", "total_amount") == [
        (1, 30),
        (2, 10),
    ]
    processed_counts = values(
        audit_log(lake, "job_audit").read(), "run_id", "records_processed"
    )
    assert processed_counts == [("from day 1", 2), ("from day 3", 1)]


def test_empty_source_produces_empty_tables_and_perfect_quality_score(
    spark, empty_source_dir
):
    outputs = values(
        daily_master_run(spark, empty_source_dir), "row_count", "overall_score"
    )
    assert outputs == [(0, 100), *[(0, None)] * 14]


def test_all_cli_commands_run_on_sample_data(spark, tmp_path, capsys):
    def run_cli(command, *extra_args):
        cli.main([*command.split(), *extra_args])
        return capsys.readouterr().out

    sample_dir = tmp_path / "source"
    date_arg = "--run-date 2026-03-31"
    lake_arg = f"--lake {tmp_path}/lake"
    source_arg = f"--source {sample_dir}"
    run_cli(f"sample {sample_dir} --trips 300 {date_arg}")
    stdout = run_cli(f"daily {lake_arg} {source_arg} {date_arg}")
    assert "100.00" in stdout and '{"overall_quality_score": 100.0}' in stdout
    assert '{"checked_table": "silver_drivers", "overall_quality' in run_cli(
        f"gate {lake_arg} {date_arg}"
    )
    spark.sql("CREATE SCHEMA reporting")
    assert "dim_location" in run_cli(
        f"star {lake_arg} {date_arg} --catalog-schema reporting"
    )
    assert spark.newSession().table("reporting.dim_date").count() == 365
    assert "NullCheck_trip_id" in run_cli(f"trace {lake_arg} {date_arg}")
    assert "subject" in run_cli(f"alerts {lake_arg}")
    assert "|300 " in run_cli(f"sql {lake_arg}", "SELECT count(*) FROM silver_payments")
    assert "gold_peak_zones" in run_cli(f"tables {lake_arg}")
    assert "Landed 0 rows" in run_cli(
        f"backfill {lake_arg} {source_arg} trips 2026-03-10 2026-03-12"
    )

    make_dataframe(spark, "trip_corrections").write.parquet(
        f"{sample_dir}/trip_corrections.parquet"
    )
    assert "outcome" in run_cli(f"replay {lake_arg} {source_arg} {date_arg}")
    run_cli(f"stream {lake_arg} trips {sample_dir}/trips.parquet")
    assert "now holds version 0" in run_cli(f"restore {lake_arg} silver_trips 0")
    assert "RESTORE" in run_cli(f"history {lake_arg} silver_trips")
    run_cli(f"maintain {lake_arg}")
    assert "Cloned 300 rows" in run_cli(
        f"clone {lake_arg} silver_trips {tmp_path}/sandbox"
    )
    run_cli(f"onboard {lake_arg} trip_corrections decided_at")
    run_cli(f"rebuild {lake_arg} {date_arg} --rules revised")
    assert "Restored silver_trips" in run_cli(f"rollback {lake_arg} rebuild-2026-03-31")
    run_cli(
        f"chain {lake_arg} {sample_dir}/trips.parquet {sample_dir}/payments.parquet"
    )
    assert stored(Lake(spark, f"{tmp_path}/lake"))("trips").count() == 300
    make_dataframe(spark, "trip_changes", change_record(1, "D", 7)).write.parquet(
        f"{sample_dir}/trip_changes.parquet"
    )
    assert "Deleted 1 trips" in run_cli(f"deletes {lake_arg} {source_arg} {date_arg}")
    with pytest.raises(SystemExit, match="no table missing"):
        run_cli(f"history {lake_arg} missing")


def test_cli_lists_and_runs_predefined_queries(spark, source_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "The ten drivers with the highest revenue." in capsys.readouterr().out
    cli.main(["query", "top_drivers", source_dir, "--output", f"{tmp_path}/top"])
    assert column(spark.read.parquet(f"{tmp_path}/top"), "place") == list(range(1, 11))
