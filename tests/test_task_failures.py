"""Tests for jobs whose tasks fail mid-execution and are retried, as on executor loss."""

import pytest
from pyspark import TaskContext

from farelake.bronze.ingest import get_bronze_table, ingest
from farelake.bronze.watermarks import WatermarkControl
from farelake.quality.gate import quarantine
from farelake.quality.rules import null_check
from farelake.silver.entities import TRIPS
from farelake.silver.tables import SilverTable
from farelake.sources.lake import SILVER
from farelake.sources.readers import FolderSource, read_table
from tests.compare import assert_same_rows
from tests.rows import on


class FlakySource(FolderSource):
    """Source whose read tasks fail on their first attempt, after yielding their rows."""

    def read(self, table):
        def yield_then_fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        df = super().read(table)
        return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


@pytest.fixture
def flaky(spark, source_dir):
    return FlakySource(spark, source_dir)


@pytest.fixture
def trips(spark, source_dir):
    return read_table(spark, source_dir, "trips")


def test_write_metrics_exclude_failed_task_attempts(lake, flaky, trips):
    row_count = trips.count()
    null_driver_count = trips.filter("driver_id IS NULL").count()
    WatermarkControl(lake).start(["trips"])
    (ingest_result,) = ingest(lake, flaky, "run", on(1))
    assert get_bronze_table(lake, "trips").read().count() == row_count
    assert ingest_result.nulls_in_required["driver_id"] == null_driver_count

    copy_version = lake.table(SILVER, "copy").overwrite(flaky.read("trips"))
    assert copy_version.snapshot.row_count == row_count
    rules = [null_check("driver_id")]
    (result,) = quarantine(
        lake, flaky.read("trips"), rules, "run", "Bronze", "trips"
    ).results
    assert (result.checked, result.failed) == (row_count, null_driver_count)


def test_upsert_does_not_drop_or_duplicate_rows_on_task_retry(lake, flaky, trips):
    silver = SilverTable(lake, TRIPS)
    for load_date_filter in ("load_date <= '2026-07-01'", "load_date > '2026-07-01'"):
        silver.upsert(flaky.read("trips").filter(load_date_filter), "run")
    expected_df = TRIPS.cleanse(trips)
    assert_same_rows(silver.table.read().select(expected_df.columns), expected_df)
