"""Tests for versioned tables: commits, schemas, time travel, clones and maintenance."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, posexplode

from farelake.operators.merge import delete_where
from farelake.session import parallel_map
from farelake.sources.evolution import SchemaMismatchError
from farelake.sources.files import HadoopFileSystem
from farelake.sources.lake import SILVER
from farelake.sources.scratch import materialize, new_scratch_path, scratch_scope
from farelake.versioning import history, maintenance
from farelake.versioning.queries import cluster_by_driver_and_date
from tests.compare import column, values
from tests.rows import at


@pytest.fixture
def numbers(spark):
    return lambda start, end: spark.range(start, end, 1, 2).selectExpr(
        "id", "id DIV 10 AS tens"
    )


@pytest.fixture
def table(lake, numbers):
    """Create a table with IDs 0 to 19 committed on day 1 and IDs 20 to 29 appended on day 10."""
    table = lake.table(SILVER, "numbers", "tens", required=["id"])
    table.overwrite(numbers(0, 20), committed_at=at(1))
    table.append(numbers(20, 30), committed_at=at(10))
    return table


def get_input_files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_staged_write_is_not_visible_before_commit(table, numbers):
    table.stage(numbers(30, 40))
    assert table.read().count() == 30
    assert values(history.history(table), "version", "row_count") == [(0, 20), (1, 30)]


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/0.json"
    fs.publish_json(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_json(path, "second")
    assert fs.read_json(path) == "first"


def test_partition_column_filter_prunes_partitions(table, capsys):
    table.read().where("tens = 2").explain("formatted")
    assert "PartitionFilters: [isnotnull(tens" in capsys.readouterr().out


def test_arbitrary_strings_round_trip_as_partition_values(spark, lake):
    statuses = [
        "",
        " A",
        "A\t",
        "a/b=c%20",
        "007",
        "É",
        "X" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    df = spark.range(1).select(posexplode(lit(statuses)).alias("id", "status"))
    table = lake.table(SILVER, "statuses", "status")
    table.overwrite(df)
    assert values(table.read()) == list(enumerate(statuses))
    delete_where(table, col("status") == "")
    assert values(table.read()) == list(enumerate(statuses))[1:]


def test_append_with_same_batch_id_is_idempotent(table, numbers):
    for _ in range(2):
        table.append(numbers(30, 35), batch="late")
    assert column(table.read(), "id") == list(range(35))


def test_replace_partitions_preserves_other_files_and_rejects_out_of_scope_rows(
    table, numbers
):
    unaffected_files = get_input_files(table.read(partitions=[0]))
    table.replace_partitions(numbers(10, 12), [1, 2])
    assert column(table.read(), "id") == list(range(12))
    assert get_input_files(table.read(partitions=[0])) == unaffected_files
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace_partitions(numbers(0, 12), [1])
    assert table.version().number == 2


@pytest.mark.parametrize(
    "columns, evolve, reason",
    [
        (["id", "tens", "1 AS extra"], False, "extra_column extra"),
        (["string(id) AS id", "tens"], True, "type_mismatch id"),
        (["tens", "1 AS extra"], True, "missing_required id"),
    ],
)
def test_schema_mismatch_prevents_commit(table, numbers, columns, evolve, reason):
    with pytest.raises(SchemaMismatchError, match=reason):
        table.append(numbers(30, 31).selectExpr(*columns), evolve=evolve)
    assert table.version().number == 1


def test_schema_evolution_adds_column_without_rewriting_files(table, numbers):
    old_files = get_input_files(table.read())
    table.append(numbers(30, 31).withColumn("extra", lit(7)), evolve=True)
    assert values(table.read().where("id >= 29"), "id", "extra") == [
        (29, None),
        (30, 7),
    ]
    assert old_files < get_input_files(table.read())
    assert table.read(1).columns == ["id", "tens"]


def test_restore_reverts_rows_and_metadata_and_is_reversible(table, numbers):
    table.append(numbers(30, 31), marks={"position": 5})
    history.restore(table, 0)
    assert (table.read().count(), table.mark("position")) == (20, None)
    history.restore(table, 2)
    assert (table.read().count(), table.mark("position")) == (31, 5)


def test_shallow_clone_copies_no_data_and_leaves_source_unchanged(table, tmp_path):
    clone = history.shallow_clone(table, str(tmp_path / "clone"))
    assert not list((tmp_path / "clone").rglob("*.parquet"))
    assert delete_where(clone, col("id") >= 15).deleted == 15
    assert clone.expire(through=0) == []
    assert (clone.read().count(), table.read().count()) == (15, 30)


def test_deep_clone_references_only_its_own_files(table, tmp_path):
    clone = history.deep_clone(table, str(tmp_path / "archive"), 0)
    assert values(clone.read()) == values(table.read(0))
    assert all(
        file.is_relative_to(tmp_path / "archive")
        for file in get_input_files(clone.read())
    )
    assert values(history.history(clone), "operation", "source_version") == [
        ("DEEP CLONE", 0)
    ]
    with pytest.raises(FileExistsError):
        history.deep_clone(table, str(tmp_path / "archive"))


def test_compaction_aborts_on_concurrent_delete(lake, table, numbers, monkeypatch):
    table.append(numbers(0, 5))
    original_stage = table.stage

    def stage_with_concurrent_delete(*args, **kwargs):
        delete_where(lake.table(SILVER, "numbers"), col("id") < 5)
        return original_stage(*args, **kwargs)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_delete)
    with pytest.raises(FileExistsError, match="Another writer"):
        maintenance.compact(table)
    assert column(table.read(), "id") == list(range(5, 30))


def test_single_partition_is_compacted_without_shuffle(
    table, numbers, monkeypatch, capsys
):
    table.append(numbers(0, 5))
    original_stage = table.stage

    def explain_and_stage(df, *args, **kwargs):
        df.explain()
        return original_stage(df, *args, **kwargs)

    monkeypatch.setattr(table, "stage", explain_and_stage)
    maintenance.compact(table)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert (len(get_input_files(table.read())), table.read().count()) == (3, 35)


def test_rewrite_aborts_when_rows_change(table, monkeypatch):
    monkeypatch.setattr(maintenance, "z_order", lambda df, *args: df.where("id > 0"))
    with pytest.raises(maintenance.RewriteMismatchError):
        maintenance.cluster(table, ["id"], files=2)
    assert table.version().number == 1


def test_expire_versions_lists_directories_from_other_runs_without_deleting(
    lake, table, numbers
):
    old_files = get_input_files(table.read())
    reopened = lake.table(SILVER, "numbers")
    reopened.overwrite(numbers(0, 1), committed_at=at(11))
    unused_dirs = maintenance.expire_versions(reopened, timedelta(0), now=at(12))
    assert {Path(urlparse(uri).path) for uri in unused_dirs} == {
        file.parent for file in old_files
    }
    assert all(file.exists() for file in old_files)


def test_clustering_enables_data_skipping_on_both_columns(spark, source_dir):
    pdf = cluster_by_driver_and_date(spark, source_dir).toPandas()
    assert pdf.file_no.between(0, 63).all()
    assert pdf.file_no.value_counts(normalize=True).max() <= 0.05
    for col_name in ("driver_id", "trip_date"):
        ranges = pdf.groupby("file_no")[col_name].agg(["min", "max"]).to_numpy()
        files_per_lookup = sum(
            pdf[col_name].between(low, high).mean() for low, high in ranges
        )
        assert files_per_lookup <= len(ranges) / 2


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, numbers):
    assert new_scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    unscoped_df = materialize(numbers(0, 3))
    with scratch_scope(spark):
        (scoped_df,) = parallel_map(spark, materialize, [numbers(0, 5)])
        files = get_input_files(scoped_df)
        assert scoped_df.count() == 5
    assert files and not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "rows")


@pytest.mark.usefixtures("both_plans")
def test_file_count_per_partition_is_independent_of_task_count(spark, lake):
    for num_tasks in (1, 32):
        table = lake.table(SILVER, f"written_by_{num_tasks}", "part")
        table.overwrite(
            spark.range(0, 3200, 1, num_tasks).selectExpr("id", "id % 5 AS part")
        )
        assert len(table.read().inputFiles()) == 5


def test_compaction_merges_old_batches_and_keeps_recent_ones_replaceable(lake, numbers):
    table = lake.table(SILVER, "landings")
    for day in (1, 2, 3, 20):
        table.append(
            numbers(10 * day, 10 * day + 10), batch=f"day {day}", committed_at=at(day)
        )
    maintenance.maintain(table, now=at(21))
    rows_per_batch = {folder.batch: folder.rows for folder in table.snapshot().folders}
    assert (
        rows_per_batch == {None: 20, "day 3": 10, "day 20": 10}
        and len(get_input_files(table.read())) == 3
    )
    table.append(numbers(200, 210), batch="day 20")
    assert table.read().count() == 40


def test_sorted_compaction_writes_non_overlapping_ranges_and_is_idempotent(spark, lake):
    table = lake.table(SILVER, "sorted", "part")
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "hash(id) AS key", "int(id % 100 = 0) AS part"
    )
    table.commit(table.stage(df, keep_layout=True), "WRITE")
    compacted = maintenance.compact(table, 60_000, order_by=["key"]).snapshot
    keys_by_file = (
        compacted.read(spark, with_files=True).toPandas().groupby(["part", "_file"]).key
    )
    assert keys_by_file.is_monotonic_increasing.all()
    ranges = keys_by_file.agg(["min", "max"]).sort_values("min")
    assert (len(ranges.loc[0]), len(ranges.loc[1])) == (3, 1)
    assert ranges.loc[0].stack().is_monotonic_increasing
    assert maintenance.compact(table, 60_000, order_by=["key"]).snapshot == compacted
