"""Tests for deduplication, joins, ranking and data layout under small- and large-table plans."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from farelake.operators.dedup import latest_per_key
from farelake.operators.diff import compare_rows, fingerprint
from farelake.operators.joins import flag_orphans, lookup_join
from farelake.operators.layout import z_order
from farelake.operators.ranking import exact_quantiles, with_row_number, with_ranks
from farelake.operators.sizing import is_small, materialize_for_reuse
from tests.compare import column, values

ROW_COUNT = 3000


def skewed_key(row_id):
    return 0 if row_id % 3 == 0 else None if row_id % 50 == 1 else row_id % 200


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN id % 200 END AS key"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE shuffle partition coalescing so tests can inspect the row distribution."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_deduplication_applies_window_group_limit_before_shuffle(skewed, capsys):
    latest_df = latest_per_key(skewed, ["key"], ["id"])
    assert dict(values(latest_df, "key", "id")) == {
        skewed_key(n): n for n in range(ROW_COUNT)
    }
    latest_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.usefixtures("both_plans")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(150).selectExpr("id % 100 AS key", "id AS label")
    expected_df = skewed.join(lookup_df, "key", how)
    assert values(
        lookup_join(skewed, lookup_df, ["key"], how), *expected_df.columns
    ) == values(expected_df)


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_matches_lookup_key_of_narrower_type(spark, skewed):
    lookup_df = spark.range(1).selectExpr("int(id) AS key")
    matched_ids = column(lookup_join(skewed, lookup_df, ["key"], "inner"), "id")
    assert matched_ids == [
        row_id for row_id in range(ROW_COUNT) if skewed_key(row_id) == 0
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_uniformly_distributed_keys_are_not_salted(spark, skewed, capsys):
    lookup_join(skewed, spark.range(ROW_COUNT), ["id"]).explain()
    assert "_salt" not in capsys.readouterr().out


@pytest.mark.usefixtures("large_table_plans", "uncoalesced")
def test_large_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(200).selectExpr("id AS key", "id AS label")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"])) < 1 / 4


@pytest.mark.usefixtures("both_plans")
def test_flag_orphans_ignores_null_keys_and_duplicate_parents(spark, skewed):
    parents_df = spark.range(300).selectExpr("id % 100")
    flagged_df = flag_orphans(skewed, "key", parents_df, "orphan")
    assert values(flagged_df, "id", "orphan") == [
        (n, (skewed_key(n) or 0) >= 100) for n in range(ROW_COUNT)
    ]


@pytest.mark.usefixtures("both_plans")
def test_row_numbers_start_at_one_per_group(skewed):
    key_counts, expected = Counter(), []
    for row_id in range(ROW_COUNT):
        key_counts[skewed_key(row_id)] += 1
        expected.append((row_id, key_counts[skewed_key(row_id)]))
    assert (
        values(with_row_number(skewed, "place", ["key"], ["id"]), "id", "place")
        == expected
    )


@pytest.mark.usefixtures("large_table_plans", "uncoalesced")
def test_row_numbering_distributes_hot_key_across_partitions(skewed):
    numbered_df = with_row_number(skewed, "place", ["key"], ["id"])
    assert largest_task_share(numbered_df.filter("key = 0")) < 0.8


@pytest.mark.usefixtures("both_plans")
def test_tied_rows_share_rank_and_leave_gaps(spark):
    df = spark.sql(
        """VALUES (1, 'a', 9), (2, 'a', 9), (3, 'a', 5), (4, NULL, 7), (5, NULL, 5), (6, 'a', NULL)
           AS rows(id, team, score)"""
    )
    ranked_df = with_ranks(df, "score", {"overall": [], "in_team": ["team"]})
    expected = [(1, 1, 1), (2, 1, 1), (3, 4, 3), (4, 3, 1), (5, 4, 2), (6, 6, 4)]
    assert values(ranked_df, "id", "overall", "in_team") == expected


@pytest.mark.usefixtures("both_plans")
def test_exact_quantiles_use_nearest_rank(spark):
    df = spark.range(1, 101).selectExpr(
        "id", "IF(id <= 4, id, NULL) few", "int(NULL) none"
    )
    quantiles = exact_quantiles(df, {"id": 0.07, "few": 0.3, "none": 0.5})
    assert quantiles == {"id": 7, "few": 2, "none": None}


@pytest.mark.usefixtures("large_table_plans")
def test_only_shuffled_dataframes_are_materialized(skewed):
    assert not is_small(skewed)
    assert materialize_for_reuse(skewed) is skewed
    assert materialize_for_reuse(latest_per_key(skewed, ["key"], ["id"])).inputFiles()


def test_row_comparison_is_null_safe(spark):
    old_df = spark.sql("VALUES (1, NULL), (2, NULL), (3, 'x') AS rows(id, text)")
    new_df = spark.sql("VALUES (1, NULL), (2, 'x'), (4, NULL) AS rows(id, text)")
    changes = values(
        compare_rows(old_df, new_df, ["id"]), "id", "change_type", "changed_columns"
    )
    assert changes == [
        (2, "changed", ["text"]),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_fingerprint_ignores_ordering_but_detects_null_position(spark, skewed):
    assert fingerprint(skewed) == fingerprint(skewed.orderBy("key").select("key", "id"))
    left_df, right_df = (
        spark.sql(f"VALUES ({row})") for row in ("1, int(NULL)", "int(NULL), 1")
    )
    assert fingerprint(left_df) != fingerprint(right_df)


def test_z_order_preserves_rows_and_distributes_hot_key_across_partitions(skewed):
    clustered_df = z_order(skewed, ["key"], 12)
    assert column(clustered_df, "id") == list(range(ROW_COUNT))
    assert largest_task_share(clustered_df) < 1 / 6


def test_z_order_rejects_string_columns(skewed):
    with pytest.raises(TypeError, match="Cannot cluster by text"):
        z_order(skewed.selectExpr("string(id) AS text"), ["text"], 2)
