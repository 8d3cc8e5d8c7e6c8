"""Tests for column masking, row-level security and the catalog. Contact details are synthetic."""

import pytest

from farelake.governance import views
from farelake.governance.catalog import catalog
from farelake.sources.lake import BRONZE, CONTROL, GOLD
from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import FINANCIAL, PII
from tests.compare import values


@pytest.fixture
def people(spark):
    return spark.sql("""VALUES (1, 'ada@example.com', 5, 'XN'), (2, NULL, 7, NULL)
           AS people(id, email, revenue, state)""")


@pytest.fixture
def table(lake, people):
    table = lake.table(GOLD, "gold_people")
    table.overwrite(people)
    return table


def test_masked_view_masks_values_and_nulls_for_unauthorized_roles(spark, table):
    views.register_masked_view(table, "people", {"email": PII, "revenue": FINANCIAL})
    visible_df = views.read_as(
        spark, "people", ["data_engineers", "finance", "o'stranger"]
    )
    assert values(visible_df, "reader_role", "email", "revenue") == [
        ("data_engineers", "ada@example.com", 5),
        ("data_engineers", None, 7),
        ("finance", views.MASK, 5),
        ("finance", views.MASK, 7),
        *[("o'stranger", views.MASK, None)] * 2,
    ]
    assert values(spark.table("people"), "email", "revenue") == [(views.MASK, None)] * 2
    assert spark.sql("SELECT * FROM people WHERE email = 'ada@example.com'").isEmpty()


def test_row_filter_deduplicates_overlapping_grants_and_denies_by_default(
    spark, lake, table
):
    grants = [
        *[{"grantee": "north", "granted_value": "XN"}] * 2,
        {"grantee": "auditors", "granted_value": "XN"},
        {"grantee": "auditors", "all_rows": True},
        {"grantee": "blank"},
    ]
    policy = lake.table(CONTROL, "grants")
    policy.overwrite(records_to_dataframe(spark, grants, views.POLICY_SCHEMA))
    views.register_filtered_view(table, "own_people", "state", policy)
    visible_df = views.read_as(
        spark, "own_people", ["north", "auditors", "blank", "guests"]
    )
    assert values(visible_df, "reader_role", "id") == [
        ("auditors", 1),
        ("auditors", 2),
        ("north", 1),
    ]
    assert spark.table("own_people").isEmpty()


def test_grants_and_revocations_apply_to_existing_view(spark, lake, table):
    def get_visible_rows():
        visible_df = views.read_as(spark, "own_people", ["north", "auditors"])
        return values(visible_df, "reader_role", "id")

    policy = lake.table(CONTROL, "grants")
    views.grant(policy, "north", "XN")
    views.register_filtered_view(table, "own_people", "state", policy)
    assert get_visible_rows() == [("north", 1)]
    views.grant(policy, "auditors")
    views.revoke(lake.table(CONTROL, "grants"), "north", "XN")
    assert get_visible_rows() == [("auditors", 1), ("auditors", 2)]
    views.revoke(policy, "auditors")
    assert get_visible_rows() == []


def test_masking_registers_no_unmasked_view_and_covers_appended_rows(
    spark, table, people
):
    views_before = set(values(spark.sql("SHOW VIEWS"), "viewName"))
    views.register_masked_view(table, "guarded", {"email": PII})
    assert set(values(spark.sql("SHOW VIEWS"), "viewName")) - views_before == {
        ("guarded",)
    }
    table.append(people)
    assert values(spark.table("guarded"), "email") == [(views.MASK,)] * 4


def test_catalog_classifies_table_by_most_sensitive_column(lake, people):
    lake.table(BRONZE, "people").overwrite(people)
    lake.table(GOLD, "gold_earnings").overwrite(people.drop("email"))
    lake.table(GOLD, "gold_states").overwrite(people.select("state"))
    assert values(catalog(lake), "table_name", "row_count", "classification") == [
        ("bronze_people", 2, "PII"),
        ("gold_earnings", 2, "Financial"),
        ("gold_states", 2, "Public"),
    ]
