"""Predefined access policies over a directory of raw extracts, each queried as several roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from farelake.functions.numbers import MONEY
from farelake.governance import views
from farelake.operators.joins import lookup_join
from farelake.silver.entities import completed
from farelake.silver.tables import make_cleansing_reader
from farelake.sources import schemas
from farelake.sources.lake import CONTROL, GOLD, SILVER, Lake
from farelake.sources.readers import records_to_dataframe

# Row-level grants: the states whose trips each role can read.
STATE_GRANTS = (
    {"grantee": "unit_north", "granted_value": "XN"},
    {"grantee": "unit_south", "granted_value": "XS"},
    {"grantee": "unit_south", "granted_value": "XE"},
    {"grantee": "auditors", "all_rows": True},
)


def masked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with contact details unmasked for engineers and masked for analysts."""
    table = Lake.scratch(spark).table(SILVER, "silver_customers")
    table.overwrite(make_cleansing_reader(spark, source_dir)("customers"))
    tags = views.get_column_tags(schemas.CUSTOMERS)
    views.register_masked_view(table, "masked_customers", tags)
    return views.read_as(
        spark, "masked_customers", ["data_engineers", "analysts"]
    ).select(
        "reader_role",
        "customer_code",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "loyalty_tier",
    )


def masked_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return drivers and their earnings for each role, with tag-based column masking."""
    read_silver = make_cleansing_reader(spark, source_dir)
    trips_by_driver = completed(read_silver("trips")).groupBy("driver_id")
    earnings = trips_by_driver.agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    table = Lake.scratch(spark).table(GOLD, "gold_driver_earnings")
    table.overwrite(
        lookup_join(read_silver("drivers"), earnings, ["driver_id"]).select(
            "driver_code",
            "driver_status",
            "email",
            "phone",
            "license_number",
            zeroifnull("trips").alias("total_trips"),
            zeroifnull("revenue").cast(MONEY).alias("total_revenue"),
        )
    )
    tags = {
        **views.get_column_tags(schemas.DRIVERS),
        "total_revenue": schemas.FINANCIAL,
    }
    views.register_masked_view(table, "masked_driver_earnings", tags)
    return views.read_as(spark, "masked_driver_earnings", views.ROLE_RIGHTS)


def row_filter_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trips visible to each role: two business units, auditors and guests."""
    read_silver = make_cleansing_reader(spark, source_dir)
    state_lookup = read_silver("locations").selectExpr(
        "location_id AS pickup_location_id", "state_code"
    )
    trips = lookup_join(
        read_silver("trips"), state_lookup, ["pickup_location_id"]
    ).select("trip_code", "state_code", "trip_date", "total_amount")
    lake = Lake.scratch(spark)
    table = lake.table(GOLD, "gold_trips_by_state")
    policy = lake.table(CONTROL, "state_grants")
    table.overwrite(trips)
    policy.overwrite(records_to_dataframe(spark, STATE_GRANTS, views.POLICY_SCHEMA))
    views.register_filtered_view(table, "trips_by_unit", "state_code", policy)
    return views.read_as(
        spark, "trips_by_unit", ["unit_north", "unit_south", "auditors", "guests"]
    )
