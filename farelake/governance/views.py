"""Column masks and row filters as SQL views that evaluate the reader's role on every read.

The role comes from the session variable ``reader_role``. It defaults to null, which has no grants.
If the platform provides the reader's identity, pass that SQL expression as ``role_expr`` instead.
"""

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField

from farelake.operators.joins import union_all
from farelake.operators.merge import delete_where
from farelake.sources.readers import records_to_dataframe
from farelake.sources.schemas import FINANCIAL, PII, PUBLIC, SourceTable
from farelake.sources.sql_names import quote_literal, quote_identifier
from farelake.sources.table import Table

READER_ROLE = "system.session.reader_role"

# Classification tags that each role can read in addition to public columns.
ROLE_RIGHTS = {
    "data_engineers": (PII, FINANCIAL),
    "finance": (FINANCIAL,),
    "analysts": (),
}

MASK = "***MASKED***"

# Each policy record grants a role access to the rows matching one value, or to all rows.
POLICY_SCHEMA = "grantee string, granted_value string, all_rows boolean"


def get_column_tags(table: SourceTable) -> dict[str, str]:
    """Return the classification tag of each column in a source table."""
    return {field.name: field.tag for field in table.fields}


def register_masked_view(
    table: Table,
    view_name: str,
    tags: Mapping[str, str],
    permissions: Mapping[str, Collection[str]] = ROLE_RIGHTS,
    role_expr: str = READER_ROLE,
) -> None:
    """Register a view that masks each tagged column unless the role has access to its tag.

    Masked strings become ``***MASKED***``, including nulls, to avoid revealing missing values.
    Other types become null. Also registers the SQL function ``mask_text(value, visible)``.
    """
    spark = table.spark
    _declare_reader_role(spark)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION mask_text(value STRING, visible BOOLEAN)
            RETURNS STRING RETURN IF(visible, value, {quote_literal(MASK)})"""
    )

    def build_mask_expr(field: StructField) -> str:
        column = quote_identifier(field.name)
        tag = tags.get(field.name, PUBLIC)
        if tag == PUBLIC:
            return column
        allowed_roles = ", ".join(
            quote_literal(role)
            for role, granted_tags in permissions.items()
            if tag in granted_tags
        )
        is_visible = f"{role_expr} IN ({allowed_roles})" if allowed_roles else "false"
        if isinstance(field.dataType, StringType):
            return f"mask_text({column}, {is_visible}) AS {column}"
        return f"IF({is_visible}, {column}, NULL) AS {column}"

    def build_projection(current_table: Table) -> str:
        return ", ".join(map(build_mask_expr, current_table.snapshot().schema))

    _register_view_over_files(table, view_name, build_projection, "true")


def register_filtered_view(
    table: Table,
    view_name: str,
    column: str,
    policy: Table,
    role_expr: str = READER_ROLE,
) -> None:
    """Register a view that filters ``column`` to the values granted to the reader's role.

    Overlapping grants do not duplicate rows. Grants and revocations made in this session take
    effect immediately.
    """
    _declare_reader_role(table.spark)
    policy.register(f"{view_name}_policy")
    grants_clause = (
        f"FROM {quote_identifier(f'{view_name}_policy')} WHERE grantee = {role_expr}"
    )
    all_granted = f"(SELECT any(all_rows) {grants_clause})"
    value_granted = (
        f"{quote_identifier(column)} IN (SELECT granted_value {grants_clause})"
    )
    _register_view_over_files(
        table, view_name, lambda _: "*", f"{all_granted} OR {value_granted}"
    )


def grant(policy: Table, grantee: str, value: str | None = None) -> None:
    """Grant a role access to the rows matching ``value``, or to all rows if it is None."""
    record = {"grantee": grantee, "granted_value": value, "all_rows": value is None}
    policy.append(records_to_dataframe(policy.spark, [record], POLICY_SCHEMA))


def revoke(policy: Table, grantee: str, value: str | None = None) -> None:
    """Revoke a role's grants for ``value``, or all of its grants if ``value`` is None."""
    is_grantee = col("grantee") == grantee
    delete_where(
        policy,
        is_grantee if value is None else is_grantee & (col("granted_value") == value),
    )


def read_as(spark: SparkSession, view_name: str, roles: Iterable[str]) -> DataFrame:
    """Read a view as each role and union the results, adding ``reader_role`` for policy review."""
    original_role = spark.sql(f"VALUES ({READER_ROLE})").first()[0]
    role_dfs = []
    try:
        for role in roles:
            set_reader_role(spark, role)
            role_dfs.append(
                spark.table(view_name).select(lit(role).alias("reader_role"), "*")
            )
    finally:
        set_reader_role(spark, original_role)
    return union_all(role_dfs)


def set_reader_role(spark: SparkSession, role: str | None) -> None:
    """Set the reader role for queries defined later in this session."""
    _declare_reader_role(spark)
    spark.sql(f"SET VARIABLE {READER_ROLE} = :role", {"role": role})


def _declare_reader_role(spark: SparkSession) -> None:
    try:
        spark.sql(f"DECLARE VARIABLE {READER_ROLE} STRING")
    except AnalysisException as error:
        if error.getCondition() != "VARIABLE_ALREADY_EXISTS":
            raise


def _register_view_over_files(
    table: Table,
    view_name: str,
    build_projection: Callable[[Table], str],
    condition: str,
) -> None:
    """Register a view directly over a table's files to avoid exposing an unprotected base view."""

    def create_view(current_table: Table) -> None:
        current_table.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(view_name)} AS"
            f" SELECT {build_projection(current_table)} FROM ({current_table.query()}) WHERE {condition}"
        )

    table.follow(view_name, create_view)
