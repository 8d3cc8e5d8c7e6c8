"""Size checks for choosing between small-table and large-table query plans."""

from pyspark.sql import DataFrame

from farelake.sources.scratch import materialize


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which ignores reductions from filters or grouping."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast or process in a single task.

    Uses the same check as Spark's join planning, against ``spark.sql.autoBroadcastJoinThreshold``.
    Setting that to -1 therefore forces the large-table plans everywhere.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize a likely overestimated DataFrame to get its actual size, unless already small."""
    return df if is_small(df) else materialize(df)


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Return a DataFrame that is cheap to read repeatedly. Select the required columns first.

    Plain scans are simply rerun. Large deduplicated or aggregated results are materialized to
    avoid repeating their shuffle.
    """
    if is_small(df):
        return df
    node = df._jdf.queryExecution().optimizedPlan()
    while not node.children().isEmpty():
        if node.nodeName() in ("Window", "Aggregate"):
            return materialize(df)
        node = node.children().head()
    return df
