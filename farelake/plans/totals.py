"""Control totals for reporting and reconciling a job's effect on stored tables."""

from collections.abc import Callable, Collection, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from farelake.functions.numbers import money_sum
from farelake.gold.build import CONTROL_TOTALS, FACT_TABLE
from farelake.session import parallel_map

# The monetary amount column of each table.
AMOUNT_COLUMNS = {
    **dict.fromkeys(
        ["bronze_trips", "quarantine_trips", "silver_trips"], "total_amount"
    ),
    FACT_TABLE: "total_amount",
    **dict.fromkeys(["bronze_payments", "silver_payments"], "amount"),
    **{mart: revenue for mart, (_, revenue) in CONTROL_TOTALS.items()},
}

# Tables whose amount column represents trip revenue.
REVENUE_TABLES = ("silver_trips", FACT_TABLE, *CONTROL_TOTALS)


def control_totals(
    spark: SparkSession,
    targets: Iterable[str],
    reader: Callable[[str], DataFrame],
    amount_tables: Collection[str] = REVENUE_TABLES,
) -> list[dict[str, Any]]:
    """Return each target's ``row_count`` and, if in ``amount_tables``, its total ``amount``."""

    def compute_totals(target: str) -> dict[str, Any]:
        aggregates = [count("*").alias("row_count")]
        if target in amount_tables:
            aggregates.append(money_sum(AMOUNT_COLUMNS[target]).alias("amount"))
        return {
            "target": target,
            "amount": None,
            **reader(target).agg(*aggregates).first().asDict(),
        }

    return parallel_map(spark, compute_totals, targets)
