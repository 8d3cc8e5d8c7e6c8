"""Single-pass evaluation of data quality rules."""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from farelake.functions.numbers import PERCENT, quality_score
from farelake.quality.rules import Rule

RULE_NAME = "_dq_rule_name"
SEVERITY = "_dq_severity"
OBSERVED = "_dq_observed"


def _compute_score(checked: int, failed: int) -> Decimal:
    percentage = (
        Decimal(100 * (checked - failed)) / checked if checked else Decimal(100)
    )
    return percentage.quantize(Decimal("0.01"), ROUND_HALF_UP)


@dataclass(frozen=True)
class RuleResult:
    """Checked and failed row counts for one rule.

    Profiling also sets the number of distinct failing values and the most frequent one.
    """

    rule: Rule
    checked: int
    failed: int
    distinct_values: int | None = None
    top_value: str | None = None

    @property
    def score(self) -> Decimal:
        return _compute_score(self.checked, self.failed)


@dataclass(frozen=True)
class QualityReport:
    """Results of one rule set on one table. ``unscored`` holds results that are not row-level."""

    layer: str
    table: str
    checked: int
    results: Sequence[RuleResult]
    unscored: Sequence[RuleResult] = ()

    @property
    def overall_score(self) -> Decimal:
        """The score based on failures summed across rules.

        A row counts once per failed rule, so the score can be negative.
        """
        return _compute_score(
            self.checked, sum(result.failed for result in self.results)
        )

    def to_json(self) -> str:
        """Serialize the overall score as JSON for an external scheduler."""
        return score_json(self.overall_score)


def score_json(score: Decimal, **labels: str) -> str:
    """Serialize any identifying labels, followed by the score, as a JSON object."""
    return json.dumps({**labels, "overall_quality_score": float(score)})


def with_failure_count(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rules_failed``, the number of rules that each row fails."""
    count = reduce(
        operator.add, (when(rule.fails, 1).otherwise(0) for rule in rules), lit(0)
    )
    return _prepare_rule_inputs(df, rules).select(
        *df.columns, count.alias("rules_failed")
    )


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per failed rule, with the rule name, severity and observed value."""
    # Filter out valid rows first: building the failure array is far slower than the predicate.
    failing_df = _prepare_rule_inputs(df, rules).filter(_any_failure(rules))
    return failing_df.select(*df.columns, inline(_failures(rules)))


def profile(
    df: DataFrame, rules: Sequence[Rule], layer: str, table: str
) -> QualityReport:
    """Count each rule's failures and distinct failing values without writing any rows.

    Ties for the most frequent value resolve to the first in code point order.
    """
    failures_df = _prepare_rule_inputs(df, rules).select(
        posexplode_outer(_failures(rules))
    )
    rule_stats = (
        failures_df.selectExpr(
            "pos", f"col.{RULE_NAME} AS rule", f"col.{OBSERVED} AS value"
        )
        .groupBy("rule", "value")
        .agg(
            F.count("*").alias("failed"),
            expr("count_if(pos IS NULL OR pos = 0) AS rows"),
        )
        .groupBy("rule")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("failed").alias("failed"),
            F.count("value").alias("distinct_values"),
            expr("min_by(value, struct(-failed, value)) AS top_value"),
        )
        .collect()
    )
    checked = sum(row.rows for row in rule_stats)
    stats_by_rule = {
        row.rule: (row.failed, row.distinct_values, row.top_value) for row in rule_stats
    }
    results = [
        RuleResult(rule, checked, *stats_by_rule.get(rule.name, (0, 0, None)))
        for rule in rules
    ]
    return QualityReport(layer, table, checked, results)


def score_by_group(
    df: DataFrame, rules: Sequence[Rule], group_column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute two quality scores per group, along with any extra aggregates.

    ``sum_score`` counts a row once per failed rule; ``row_score`` is the percentage of valid rows.
    """
    return (
        with_failure_count(df, rules)
        .groupBy(group_column)
        .agg(
            F.count("*").alias("records_checked"),
            F.sum("rules_failed").alias("rule_failures"),
            count_if(col("rules_failed") > 0).alias("rows_failed"),
            *extra_aggs,
        )
        .withColumns(
            {
                "sum_score": quality_score("records_checked", "rule_failures"),
                "row_score": quality_score("records_checked", "rows_failed").cast(
                    PERCENT
                ),
            }
        )
    )


def _prepare_rule_inputs(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_names = [rule.name for rule in rules]
    if not rule_names or len(set(rule_names)) < len(rule_names):
        raise ValueError(
            f"Expected one or more rules with distinct names, not {rule_names}"
        )
    for rule in rules:
        if rule.prepare:
            df = rule.prepare(df)
    return df


def _failures(rules: Sequence[Rule]) -> Column:
    """Build an array with one struct per failed rule. Valid rows get null to avoid building it."""
    failure_structs = [
        when(
            rule.fails,
            struct(
                lit(rule.name).alias(RULE_NAME),
                lit(rule.severity).alias(SEVERITY),
                lit(rule.observed).cast("string").alias(OBSERVED),
            ),
        )
        for rule in rules
    ]
    return when(_any_failure(rules), array_compact(array(*failure_structs)))


def _any_failure(rules: Sequence[Rule]) -> Column:
    return reduce(operator.or_, (rule.fails for rule in rules))
