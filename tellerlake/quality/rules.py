"""Evaluate the rules defined in ``data_quality_rules``.

NOT_NULL is violated by nulls, UNIQUE by every row with a duplicated value, and RANGE, on a money
column, by every row for which a comparison such as ``amount > 0`` isn't true. Rule text is
matched against that single pattern and is never executed as code.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from tellerlake.functions.money import MONEY, MONEY_PATTERN, parse_money
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.schemas import SOURCES, SourceTable
from tellerlake.sources.literals import create_local_df

ERROR = "ERROR"

_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
_RANGE_PATTERN = re.compile(
    rf"(?P<column>\w+) (?P<comparison>[<>]=?) (?P<limit>{MONEY_PATTERN})"
)


@dataclass(frozen=True)
class Rule:
    """A data quality rule for one column of a source table."""

    source_table: str
    column_name: str
    rule_type: str
    rule_value: str | None
    severity: str

    @property
    def label(self) -> str:
        """The label that identifies this rule in ``failed_rules``."""
        return f"{self.column_name}:{self.rule_type}"

    @property
    def is_valid(self) -> bool:
        """Whether the rule's table, column, type and value are all supported."""
        source = SOURCES.get(self.source_table)
        if source is None or self.column_name not in source.columns:
            return False
        if self.rule_type == "RANGE":
            range_match = _RANGE_PATTERN.fullmatch(self.rule_value or "")
            return (
                range_match is not None
                and range_match["column"] == self.column_name == source.money
            )
        return self.rule_type in ("NOT_NULL", "UNIQUE")

    @property
    def is_row_rule(self) -> bool:
        """Whether the rule can be evaluated on each row independently."""
        return self.rule_type != "UNIQUE"

    def is_broken(self) -> Column:
        """Return a non-null boolean column that flags violations. Requires a valid row-level rule."""
        if self.rule_type == "NOT_NULL":
            return col(self.column_name).isNull()
        range_match = _RANGE_PATTERN.fullmatch(self.rule_value)
        compare = _COMPARISONS[range_match["comparison"]]
        is_in_range = compare(
            parse_money(self.column_name), lit(range_match["limit"]).cast(MONEY)
        )
        return ~coalesce(is_in_range, lit(False))


def get_active_rules(rules_df: DataFrame) -> list[Rule]:
    """Return the distinct active rules, including invalid ones."""
    rows = (
        rules_df.filter("is_active").select(*Rule.__annotations__).distinct().collect()
    )
    return sorted((Rule(*row) for row in rows), key=repr)


def get_table_rules(rules: Sequence[Rule], source: SourceTable) -> list[Rule]:
    """Return the valid rules for a source table."""
    return [
        rule for rule in rules if rule.source_table == source.name and rule.is_valid
    ]


def with_violations(
    df: DataFrame, source: SourceTable, rules: Sequence[Rule]
) -> DataFrame:
    """Add ``failed_rules`` (the labels of the violated rules) and ``has_error``. All rules must be valid."""
    columns = df.columns
    violation_conditions = {
        rule: rule.is_broken() for rule in rules if rule.is_row_rule
    }
    annotated_df = df
    for name in sorted({rule.column_name for rule in rules if not rule.is_row_rule}):
        duplicates_df = (
            df.groupBy(name)
            .count()
            .filter("count > 1")
            .toDF(name, f"_copies_of_{name}")
        )
        annotated_df = salted_join(
            annotated_df, duplicates_df, HotKeys.find(df, name), [source.key]
        )
    violation_conditions |= {
        r: col(f"_copies_of_{r.column_name}").isNotNull()
        for r in rules
        if not r.is_row_rule
    }

    def violates_any(selected_rules: list[Rule]) -> Column:
        return reduce(
            operator.or_,
            (violation_conditions[rule] for rule in selected_rules),
            lit(False),
        )

    labels = [
        when(violates_any([rule for rule in rules if rule.label == label]), label)
        for label in sorted({rule.label for rule in rules})
    ]
    return annotated_df.select(
        *columns,
        concat_ws(",", *labels).alias("failed_rules"),
        violates_any([rule for rule in rules if rule.severity == ERROR]).alias(
            "has_error"
        ),
    )


def build_rule_report(
    rules_df: DataFrame, landed_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each active rule's violations in its table's latest records and report PASS, FAIL or INVALID."""
    rules = get_active_rules(rules_df)
    columns = dict.fromkeys(Rule.__annotations__, "string")
    columns |= {"rows_checked": "bigint", "violations": "bigint"}
    invalid_rules = [asdict(rule) for rule in rules if not rule.is_valid]
    report_dfs = [create_local_df(rules_df.sparkSession, invalid_rules, columns)]
    for name, versions_df in landed_tables.items():
        if valid_rules := get_table_rules(rules, SOURCES[name]):
            required_columns = dict.fromkeys(
                ["updated_at", *(rule.column_name for rule in valid_rules)]
            )
            report_dfs.append(
                _count_violations(
                    get_latest_records(
                        versions_df, SOURCES[name], list(required_columns)
                    ),
                    valid_rules,
                )
            )
    violations = col("violations")
    outcome = (
        when(violations == 0, "PASS").when(violations > 0, "FAIL").otherwise("INVALID")
    )
    return reduce(DataFrame.union, report_dfs).withColumn("outcome", outcome)


def _count_violations(latest_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's fields, row count and violation count, computed in a single pass.

    Each row is exploded into one entry for the total, one per violated row-level rule, and one with its
    value per UNIQUE rule. UNIQUE on the primary key needs no entry, as the input has one row per key.
    """
    null_value = lit(None).cast("string")
    entries = [struct(lit(-1).alias("rule"), null_value.alias("value"))]
    for rule_index, rule in enumerate(rules):
        if rule.is_row_rule:
            condition, value = rule.is_broken(), null_value
        elif rule.column_name != SOURCES[rule.source_table].key:
            condition = col(rule.column_name).isNotNull()
            value = col(rule.column_name).cast("string")
        else:
            continue
        entries.append(
            when(condition, struct(lit(rule_index).alias("rule"), value.alias("value")))
        )

    counts_df = (
        latest_df.select(inline(array(*entries)))
        .dropna(subset="rule")
        .groupBy("rule", "value")
        .count()
    )

    def sum_counts(rule_index: int) -> Column:
        return coalesce(F.sum(when(col("rule") == rule_index, col("count"))), lit(0))

    report_structs = [
        struct(
            *(lit(field_value).cast("string") for field_value in astuple(rule)),
            sum_counts(-1),
            sum_counts(rule_index),
        )
        for rule_index, rule in enumerate(rules)
    ]
    filtered_counts_df = counts_df.filter("value IS NULL OR count > 1")
    return filtered_counts_df.agg(array(*report_structs).alias("lines")).select(
        inline("lines")
    )
