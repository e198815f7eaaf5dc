"""Two validation strategies that keep invalid rows out of Bronze. Pass either as a ``BronzeLoader``'s ``screen``."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tellerlake.operators.merge import replace_rows
from tellerlake.plans.audit import LoadError
from tellerlake.quality.rules import ERROR, Rule, get_table_rules, with_violations
from tellerlake.schemas import SOURCES, SourceTable, TableSpec
from tellerlake.sources.warehouse import Warehouse

# Loads from one source into several targets run concurrently and share its violations table.
_WRITE_LOCKS = {name: Lock() for name in SOURCES}


@dataclass
class QualityGate:
    """Fails a table's entire load if any row violates an ERROR-severity rule.

    ``findings`` records ``rows_checked`` and ``bad_rows`` for each validated table.
    """

    rules: Sequence[Rule]
    findings: dict[str, dict[str, int]] = field(default_factory=dict)

    def __call__(self, source: SourceTable, df: DataFrame, load_id: str) -> DataFrame:
        error_rules = [
            rule
            for rule in get_table_rules(self.rules, source)
            if rule.severity == ERROR
        ]
        row_count, invalid_count, sample_failed_rules = (
            with_violations(df, source, error_rules)
            .agg(count("*"), count_if("has_error"), F.max("failed_rules"))
            .first()
        )
        self.findings[source.name] = {
            "rows_checked": row_count,
            "bad_rows": invalid_count,
        }
        if invalid_count:
            raise LoadError(
                f"{invalid_count} of {row_count} rows break rules such as {sample_failed_rules}"
            )
        return df


@dataclass(frozen=True)
class Quarantine:
    """Quarantines only the rows that violate a row-level ERROR-severity rule.

    They are stored in full in the source's violations table, along with the rules they failed. Rows
    with only warnings are also recorded there, but are still loaded. Retrying a load replaces
    the violations it recorded earlier.
    """

    warehouse: Warehouse
    rules: Sequence[Rule]

    def __call__(self, source: SourceTable, df: DataFrame, load_id: str) -> DataFrame:
        row_rules = [
            rule for rule in get_table_rules(self.rules, source) if rule.is_row_rule
        ]
        checked_df = with_violations(df, source, row_rules).withColumnRenamed(
            "has_error", "quarantined"
        )
        violations_df = checked_df.filter("failed_rules != ''").withColumn(
            "load_id", lit(load_id)
        )
        with _WRITE_LOCKS[source.name]:
            table = self.warehouse.table(violations_of(source))
            replace_rows(
                table,
                table.located().filter(col("load_id") == load_id),
                violations_df,
                struct("load_id", source.key),
            )
        return checked_df.filter(~col("quarantined")).select(*df.columns)


def violations_of(source: SourceTable) -> TableSpec:
    """Return the spec of the table that stores a source's rule violations."""
    columns = {
        **source.bronze.columns,
        "failed_rules": "string",
        "quarantined": "boolean",
        "load_id": "string",
    }
    return replace(source.bronze, name=f"{source.name}_violations", columns=columns)
