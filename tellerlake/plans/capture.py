"""Change data capture (CDC): land the rows changed since the stored watermark, then advance it.

Watermarks advance only after every table has landed, so an interrupted run loses no data. Rerunning
it with the same start time is idempotent: existing directories are reused and no rows are duplicated.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import run_date, format_run_id
from tellerlake.functions.money import MONEY, parse_money
from tellerlake.schemas import CDC_CONFIG, SOURCES
from tellerlake.sources.landing import land
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source-to-landing type mapping. All other types land as strings, which preserves decimal precision.
_LANDING_TYPES = {
    IntegralType: "bigint",
    BooleanType: "bigint",
    FloatType: "double",
    DoubleType: "double",
    DateType: "date",
    TimestampType: "timestamp",
    TimestampNTZType: "timestamp",
}

_REPORT_COLUMNS = {
    "source": "string",
    "table_name": "string",
    "previous_ts": "timestamp",
    "last_success_ts": "timestamp",
    "rows_landed": "bigint",
    "max_watermark": "timestamp",
    "money_total": MONEY,
}


def get_landing_type(data_type: DataType) -> str:
    """Return the landing type for a source data type."""
    matches = (
        type_name
        for source_type, type_name in _LANDING_TYPES.items()
        if isinstance(data_type, source_type)
    )
    return next(matches, "string")


def cast_to_landing_types(df: DataFrame) -> DataFrame:
    """Cast every column to its landing type, based on its data type rather than its name."""
    # Unlike cast, try_cast never formats a decimal in scientific notation, even with ANSI mode off.
    return df.select(
        *(
            df[f.name].try_cast(get_landing_type(f.dataType)).alias(f.name)
            for f in df.schema
        )
    )


@dataclass(frozen=True)
class ChangeCapture:
    """Captures changes from the tables listed in the warehouse's ``cdc_config``.

    ``open_table`` returns the source table for a config row; see ``JdbcSource``. All active rows are
    processed, subject to the optional ``tables`` and ``watermark_columns`` allowlists. ``look_back``
    rereads an interval before the watermark to catch changes committed later than their timestamp.
    """

    warehouse: Warehouse
    open_table: Callable[[Row], DataFrame]
    tables: Collection[str] | None = None
    watermark_columns: Collection[str] | None = None
    look_back: timedelta = timedelta(0)

    def run(self, run_ts: datetime) -> DataFrame:
        """Land changes, advance watermarks, and return each config row's watermarks and control totals."""
        entries = self.warehouse.read(CDC_CONFIG).collect()
        landed_dfs = self.land(run_ts)
        totals = self._for_each(
            landed_dfs, lambda entry: _compute_control_totals(entry, landed_dfs[entry])
        )
        self.advance_watermarks(run_ts)
        report = [
            entry.asDict()
            | {"previous_ts": entry.last_success_ts}
            | ({"last_success_ts": run_ts, **totals[entry]} if entry in totals else {})
            for entry in entries
        ]
        return create_local_df(self.warehouse.spark, report, _REPORT_COLUMNS)

    def land(self, run_ts: datetime) -> dict[Row, DataFrame]:
        """Land the changes for each enabled config row and return the written data."""
        enabled_entries = set(
            self.warehouse.read(CDC_CONFIG).filter(self._is_served()).collect()
        )
        return self._for_each(
            enabled_entries, lambda entry: self._land_changes(entry, run_ts)
        )

    def advance_watermarks(self, run_ts: datetime) -> None:
        """Advance the watermarks of all enabled config rows to the run's start time in a single commit."""
        config_table = self.warehouse.table(CDC_CONFIG)
        watermark = when(self._is_served(), lit(run_ts)).otherwise(
            col("last_success_ts")
        )
        config_table.replace_all(
            config_table.read().withColumn("last_success_ts", watermark)
        )

    def _for_each(
        self, entries: Collection[Row], func: Callable[[Row], Any]
    ) -> dict[Row, Any]:
        results = run_in_parallel(
            self.warehouse.spark, [partial(func, entry) for entry in entries]
        )
        return dict(zip(entries, results))

    def _is_served(self) -> Column:
        def is_allowed(column: Column, allowlist: Collection[str] | None) -> Column:
            return (
                column.isNotNull()
                if allowlist is None
                else column.isin(list(allowlist))
            )

        return (
            col("is_active")
            & is_allowed(col("table_name"), self.tables)
            & is_allowed(col("watermark_column"), self.watermark_columns)
        )

    def _land_changes(self, entry: Row, run_ts: datetime) -> DataFrame:
        since = (
            entry.last_success_ts
            and entry.last_success_ts.astimezone(UTC) - self.look_back
        )
        if since is None:
            log.warning(
                "%s has no watermark: only later changes will be captured",
                entry.table_name,
            )
        changes_df = self.open_table(entry).filter(
            col(entry.watermark_column) > lit(since)
        )
        # A table may be configured more than once, so the run ID alone doesn't identify a capture.
        capture_key = (
            f"{entry.source!r}|{entry.primary_key!r}|{entry.watermark_column}|{since}"
        )
        capture_id = (
            f"{format_run_id(run_ts)}-{sha256(capture_key.encode()).hexdigest()[:8]}"
        )
        path = self.warehouse.landing_path(entry.table_name)
        return land(
            cast_to_landing_types(changes_df), path, run_date(run_ts), capture_id
        )


def _compute_control_totals(entry: Row, landed_df: DataFrame) -> dict[str, Any]:
    max_watermark = F.max(entry.watermark_column).cast("timestamp")
    agg_exprs = [count("*").alias("rows_landed"), max_watermark.alias("max_watermark")]
    source = SOURCES.get(entry.table_name)
    if source and source.money:
        agg_exprs.append(F.sum(parse_money(source.money)).alias("money_total"))
    return landed_df.agg(*agg_exprs).first().asDict()
