"""Skew-aware window operations per key: running aggregates, lag/lead and rolling sums.

A window partitioned by key puts all rows of a key in one task. This module splits hot keys into
slices instead. Each slice is pre-aggregated to one row, a running aggregate is computed over those
few rows, and the result is added to the next slice as a carry-over row. Other keys are not split,
so every operation shuffles them once and takes linear time after the sort.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from tellerlake.functions.clock import MINUTE, floor_timestamp
from tellerlake.operators.skew import (
    HotKeys,
    estimate_key_counts,
    get_shuffle_partitions,
)
from tellerlake.sources.scratch import cached, materialize

_SLICE = 10 * MINUTE

# Use more slices than tasks; otherwise hash collisions overload some tasks and leave others idle.
_EVEN_SLICES_PER_TASK = 3

Aggregate = Callable[[str], Column]


class RunningAggregate(NamedTuple):
    """An aggregate function (``F.sum``, ``F.max`` or ``F.min``) and its input expression."""

    aggregate: Aggregate
    value: Column


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and ordered by a position in microseconds.

    Hot keys are split into ten-minute slices. If they are ``bursty``, meaning one slice would
    exceed a task's share of the rows, an extra shuffle range-partitions them into equal-sized slices.
    """

    keys: tuple[str, ...]
    hot: HotKeys
    bursty: bool = False

    @classmethod
    def over(cls, keys: Sequence[str], df: DataFrame, ts_col: str) -> "Timeline":
        """Build a timeline from the key skew sampled in ``df``, which should be cheap to scan."""
        sliced_df = df.withColumn("_slice", floor_timestamp(ts_col, _SLICE))
        with cached(estimate_key_counts(sliced_df, *keys, "_slice")) as counts_df:
            hot_keys = HotKeys.among(
                counts_df.groupBy(*keys).agg(F.sum("_size").alias("_size")),
                col("_size"),
                *keys,
            )
            if not hot_keys:
                return cls(tuple(keys), hot_keys)
            hot_slices = HotKeys.among(counts_df, col("_size"), *keys, "_slice")
        return cls(
            tuple(keys),
            hot_keys,
            bursty=hot_slices.largest > hot_keys.largest / get_shuffle_partitions(df),
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key so later steps share one shuffle. No-op if there are hot keys."""
        return df if self.hot else df.repartition(*self.keys)

    def running(
        self,
        df: DataFrame,
        position: Column,
        folds: Mapping[str, RunningAggregate],
        ties: Sequence[str] = (),
        exclusive: bool = False,
    ) -> DataFrame:
        """Add the running aggregates in ``folds`` per key, excluding the current row if ``exclusive``.

        ``ties`` lists the tiebreaker columns. Without them, rows with the same position are peers:
        each row's frame includes all of its peers or, if ``exclusive``, none.
        """
        values = {name: agg.value for name, agg in folds.items()}
        df = df.withColumns({"_position": position, "_hidden": lit(False), **values})
        return self._accumulate(
            df, {name: agg.aggregate for name, agg in folds.items()}, ties, exclusive
        )

    def with_previous(
        self,
        df: DataFrame,
        ts_col: str,
        columns: Sequence[str] = (),
        ties: Sequence[str] = (),
    ) -> DataFrame:
        """Add a ``previous`` struct with the preceding row's timestamp, tiebreakers and ``columns``.

        It is null for a key's first row. ``ts_col`` and ``ties`` together must be unique within a key.
        """
        previous = RunningAggregate(F.max, struct(ts_col, *ties, *columns))
        return self.running(
            df, unix_micros(ts_col), {"previous": previous}, ties, exclusive=True
        )

    def with_next_time(self, df: DataFrame, ts_col: str, name: str) -> DataFrame:
        """Add the key's next strictly later timestamp as column ``name``, or null if there is none."""
        return self.running(
            df,
            -unix_micros(ts_col),
            {name: RunningAggregate(F.min, col(ts_col))},
            exclusive=True,
        )

    def trailing(
        self,
        df: DataFrame,
        position: Column,
        lookback: int,
        sums: Mapping[str, Column],
        exclusive: bool = False,
        folds: Mapping[str, RunningAggregate] | None = None,
    ) -> DataFrame:
        """Add rolling sums per key, from ``position - lookback`` (inclusive) up to the current row.

        Spark recomputes a sliding frame for every row, which is quadratic on a hot key. Instead,
        each row gets a reversal row that subtracts its values when it leaves the window.
        The running aggregates in ``folds`` are computed in the same pass, over all earlier rows.
        """
        folds, is_reversal = folds or {}, col("_hidden")
        deltas_df = df.withColumn("_hidden", explode(lit([False, True]))).select(
            *self.keys,
            is_reversal,
            (
                position
                + when(is_reversal, lookback if exclusive else lookback + 1).otherwise(
                    0
                )
            ).alias("_position"),
            *(
                when(~is_reversal, col(name)).alias(name)
                for name in df.columns
                if name not in self.keys
            ),
            *(when(~is_reversal, agg.value).alias(name) for name, agg in folds.items()),
            *(
                when(is_reversal, -value).otherwise(value).alias(name)
                for name, value in sums.items()
            ),
        )
        aggregates = dict.fromkeys(sums, F.sum) | {
            name: agg.aggregate for name, agg in folds.items()
        }
        return self._accumulate(deltas_df, aggregates, (), exclusive).select(
            *df.columns, *aggregates
        )

    def _accumulate(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Aggregate],
        ties: Sequence[str],
        exclusive: bool,
    ) -> DataFrame:
        """Replace columns with their running aggregates. ``_hidden`` rows contribute but are not returned."""
        window = Window.partitionBy(*self.keys)
        if self.hot:
            df = self._sliced(df, aggregates, ties, exclusive)
            window = Window.partitionBy(*self.keys, "_slice")
        window = window.orderBy("_position", *ties)
        between = window.rowsBetween if ties else window.rangeBetween
        frame = between(
            Window.unboundedPreceding, -1 if exclusive else Window.currentRow
        )
        window_exprs = {
            name: aggregate(name).over(frame) for name, aggregate in aggregates.items()
        }
        return (
            df.withColumns(window_exprs)
            .filter("NOT _hidden")
            .drop("_position", "_hidden", "_slice")
        )

    def _sliced(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Aggregate],
        ties: Sequence[str],
        exclusive: bool,
    ) -> DataFrame:
        """Add ``_slice`` and insert a carry-over row at the start of each slice of a hot key."""
        is_hot = self.hot.contain_row()
        if self.bursty:
            hot_df = (
                df.filter(is_hot)
                if ties
                else self._untied(df.filter(is_hot), aggregates, exclusive)
            )
            sort_keys = [*self.keys, "_position", *ties, F.hash(*hot_df.columns)]
            partitioned_df = hot_df.repartitionByRange(
                _EVEN_SLICES_PER_TASK * get_shuffle_partitions(df), *sort_keys
            )
            # Materialize, because Spark would sample different range boundaries on each recomputation.
            hot_df = materialize(
                partitioned_df.withColumn("_slice", spark_partition_id())
            )
            sliced_df = df.filter(~is_hot).unionByName(hot_df, allowMissingColumns=True)
        else:
            slice_start = col("_position") - pmod("_position", lit(_SLICE))
            sliced_df = df.withColumn("_slice", when(is_hot, slice_start))
            hot_df = sliced_df.filter(is_hot)
        return sliced_df.unionByName(
            self._openings(hot_df, aggregates), allowMissingColumns=True
        )

    def _untied(
        self, df: DataFrame, aggregates: Mapping[str, Aggregate], exclusive: bool
    ) -> DataFrame:
        """Pre-aggregate the values of tied rows into one adjacent hidden row, so ties can span slices."""
        scaled_position = 2 * col("_position")
        adjacent = (scaled_position + (1 if exclusive else -1)).alias("_position")
        hidden_df = df.groupBy(*self.keys, adjacent).agg(
            lit(True).alias("_hidden"), *_build_agg_exprs(aggregates)
        )
        visible_df = (
            df.filter("NOT _hidden")
            .drop(*aggregates)
            .withColumn("_position", scaled_position)
        )
        return visible_df.unionByName(hidden_df, allowMissingColumns=True)

    def _openings(
        self, sliced_df: DataFrame, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        per_slice_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            (F.min("_position") - 1).alias("_position"),
            lit(True).alias("_hidden"),
            *_build_agg_exprs(aggregates),
        )
        window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return per_slice_df.withColumns(
            {
                name: aggregate(name).over(window)
                for name, aggregate in aggregates.items()
            }
        )


def _build_agg_exprs(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    return [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
