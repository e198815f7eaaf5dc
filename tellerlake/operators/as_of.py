"""As-of joins: enrich each row with the state of its key at the row's timestamp.

Rows and states are unioned and sorted into one timeline, so each row matches at most one state.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from tellerlake.operators.skew import HotKeys
from tellerlake.operators.timeline import RunningAggregate, Timeline


@dataclass(frozen=True)
class AsOfJoin:
    """A skew-aware as-of join on the keys of ``timeline``.

    The timeline splits keys with many states into time slices. Keys that are skewed only on the
    left side (``crowded``) are salted, which is cheaper: their few states are replicated per salt.
    """

    timeline: Timeline
    crowded: HotKeys

    @classmethod
    def on(
        cls, key: str, left_df: DataFrame, states_df: DataFrame, state_time_col: str
    ) -> "AsOfJoin":
        """Build a join by detecting skew in both inputs, which should be cheap to scan."""
        return cls(
            Timeline.over([key], states_df, state_time_col), HotKeys.find(left_df, key)
        )

    def attach(
        self,
        left_df: DataFrame,
        time_col: str,
        states_df: DataFrame,
        state_time_col: str,
        columns: Sequence[str],
    ) -> DataFrame:
        """Add ``columns`` from the key's latest state at or before each row's time, or nulls if there is none.

        Left rows must have a timestamp, and states must be uniquely identified by key and timestamp.
        """
        states_df = states_df.withColumn("_state", struct(state_time_col, *columns))
        joined_df = self.greatest_so_far(
            left_df,
            unix_micros(time_col),
            states_df,
            unix_micros(state_time_col),
            "_state",
        )
        return joined_df.select(
            *left_df.columns, *(f"_state.{name}" for name in columns)
        )

    def greatest_so_far(
        self,
        left_df: DataFrame,
        position: Column,
        states_df: DataFrame,
        state_position: Column,
        value_col: str,
    ) -> DataFrame:
        """Add the maximum ``value_col`` over the key's states at or before each row's position."""
        timeline = self.timeline
        probe_df = left_df.withColumns({"_at": position, "_asks": lit(True)})
        lookup_df = states_df.select(
            *timeline.keys, value_col, state_position.alias("_at")
        )
        if keys_to_salt := self.crowded.without(timeline.hot):
            probe_df, lookup_df = keys_to_salt.salt(
                probe_df, lookup_df, left_df.columns, salts_per_size=2
            )
            timeline = replace(timeline, keys=(*timeline.keys, "_salt"))
        combined_df = probe_df.unionByName(
            lookup_df.withColumn("_asks", lit(False)), allowMissingColumns=True
        )
        running_max_df = timeline.running(
            combined_df,
            col("_at"),
            {value_col: RunningAggregate(F.max, col(value_col))},
            ties=["_asks"],
        )
        return running_max_df.filter("_asks").drop("_at", "_asks", "_salt")
