"""Hot key detection and salted joins for skewed data."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Session config: keys with roughly this many rows or more are split across tasks. When unset,
# a key must reach the default threshold and also be large relative to the average partition.
HOT_KEY_ROWS = "spark.tellerlake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 100

# Minimum hot key size as a fraction of the average partition, which allows at most two hot keys per task.
_HOT_SHARE_OF_TASK = 0.5

# Use more salts than tasks; otherwise hash collisions overload some tasks and leave others idle.
_MAX_SALTS_PER_TASK = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_key_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return each sampled key with its estimated total row count as ``_size``."""
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(df), 1.0)
    sample_df = df.select(*keys).sample(fraction=fraction, seed=0)
    return sample_df.groupBy(*keys).agg((F.count("*") / fraction).alias("_size"))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of ``keys``, stored by hash with sizes in multiples of ``HOT_KEY_ROWS``.

    Hot keys only affect partitioning. Results are the same for any set of hot keys.
    """

    keys: tuple[str, ...]
    sizes: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> "HotKeys":
        """Estimate the hot keys from a sample. The input should be cheap to scan."""
        return cls.among(estimate_key_counts(df, *keys), col("_size"), *keys)

    @classmethod
    def among(cls, counts_df: DataFrame, size: Column, *keys: str) -> "HotKeys":
        """Find hot keys in a DataFrame with one row per key, where ``size`` is the key's row count."""
        threshold = _get_hot_key_threshold(counts_df)
        num_tasks = get_shuffle_partitions(counts_df)
        # Group keys below the threshold under null, so the same pass also gives the total row count.
        sizes_df = counts_df.groupBy(when(size >= threshold, xxhash64(*keys))).agg(
            F.sum(size).alias("size")
        )
        top_counts = dict(
            sizes_df.orderBy(desc("size"))
            .limit(int(num_tasks / _HOT_SHARE_OF_TASK) + 2)
            .collect()
        )
        is_configured = counts_df.sparkSession.conf.get(HOT_KEY_ROWS, None) is not None
        min_rows = (
            0
            if is_configured
            else _HOT_SHARE_OF_TASK * sum(top_counts.values()) / num_tasks
        )
        top_counts.pop(None, None)
        return cls(
            keys,
            {
                key: int(count // threshold)
                for key, count in top_counts.items()
                if count >= min_rows
            },
        )

    def named(self, *keys: str) -> "HotKeys":
        """Return the same hot keys under different column names."""
        return HotKeys(keys, self.sizes)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def largest(self) -> int:
        """The size of the largest hot key, or 0 if there are none."""
        return max(self.sizes.values(), default=0)

    def without(self, other: "HotKeys") -> "HotKeys":
        """Return the hot keys that are not in ``other``."""
        return HotKeys(
            self.keys,
            {key: size for key, size in self.sizes.items() if key not in other.sizes},
        )

    def contain_row(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._key_is_among(self.sizes)

    def salt(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_columns: Sequence[str],
        salts_per_size: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``_salt`` to both sides of a join as an extra join key.

        Hot key rows in ``df`` are salted by the hash of ``salt_columns``. Only the hot key rows in
        ``lookup_df`` are replicated, once per salt, so use few salts when a key has many lookup rows.
        """
        max_salts = _MAX_SALTS_PER_TASK * get_shuffle_partitions(df)
        keys_by_salt_count = defaultdict(list)
        for key, size in self.sizes.items():
            # Bucket by powers of two, so finding a row's salt count takes only a few set lookups.
            keys_by_salt_count[
                min(salts_per_size * 2 ** size.bit_length(), max_salts)
            ].append(key)
        cases = [
            when(self._key_is_among(keys), count)
            for count, keys in keys_by_salt_count.items()
        ]
        num_salts = when(self.contain_row(), coalesce(*cases)).otherwise(1)
        salted_df = df.withColumn("_salt", pmod(F.hash(*salt_columns), num_salts))
        return salted_df, lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )

    def _key_is_among(self, hashes: Iterable[int]) -> Column:
        # Build a SQL string, since isin would make one JVM call per value.
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{h}L' for h in hashes)})"
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, replicating the lookup rows of each hot key across its salts.

    Spark's built-in skew join handling doesn't apply when the lookup side is aggregated on the
    join key, which is the usual case here.
    """
    if not hot_keys:
        return df.join(lookup_df, list(hot_keys.keys), how)
    salted_df, replicated_df = hot_keys.salt(
        df, lookup_df, salt_columns, salts_per_size=16
    )
    return salted_df.join(replicated_df, [*hot_keys.keys, "_salt"], how).drop("_salt")


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
