"""Weighted source mixing that preserves the target weights within every shard."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tellerlake.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from tellerlake.llm.columns import bigint_array_literal, get_unused_column_names
from tellerlake.llm.numbering import add_shuffled_prefix_sums
from tellerlake.llm.workers import Batches, map_batches
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

# The driver holds one entry per source. Exceeding this limit raises an error instead of truncating.
MAX_SOURCES = 100_000

# Reduce the block size until the smallest target has this many blocks, limiting per-source rounding error to about 1%.
_MIN_BLOCKS = 100


@dataclass(frozen=True)
class BlockPlan:
    """Allocation of ``blocks`` blocks of ``block_size`` tokens to sources in proportion to ``targets``."""

    targets: Sequence[Fraction]
    block_size: int
    shard_blocks: int

    @property
    def blocks(self) -> int:
        """The total number of blocks in the mix."""
        return round(sum(self.targets) / Fraction(self.block_size))

    @property
    def shards(self) -> int:
        """The number of shards. The last shard may be partially filled."""
        return max(-(-self.blocks // self.shard_blocks), 1)

    def tokens_before(self, shard: int) -> list[int]:
        """Return each source's cumulative token allocation across all shards before ``shard``."""
        block_counts = apportion_sainte_lague(
            self.targets, min(shard * self.shard_blocks, self.blocks)
        )
        return [num_blocks * self.block_size for num_blocks in block_counts]

    def quotas(self, spark: SparkSession) -> DataFrame:
        """Return the block-aligned token range ``[start, end)`` for each ``source`` and ``shard``."""
        return map_batches(
            spark.range(self.shards),
            self._quotas,
            "source long, shard long, start long, end long",
        )

    def _quotas(self, batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                sources = range(len(self.targets))
                columns = [
                    sources,
                    [shard] * len(sources),
                    self.tokens_before(shard),
                    self.tokens_before(shard + 1),
                ]
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["source", "shard", "start", "end"],
                )


def repeating(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources in order by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def mix_sources(
    docs_df: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_size: int = 2048,
    shard_size: int = 1 << 26,
    seed: int = 0,
) -> DataFrame:
    """Sample a weighted mix of token spans from documents with a ``source`` and a ``size`` in tokens.

    Allocates ``budget`` times the total token count to sources by weight, capping each source at
    ``max_epochs`` times its size. ``weights`` is either a mapping of sources to weights (default 0)
    or a callable that builds one from the sources sorted in code point order, nulls last.

    Fixed-size blocks are allocated sequentially with the Sainte-Lague method, and every
    ``shard_size`` tokens form a shard, so shard quotas are integers and rounding errors do not
    accumulate. The seed determines block contents: each source's token stream is its documents in
    seeded order, repeated once per epoch, and shards read consecutive blocks from that stream.

    Each span is an input row plus ``epoch``, ``shard``, ``first`` (start token offset), ``taken``
    (token count), ``position`` within the source, ``source_size`` and the source's ``target``.
    Unsampled documents, including those with zero or null size, produce one row with ``taken`` 0
    and a null shard. Long documents may span shards.

    Null is a valid source, duplicate rows are separate documents, and ordering ties are broken by
    ``doc_id``. Empty input produces empty output. Other columns are preserved unless their names
    collide with output columns. The input is scanned three times.
    """
    spark = docs_df.sparkSession
    size = greatest("size", lit(0)).cast("bigint")
    sources, source_sizes, doc_counts = _collect_source_totals(docs_df, size)
    source_weights = weights(sources) if callable(weights) else weights
    exact_weights = [Fraction(str(source_weights.get(source, 0))) for source in sources]
    targets = allocate_capped_shares(
        Fraction(str(budget)) * sum(source_sizes),
        exact_weights,
        [max_epochs * n for n in source_sizes],
    )
    block_size = max(
        min([block_size, *(target // _MIN_BLOCKS for target in targets if target)]), 1
    )
    plan = BlockPlan(targets, block_size, max(shard_size // block_size, 1))

    name_col, index_col, offset_col = get_unused_column_names(
        docs_df, "name", "number", "offset"
    )
    schema = {
        index_col: "bigint",
        name_col: "string",
        "source_size": "bigint",
        "target": "double",
    }
    source_rows = zip(range(len(sources)), sources, source_sizes, map(float, targets))
    sources_df = broadcast(
        create_local_df(spark, (dict(zip(schema, row)) for row in source_rows), schema)
    )
    joined_df = docs_df.drop("source_size", "target").join(
        sources_df, col("source").cast("string").eqNullSafe(col(name_col))
    )
    sum_exprs = {"position": lit(1), offset_col: size}
    ordered_df = add_shuffled_prefix_sums(
        joined_df.drop(name_col),
        index_col,
        doc_counts,
        ["doc_id", "size"],
        sum_exprs,
        seed,
    )
    return _compute_spans(
        ordered_df, col(index_col), col(offset_col), size, plan, max_epochs
    ).drop(index_col, offset_col)


def explode_document_copies(spans_df: DataFrame) -> DataFrame:
    """Return one row per sampled copy of a document, for consumers that need whole documents."""
    return spans_df.filter(col("first") == 0)


def _collect_source_totals(
    docs_df: DataFrame, size: Column
) -> tuple[list[Source], list[int], list[int]]:
    totals_df = docs_df.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(size), count("*")
    )
    rows = totals_df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return tuple([row[column] for row in rows] for column in range(3))


def _compute_spans(
    ordered_df: DataFrame,
    source: Column,
    offset: Column,
    size: Column,
    plan: BlockPlan,
    max_epochs: int,
) -> DataFrame:
    """Intersect each document's token range with the shard quotas using a binned range join."""
    bin_col, quota_col = get_unused_column_names(ordered_df, "bin", "quota")
    bin_widths = bigint_array_literal(
        max(tokens // plan.shards, 1) for tokens in plan.tokens_before(plan.shards)
    )

    def get_bin(source_index: Column, token_offset: Column) -> Column:
        return call_function("div", token_offset, bin_widths[source_index])

    def get_bin_range(source_index: Column, start: Column, end: Column) -> Column:
        return when(
            start < end,
            sequence(get_bin(source_index, start), get_bin(source_index, end - 1)),
        )

    quotas_df = plan.quotas(ordered_df.sparkSession)
    quotas_df = materialize(
        quotas_df.withColumn(
            "bin",
            explode(get_bin_range(quotas_df.source, quotas_df.start, quotas_df.end)),
        )
    )

    stream_end = bigint_array_literal(plan.tokens_before(plan.shards))[source]
    sampled_epochs = F.filter(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: (size > 0) & (epoch * col("source_size") + offset < stream_end),
    )
    start = col("epoch") * col("source_size") + offset
    copies_df = ordered_df.withColumn("epoch", explode_outer(sampled_epochs))
    copies_df = copies_df.withColumn(
        bin_col,
        explode_outer(get_bin_range(source, start, least(start + size, stream_end))),
    )

    quota = col(quota_col)
    span_start = greatest(start, quota.start)
    span_end = least(start + size, quota.end)
    join_condition = (
        (source == quota.source)
        & (col(bin_col) == quota.bin)
        & (span_start < span_end)
        & (get_bin(source, span_start) == quota.bin)
    )
    joined_df = copies_df.join(
        quotas_df.select(struct("*").alias(quota_col)), join_condition, "left"
    )
    first_token = when(quota.isNotNull(), span_start - start)
    num_tokens = when(quota.isNotNull(), span_end - span_start).otherwise(0)
    return joined_df.withColumns(
        {"shard": quota.shard, "first": first_token, "taken": num_tokens}
    ).drop(bin_col, quota_col)
