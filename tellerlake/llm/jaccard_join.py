"""An exact self-join of documents on the Jaccard similarity of their word shingles.

``shingle_index`` maps each document to its inverted lists. Documents that share one of their shortest
lists are grouped into a cell, large cells are split into blocks, and tasks search the blocks with
DivideSkip. List lengths, cell sizes and candidate counts are never capped.

A document is represented by its set of distinct word shingles, with ASCII letters lowercased. A document
shorter than one shingle uses all its words as a single shingle, and one with no words has an empty set and
matches nothing. Rows with a duplicate id are merged by the union of their sets, and null ids are excluded.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tellerlake.llm.columns import get_unused_column_names
from tellerlake.llm.divide_skip import BlockIndex
from tellerlake.llm.shingle_index import build_inverted_sets
from tellerlake.llm.workers import map_groups
from tellerlake.operators.graph import connected_components_from_edges
from tellerlake.operators.skew import HotKeys, salted_join, get_shuffle_partitions
from tellerlake.sources.scratch import materialize, release

# Fixed cost per set in a block, added to its shingle count.
_SET_OVERHEAD = 128

# Blocks are not split below this cost just to increase parallelism.
_SMALL_BLOCK = 16_000

# Approximate number of sets per block that are replicated to another block in the cell to connect the two.
_PROBE_FACTOR = 16


class JaccardJoin:
    """Index ``docs`` (``doc_id``, ``text``; other columns are ignored) to find matches at or above ``threshold``.

    Each block holds roughly one task's share of the shingles to search, up to about
    ``block_shingles``. Block size does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        block_shingles: int = 250_000,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._ids = docs.select(col("doc_id").cast("bigint")).dropna()
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._sets = materialize(
            build_inverted_sets(docs, shingle_words, self._threshold)
        )
        total_cost = (
            self._sets.filter("probe_lists > 0")
            .agg(F.sum(col("n_shingles") + _SET_OVERHEAD))
            .first()[0]
            or 0
        )
        self._block_cost = min(
            max(total_cost // get_shuffle_partitions(docs), _SMALL_BLOCK),
            block_shingles,
        )
        self._copies = self._find_copies()
        self._members, self._large_cells = self._find_cells()

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id).

        Already connected pairs are skipped, so the cost of a dense cluster is roughly linear in its size.
        Blocks are first searched independently. If a cell still has several components, sets outside the
        largest one are searched against all of the cell's blocks. Empty input gives empty output.
        """
        search_fn = partial(_find_spanning_links, self._threshold)
        is_probe = pmod(
            xxhash64("doc_id"), lit(self._block_cost)
        ) < _PROBE_FACTOR * col("cost")
        primary_block = _hash_bucket("blocks", 0)
        probe_block = _hash_bucket("blocks", 1)
        blocks = array_distinct(
            array(primary_block, when(is_probe, probe_block).otherwise(primary_block))
        )
        assignments = self._members.withColumns(
            {"label": col("doc_id"), "task": explode(blocks)}
        )
        edges = materialize(
            self._search(assignments, search_fn, "node long, root long")
        ).union(self._copies)
        components = connected_components_from_edges(edges)
        new_edges = materialize(
            self._search(
                self._strays_against_blocks(components),
                search_fn,
                "node long, root long",
            )
        )
        if not new_edges.isEmpty():
            components = connected_components_from_edges(
                components.select("node", "component").union(new_edges)
            )

        sizes = self._sets.select("doc_id", "n_shingles").union(
            self._ids.withColumn("n_shingles", lit(0))
        )
        documents = sizes.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        joined = documents.join(components, col("doc_id") == col("node"), "left")
        return joined.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` with the same shingle set as a lower id, and the minimum such id as ``class_id``."""
        return self._copies

    def pairs(self) -> DataFrame:
        """Return all matching pairs (``left_id`` < ``right_id``) with their ``jaccard``, excluding ``copies``."""
        block = _hash_bucket("blocks", 0)
        n_blocks = col("blocks")
        tasks = transform(
            _index_sequence("blocks"),
            lambda other: least(block, other) * n_blocks + greatest(block, other),
        )
        assignments = self._members.withColumn("task", explode(tasks))
        schema = "left_id long, right_id long, jaccard double"
        return self._search(
            assignments, partial(_find_all_links, self._threshold), schema
        ).distinct()

    def _find_copies(self) -> DataFrame:
        dedup_keys = ["n_shingles", "shortest", "digest"]
        candidates = (
            self._sets.filter("unshared = 0")
            .withColumn("shortest", col("lists")[0])
            .select("doc_id", *dedup_keys)
        )
        classes = candidates.groupBy(*dedup_keys).agg(F.min("doc_id").alias("class_id"))
        with_class_ids = salted_join(
            candidates, classes, HotKeys.find(candidates, *dedup_keys), ["doc_id"]
        )
        return materialize(
            with_class_ids.filter("doc_id != class_id").select("doc_id", "class_id")
        )

    def _find_cells(self) -> tuple[DataFrame, HotKeys]:
        """Return cell memberships (``doc_id``, ``cost``, ``cell``, its number of ``blocks``) and the hot cell keys.

        Each list's cell is labelled with the minimum id that indexes it, then merged into the lowest
        cell of any of its members. This collapses the many lists of a near-duplicate cluster into one cell.
        """
        cost = least(
            col("n_shingles") + _SET_OVERHEAD, lit(-(-self._block_cost // 4))
        ).alias("cost")
        prefix = posexplode(F.slice("lists", 1, col("probe_lists"))).alias(
            "place", "key"
        )
        cell_label = when(col("place") < col("index_lists"), col("doc_id")).alias(
            "offer"
        )
        unique_sets = self._sets.filter("probe_lists > 0").join(
            self._copies, "doc_id", "left_anti"
        )
        by_list = unique_sets.select("doc_id", cost, "index_lists", prefix).select(
            "doc_id", "cost", "key", cell_label
        )
        by_list = materialize(by_list)
        cell_exprs = explode("cells").alias("key"), array_min("cells").alias("offer")
        by_cell = materialize(
            _get_min_cell_labels(by_list).select("doc_id", "cost", *cell_exprs)
        )
        merged = _get_min_cell_labels(by_cell)
        members = materialize(
            merged.select("doc_id", "cost", explode("cells").alias("cell"))
        )
        release(by_list, by_cell)

        hot_cells = HotKeys.find(members, "cell")
        block_counts = members.groupBy("cell").agg(
            ceil(F.sum("cost") / self._block_cost).alias("blocks")
        )
        return salted_join(members, block_counts, hot_cells, ["doc_id"]), hot_cells

    def _strays_against_blocks(self, components: DataFrame) -> DataFrame:
        """Return cell members with their component as ``label`` and their cross-block ``task`` assignments.

        Each task pairs one block with one partition of the sets outside the cell's largest component.
        """
        members = self._members.filter("blocks > 1").join(
            components, col("doc_id") == col("node"), "left"
        )
        label = coalesce("component", "doc_id").alias("label")
        members = materialize(members.select("cell", "doc_id", "cost", "blocks", label))
        n_parts = ceil((F.sum("cost") - F.max("cost")) / self._block_cost).alias(
            "parts"
        )
        costs_by_cell = (
            members.groupBy("cell", "label")
            .agg(F.sum("cost").alias("cost"))
            .groupBy("cell")
        )
        mixed_cells = costs_by_cell.agg(
            F.max(struct("cost", "label")).label.alias("largest"), n_parts
        ).filter("parts > 0")

        block_tasks = transform(
            _index_sequence("parts"),
            lambda part: part * col("blocks") + _hash_bucket("blocks", 0),
        )
        probe_tasks = transform(
            _index_sequence("blocks"),
            lambda block: _hash_bucket("parts", 1) * col("blocks") + block,
        )
        tasks = when(col("label") == col("largest"), block_tasks).otherwise(
            array_union(block_tasks, probe_tasks)
        )
        return salted_join(
            members, mixed_cells, self._large_cells, ["doc_id"], "inner"
        ).withColumn("task", explode(tasks))

    def _search(
        self,
        assignments: DataFrame,
        search_fn: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        sets = self._sets.filter("probe_lists > 0").select(
            "doc_id", "n_shingles", "unshared", "lists", "weights"
        )
        return map_groups(
            assignments.join(sets, "doc_id"), ["cell", "task"], search_fn, schema
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component of the Jaccard join, preserving all columns.

    For duplicate ids, the first row in text order is kept. Texts with no words match nothing and
    rows with a null id are not compared, so both are retained.
    """
    duplicate_id_col, rank_col = get_unused_column_names(docs, "loser", "rank")
    components = JaccardJoin(docs, threshold, shingle_words).components()
    duplicates = components.filter("doc_id != component_id").select(
        col("doc_id").alias(duplicate_id_col)
    )
    retained = docs.filter("doc_id IS NOT NULL").join(
        duplicates, col("doc_id") == col(duplicate_id_col), "left_anti"
    )
    tiebreaker = to_json(
        struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    )
    ranked = retained.withColumn(
        rank_col,
        row_number().over(Window.partitionBy("doc_id").orderBy("text", tiebreaker)),
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .unionByName(docs.filter("doc_id IS NULL"))
    )


def _hash_bucket(n_buckets_col: str, seed: int) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col(n_buckets_col))


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _get_min_cell_labels(candidate_labels: DataFrame) -> DataFrame:
    """Return each document's ``cells``: the minimum candidate label (``offer``) of each key it shares."""
    min_labels = candidate_labels.groupBy("key").agg(
        F.min("offer").alias("cell"), count("*").alias("members")
    )
    shared_keys = min_labels.filter("cell IS NOT NULL AND members > 1")
    labelled = salted_join(
        candidate_labels,
        shared_keys,
        HotKeys.find(candidate_labels, "key"),
        ["doc_id"],
        "inner",
    )
    return labelled.groupBy("doc_id", "cost").agg(collect_set("cell").alias("cells"))


def _find_spanning_links(threshold: Fraction, block: pa.Table) -> pa.Table:
    """Find edges that merge components by comparing each set with earlier sets in other components."""
    index = BlockIndex(block, threshold)
    initial_labels = block["label"].to_numpy()
    labels = initial_labels.copy()
    row_indices = np.arange(len(block))
    for query in range(1, len(block)):
        candidate_mask = bytearray((labels != labels[query]) & (row_indices < query))
        for match, _ in index.search(query, candidate_mask):
            merged_mask = (labels == labels[query]) | (labels == labels[match])
            labels[merged_mask] = min(labels[query], labels[match])
            np.frombuffer(candidate_mask, bool)[merged_mask] = False
    return pa.table({"node": initial_labels, "root": labels}).filter(
        initial_labels != labels
    )


def _find_all_links(threshold: Fraction, block: pa.Table) -> pa.Table:
    block = block.sort_by("doc_id")
    index = BlockIndex(block, threshold)
    ids = block["doc_id"].to_numpy()
    row_indices = np.arange(len(block))
    searches = (
        index.search(query, bytearray(row_indices < query))
        for query in range(len(block))
    )
    pairs = [
        (*match, query) for query, matches in enumerate(searches) for match in matches
    ]
    left, overlap, right = np.array(pairs, np.int64).reshape(-1, 3).T
    jaccard = overlap / (index.sizes[left] + index.sizes[right] - overlap)
    return pa.table({"left_id": ids[left], "right_id": ids[right], "jaccard": jaccard})
