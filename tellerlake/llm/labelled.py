"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def sample_labels(
    labels: DataFrame, label_cols: Sequence[str], max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` ids by hash, returning ``doc_id`` and the label columns as 0 or 1.

    Null ids and ids whose labels are all null are excluded. Conflicting labels resolve to the maximum.
    """
    agg_exprs = [
        (F.max(col(name).cast("double")) > 0).cast("int").alias(name)
        for name in label_cols
    ]
    labelled = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*agg_exprs)
        .dropna(how="all", subset=label_cols)
    )
    return labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
