"""Utilities for embedding blocks: rows that each store a few thousand vectors, or an index over them."""

import io
import math
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size


@dataclass(frozen=True)
class ArrayRecord:
    """A record of NumPy arrays that serializes to a single binary column for transfer or storage."""

    def to_bytes(self) -> bytes:
        """Serialize the arrays in ``.npy`` format, concatenated in field order."""
        buffer = io.BytesIO()
        for field in fields(self):
            np.save(buffer, getattr(self, field.name), allow_pickle=False)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a record written by ``to_bytes``."""
        buffer = io.BytesIO(data)
        return cls(*(np.load(buffer, allow_pickle=False) for _ in fields(cls)))


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per ``vec_id`` that has a valid ``embedding``, with its number of ``dimensions``.

    A valid embedding is finite and not all zeros. For duplicate ids, the one that sorts first is kept.
    """
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    deduplicated = valid_vectors.groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def to_embedding_matrix(group: pa.Table) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix, preserving their dtype."""
    return (
        group["embedding"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
    )
