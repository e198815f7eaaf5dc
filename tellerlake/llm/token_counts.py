"""Per-document token counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerlake.llm.columns import byte_count
from tellerlake.llm.texts import BATCH_BYTES, apply_text_udf
from tellerlake.llm.tokenizer import load_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for ``text``, and flag rows above ``limit`` tokens as ``over_limit``.

    An Arrow UDF regroups the texts into batches of similar byte size, splits them at boundaries
    that no token spans, encodes the segments in batches and returns only the counts.
    No shuffle is required. ``tokenizer`` is a path, or a file name in ``TOKENIZER_DIR``.

    Null and empty texts have 0 tokens. Texts are never truncated; a span without a safe boundary
    is encoded in one call. Each input row produces one output row, including duplicates and rows
    with nulls in other columns, and empty input returns no rows. Other columns are preserved unless
    their names collide with an output column.
    """
    token_count = apply_text_udf(
        docs, load_tokenizer(tokenizer).count, "bigint", batch_bytes
    )
    counts_df = docs.withColumns(
        {"n_bytes": byte_count("text"), "n_tokens": token_count}
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
