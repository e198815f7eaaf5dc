"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ki", "ku", "ta", "to", "mi", "no"),
    "sh": ("sch", "ung", "ein", "ber", "ach", "tz", "ü"),
    "ou": ("eau", "oi", "ré", "ou", "que", "elle", "é"),
}


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate sentences of random words in one of the synthetic languages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long text, ties and duplicate rows."""
    return [
        (1, None, "ka", "web"),
        (2, "", "ka", "web"),
        (3, " \t\n", None, None),
        (4, "12 345 !?", "ka", ""),
        (5, generate_text(5, 30_000), "ka", "books"),
        (6, "x" * 200_000, "ka", "web"),
        (7, "日本語　の テキスト 😀 <|endoftext|> <s> a▁ b  c  d \n e ", None, "web"),
        (8, generate_text(8, 40, "sh"), "sh", "web"),
        (8, generate_text(8, 40, "sh"), "sh", "web"),
        (9, generate_text(8, 40, "sh"), "sh", "books"),
        (None, generate_text(10, 40, "ou"), "ou", "web"),
        (-(2**63), generate_text(11, 40, "ou"), "ou", None),
        (2**63 - 1, generate_text(11, 40, "ou"), "ou", None),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    column_names: str = "doc_id text lang source",
) -> DataFrame:
    """Create a documents DataFrame from values for the named columns."""
    return make_df(spark, DOCUMENT_COLUMNS, column_names, rows)


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.float64()
) -> DataFrame:
    """Create an embeddings DataFrame from (id, vector) pairs."""
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns plus ``odd.name``, each containing its own name as a literal."""
    return df.withColumns({name: lit(name) for name in (*column_names, "odd.name")})


def assert_conflicting_columns_preserved(df: DataFrame, *column_names: str) -> None:
    """Assert that the given columns added by ``add_conflicting_columns`` are unchanged."""
    for name in (*column_names, "odd.name"):
        assert df.columns.count(name) == 1
    assert set(df.select(*column_names, "`odd.name`").collect()) == {
        (*column_names, "odd.name")
    }
