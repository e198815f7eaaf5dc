"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the extract directory, whose labelled
documents are used to train the language and toxicity filters. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tellerlake.llm import queries
from tellerlake.llm.columns import word_count
from tellerlake.llm.jaccard_join import drop_near_duplicates
from tellerlake.llm.mixing import explode_document_copies
from tellerlake.llm.packing import pack_pieces
from tellerlake.sources.scratch import scratch_folder, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no language with a probability above 0.5."""
    return queries.fit_language_model(spark, sf_dir).keep_identified(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic in any category. Null and empty texts are kept."""
    return queries.fit_toxicity_chain(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the lowest id in each near-duplicate group. Rows with null ids are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the standard mix, at most two copies each. Drop documents with no words."""
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        struct("*").alias("document"),
    )
    return explode_document_copies(queries.build_standard_mix(sized_docs)).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into chunks of 16-bit token ids, each with its sequence and offset. Treat null text as empty."""
    return pack_pieces(
        queries.build_standard_pieces(docs, id_bytes=2), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", identify_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the extract's documents, writing each stage's output to Parquet for the next to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
