"""Queries that run each corpus operator with production settings on the full tables of an extract.

The extract contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). Vocabularies are read from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log,
    octet_length,
    replace,
)

from tellerlake.llm import neighbours, quality
from tellerlake.llm.columns import byte_count, word_count
from tellerlake.llm.embedding_dedup import find_near_duplicates
from tellerlake.llm.jaccard_join import JaccardJoin
from tellerlake.llm.language import LanguageModel, train_language_model
from tellerlake.llm.mixing import mix_sources, repeating
from tellerlake.llm.packing import pack_pieces, tokenize_into_pieces
from tellerlake.llm.sharding import assign_shards
from tellerlake.llm.token_counts import count_tokens
from tellerlake.llm.toxicity import (
    SEED_WORDS,
    ToxicityChain,
    sample_labelled_texts,
    train_chain,
    with_seed_categories,
)
from tellerlake.sources.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS, END_ID = 2048, 0
CONTEXT_TOKENS = 4096
SHARDS = 24
QUALITY_PASS_MARK = 0.3
NEIGHBOURS, RELAXATION = 10, 1.5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the extract."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout set excluded from training. The flag is null for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def fit_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on the documents in the training split."""
    return train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out()), PIECE_TOKENIZER
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train a classifier chain on the training split: toxicity categories first, then overall toxicity."""
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    examples_df = sample_labelled_texts(
        read_table(spark, data_dir, "documents"), labels_df, ["toxic"]
    )
    return train_chain(
        with_seed_categories(examples_df, "toxic"), [*SEED_WORDS, "toxic"]
    )


def build_standard_mix(doc_sizes_df: DataFrame) -> DataFrame:
    """Build a mix of 1.5 times the corpus size, cycling source weights 5, 2, 1, with at most two epochs."""
    return mix_sources(doc_sizes_df, repeating(5, 2, 1), budget=1.5, max_epochs=2)


def build_standard_pieces(docs_df: DataFrame, id_bytes: int) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit in a sequence."""
    return tokenize_into_pieces(
        docs_df.select("doc_id", "text"),
        BYTE_TOKENIZER,
        SEQUENCE_TOKENS,
        END_ID,
        id_bytes,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's placement and token id checksum."""
    pieces_df = build_standard_pieces(
        read_table(spark, data_dir, "documents"), id_bytes=4
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding the 4,096-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), PIECE_TOKENIZER, CONTEXT_TOKENS
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of balanced byte size, based on length, line length and script."""
    text = coalesce("text", lit(""))
    size = byte_count("text") + 8
    features = {
        "log_size": log(size),
        "log_line_length": log(
            size / (1 + byte_count("text") - octet_length(replace(text, lit("\n"))))
        ),
        "bytes_per_character": size / (length(text) + 8),
    }
    features_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    sharded_df = assign_shards(
        materialize(features_df),
        list(features),
        shards=SHARDS,
        group=["size", "text_crc32"],
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    predictions_df = fit_language_model(spark, data_dir).identify(
        read_table(spark, data_dir, "documents")
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify document quality, using a quantile threshold tuned on the training labels."""
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    signals_df = materialize(
        quality.with_signals(read_table(spark, data_dir, "documents")).select(
            "doc_id", "signals"
        )
    )
    ranker = quality.Ranker.fit(
        signals_df, quality.build_preference_pairs(labels_df, "quality")
    )
    ranked_df = materialize(ranker.rank(signals_df).drop("signals"))
    scored_df = quality.classify_by_quantile(
        ranked_df,
        quality.find_best_quantile(ranked_df, labels_df, "quality"),
        QUALITY_PASS_MARK,
    )
    return scored_df.select("doc_id", held_out(), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities and overall toxicity prediction."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity_chain(spark, data_dir).classify(docs_df).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in the standard mix."""
    doc_sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    spans_df = build_standard_mix(materialize(doc_sizes_df))
    spans_by_doc = spans_df.groupBy(
        "source", "position", "doc_id", "size", "source_size", "target"
    )
    return spans_by_doc.agg(F.sum("taken").alias("taken")).drop("source", "position")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.95), connected component and keep flag."""
    return find_near_duplicates(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % 100 == 0)
    return neighbours.search(
        neighbours.build_index(vectors_df), queries_df, NEIGHBOURS, RELAXATION
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()
