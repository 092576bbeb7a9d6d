"""Jobs that take ``(spark, data_dir)`` and run the corpus operators with production settings.

Each job reads a full table and returns one row per input row. Where an operator rewrites texts or
produces tokens, the job reports their digests, so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.byte_bpe import ByteBpe, read_ranks
from swipeguard.llm.columns import normalize_whitespace, text_bytes, word_count
from swipeguard.llm.embedding_dedup import mark_similar_vectors
from swipeguard.llm.exact_dedup import mark_exact_duplicates
from swipeguard.llm.jaccard_join import near_duplicate_components
from swipeguard.llm.language_id import identify_languages, learn_profiles
from swipeguard.llm.line_dedup import remove_boilerplate_lines
from swipeguard.llm.mixing import DataMixture, cyclic_weights
from swipeguard.llm.sharding import assign_shards, stored_size, text_group
from swipeguard.llm.substring_dedup import remove_repeated_passages
from swipeguard.llm.suffix_dedup import remove_repeated_bytes
from swipeguard.sources.datasets import table_path
from swipeguard.sources.folders import materialize

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language profile training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93 and mark one per connected component as kept."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return mark_similar_vectors(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 contiguous shards of similar byte size, co-locating identical texts."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(text_bytes("text")).alias("text_crc32"),
        text_group("text").alias("text_group"),
    )
    sharded = assign_shards(
        doc_sizes, SHARDS, F.col("size"), F.col("text_group"), F.col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document's text."""
    cleaned = remove_boilerplate_lines(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mixture with source weights cycling through 1, 2, 3."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixture = DataMixture(
        materialize(doc_sizes, "word-counts"),
        F.col("size"),
        cyclic_weights(SOURCE_WEIGHTS),
    )
    return mixture.allocation().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on 3-word shingles."""
    return near_duplicate_components(
        read_documents(spark, data_dir), words=3, threshold=0.9
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode each text into byte-level BPE token IDs and decode them again."""
    tokenizer = ByteBpe(spark, read_ranks(spark, rank_file))
    return tokenizer.encode(
        read_documents(spark, data_dir), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on two thirds of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = F.trim(normalize_whitespace("text"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, including its first occurrence."""
    return remove_repeated_bytes(
        read_documents(spark, data_dir), keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


JOBS = (
    predicted_languages,
    exact_duplicates,
    boilerplate_lines,
    repeated_passages,
    repeated_bytes,
    jaccard_components,
    embedding_near_duplicates,
    source_mix,
    bpe_round_trip,
    balanced_shards,
)
