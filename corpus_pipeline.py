"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. All but the last preserve the schema of
``documents``, and ``run`` materializes every stage's output as Parquet before the next one reads it.
Extra columns pass through, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.byte_bpe import ByteBpe, read_ranks
from swipeguard.llm.columns import (
    WORD,
    transform_preserving_columns,
    text_bytes,
    word_count,
)
from swipeguard.llm.jaccard_join import drop_near_duplicates
from swipeguard.llm.language_id import identify_languages, learn_profiles
from swipeguard.llm.line_dedup import remove_boilerplate_lines
from swipeguard.llm.mixing import DataMixture, cyclic_weights
from swipeguard.llm.queries import SOURCE_WEIGHTS, is_held_out, read_documents
from swipeguard.sources.folders import ScratchSpace

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language and drop texts that are null, have no letters or match no language.

    Language profiles are trained on the input's own labels. Without labelled text, the result is empty.
    """
    profiles = learn_profiles(docs.filter(~is_held_out()))

    def detect_languages(df: DataFrame) -> DataFrame:
        identified_df = identify_languages(df, profiles).filter(
            F.col("score") >= MIN_LANGUAGE_SCORE
        )
        return identified_df.withColumn("lang", F.col("lang_pred"))

    return transform_preserving_columns(
        docs, detect_languages, changed=("text", "lang")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars``, and drop documents with no words left."""

    def strip_lines(df: DataFrame) -> DataFrame:
        stripped_df = remove_boilerplate_lines(df).filter(F.col("text").rlike(WORD))
        return stripped_df.withColumn("n_chars", F.length("text").cast("long"))

    return transform_preserving_columns(docs, strip_lines, changed=("text", "n_chars"))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times and keeps its id."""
    return DataMixture(
        docs, word_count("text"), cyclic_weights(SOURCE_WEIGHTS)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``; ``round_trips`` is true if they decode to the original bytes."""
    encoded_df = ByteBpe(spark, read_ranks(spark)).encode(docs, round_trip=True)
    return encoded_df.withColumn(
        "round_trips", F.col("decoded") == text_bytes("text")
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_near_duplicate),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_documents(spark, sf_dir)
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.result(STAGES[-1][1](spark, docs, sf_dir))
