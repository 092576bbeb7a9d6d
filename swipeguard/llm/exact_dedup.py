"""Exact deduplication that avoids skew when a single text dominates the corpus.

Duplicates are aggregated in three stages: per task, per group of tasks (there are ``salts`` groups),
and globally. Every stage groups by the full text as well as its digest, so a digest collision cannot
merge different texts. The final stage receives at most ``salts`` rows per text.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated
as an empty string, and texts are deduplicated regardless of length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.llm.columns import normalize_whitespace, with_lookup_columns
from swipeguard.llm.hot_keys import salt_hot_keys
from swipeguard.sources.folders import ScratchSpace

NUM_SALTS = 256


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return one row per distinct text, with ``digest``, normalized ``text``, ``keep_id`` and ``group_size``.

    ``keep_id`` is the smallest id in the group, or null if all ids are null. ``group_size`` includes duplicate rows.
    """
    salted = docs.select(
        F.col(id_column).alias("keep_id"),
        normalize_whitespace(text_column).alias("text"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
        F.lit(1).alias("group_size"),
    ).withColumn("digest", digest(F.col("text")))
    agg_exprs = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    # Each task has a single salt, so partial aggregation deduplicates its rows before the shuffle.
    per_salt = salted.groupBy("digest", "salt", "text").agg(*agg_exprs)
    return per_salt.groupBy("digest", "text").agg(*agg_exprs)


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Annotate every row with its text's ``keep_id``, ``group_size`` and ``digest``, and a ``kept`` flag.

    A row is kept if its id equals ``keep_id``. Identical rows therefore get the same flag, and a row with
    a null id is kept only if all of its duplicates also have null ids.
    """
    unique_texts = deduplicate_texts(docs, id_column, text_column, salts, digest)
    text = normalize_whitespace(text_column)
    with ScratchSpace(docs.sparkSession, "exact-dedup") as scratch:
        join_key, groups = {"digest": digest(text)}, scratch.result(
            unique_texts.drop("text")
        )
        # Add the text to the join key only if digests collide, to avoid shuffling it again.
        if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
            join_key, groups = {**join_key, "text": text}, scratch.result(unique_texts)
    return with_lookup_columns(
        docs,
        *salt_hot_keys(join_key, groups, "group_size", id_column),
        lambda group: {
            "keep_id": group["keep_id"],
            "group_size": group["group_size"],
            "kept": F.col(id_column).eqNullSafe(group["keep_id"]),
            "digest": group["digest"],
        },
    )
