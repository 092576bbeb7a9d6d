"""Text expressions, and helpers that add columns to a DataFrame while preserving its existing ones."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is by far the most common and needs no change.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
FILTER_WORDS = 2**17

OutputColumnsFn = Callable[[Column], Mapping[str, Column]]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return F.regexp_replace(null_to_empty(text), _UNEVEN_SPACE, " ")


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def text_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a composite key that identifies a row's text, even when ids are null or shared by different texts."""
    return {
        "id": F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column)),
        "variant": F.hash(text_column),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    rows: DataFrame, value: Column, output_fn: OutputColumnsFn
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``output_fn`` derives from it."""
    temp_column = unique_column_name(rows, "value")
    return (
        rows.withColumn(temp_column, value)
        .withColumns(dict(output_fn(F.col(temp_column))))
        .drop(temp_column)
    )


def with_lookup_columns(
    rows: DataFrame,
    key: Mapping[str, Column],
    lookup_df: DataFrame,
    output_fn: OutputColumnsFn,
) -> DataFrame:
    """Left join to ``lookup_df`` and add the columns that ``output_fn`` derives from the match (null if unmatched).

    ``key`` maps the join keys of ``lookup_df`` to expressions over ``rows``; the join is null-safe. If the
    lookup table is materialized, Spark broadcasts it only when its files are small.
    """
    match_column = unique_column_name(rows, "found")
    key_aliases = {name: unique_column_name(rows, name) for name in key}
    keyed_df = rows.withColumns(
        {key_aliases[name]: value for name, value in key.items()}
    )
    join_conditions = [
        F.col(key_aliases[name]).eqNullSafe(F.col(match_column)[name]) for name in key
    ]
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(match_column)), join_conditions, "left"
    )
    return joined_df.withColumns(dict(output_fn(F.col(match_column)))).drop(
        match_column, *key_aliases.values()
    )


def with_text_edits(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    edits_df: DataFrame,
    output_fn: OutputColumnsFn,
) -> DataFrame:
    """Apply ``with_lookup_columns`` on ``text_key``, using a shuffled hash join to avoid sorting the texts."""
    return with_lookup_columns(
        docs, text_key(id_column, text_column), edits_df.hint("shuffle_hash"), output_fn
    )


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``rows``. Matching rows are always kept.

    The Bloom filter sets two bits of one 64-bit word per key. It is broadcast as at most
    ``FILTER_WORDS`` rows, so the false positive rate grows with the number of keys.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 12), F.lit(FILTER_WORDS))
    bits = F.expr(
        f"shiftleft(1L, int(xxhash64({key}) & 63)) | shiftleft(1L, int(shiftright(xxhash64({key}), 6) & 63))"
    )
    bloom_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bits).alias("mask")
    )
    might_contain = (word_index == F.col("word")) & (
        F.col("mask").bitwiseAND(bits) == bits
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def transform_preserving_columns(
    rows: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    changed: Collection[str] = (),
) -> DataFrame:
    """Apply ``transform_fn`` and select the input columns, restoring the original values of those not in ``changed``."""
    preserved = [name for name in rows.columns if name not in changed]
    backup_column = unique_column_name(rows, "saved")
    columns = (
        (
            F.col(backup_column)[name].alias(name)
            if name in preserved
            else _quote_identifier(name)
        )
        for name in rows.columns
    )
    return transform_fn(
        rows.withColumn(backup_column, F.struct(*map(_quote_identifier, preserved)))
    ).select(*columns)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
