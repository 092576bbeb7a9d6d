"""Small test corpora. All texts, sites and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import records

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "ka": ("ka", "ri", "to", "mu", "shi", "na", "ko", "ya"),
    "gr": ("gr", "und", "ach", "ei", "sch", "öl", "pf", "en"),
    "zh": ("жи", "ва", "ой", "ст", "ни", "ка", "ру", "ще"),
}
# Names of the operators' internal columns, plus two names that require quoting.
CLASHING_NAMES = (
    "id",
    "variant",
    "data",
    "key",
    "count",
    "spans",
    "hash",
    "draw",
    "line",
    "rows",
    "first",
    "component",
    "_id",
    "_FOUND",
    "__found",
    "_value",
    "_size",
    "_row",
    "_digest",
    "_copies",
    "_saved",
    "_salt",
    "_block",
    "_lane",
    "_at",
    "row",
    "salt",
    "a.b",
    "c`d",
)


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_cluster_with_transitive_duplicate(
    num_words: int, edit_positions: Iterable[int]
) -> list[str]:
    """Return a text of distinct words, 20 copies with one word replaced each, and a transitive duplicate.

    The transitive duplicate is the last copy with the words at ``edit_positions`` also replaced.
    """

    def replace_words(words: list[str], positions: set[int]) -> list[str]:
        return [
            f"new{position}" if position in positions else word
            for position, word in enumerate(words)
        ]

    original = [f"w{position}" for position in range(num_words)]
    copies = [replace_words(original, {10 * i}) for i in range(1, 21)]
    return [
        " ".join(words)
        for words in (original, *copies, replace_words(copies[-1], set(edit_positions)))
    ]


def make_document_table(rows: Iterable[dict | str | None]) -> pa.Table:
    """Build a document table from texts or dictionaries. ``doc_id`` defaults to the row index."""
    rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return pa.Table.from_pylist(
        [{"doc_id": i} | row for i, row in enumerate(rows)], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[dict | str | None], num_partitions: int = 3
) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CLASHING_NAMES))


def collect_results(
    df: DataFrame, *columns: str, order: Sequence[str] = ("doc_id",)
) -> list[tuple]:
    """Collect ``columns`` from an operator's output, asserting that the clashing columns are unchanged."""
    rows = records(df, *order)
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "own" for row in rows for name in CLASHING_NAMES)
    assert {name for name in df.columns if name.startswith("_")} <= set(CLASHING_NAMES)
    return [tuple(row[name] for name in columns) for row in rows]


def as_pairs(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["stop"]) for span in spans]
