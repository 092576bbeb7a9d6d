from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from swipeguard.llm.exact_dedup import deduplicate_texts, mark_exact_duplicates, sha256
from tests.llm.corpora import documents, collect_results


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_normalizes_only_ascii_whitespace_regardless_of_digest(spark, digest):
    long_text = "word " * 400_000
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        "A b",
        "a\xa0b",
        " a b",
        "\n\na b",
        None,
        "",
        " ",
    ]
    texts += [long_text, long_text, long_text + "."]
    marked_df = mark_exact_duplicates(documents(spark, texts), salts=2, digest=digest)
    keep_ids = [0, 0, 0, 3, 4, 5, 5, 7, 7, 9, 10, 10, 12]
    expected = [
        (keep_id, keep_ids.count(keep_id), keep_id == doc_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    assert collect_results(marked_df, "keep_id", "group_size", "kept") == expected


def test_identical_rows_get_same_result_and_non_null_ids_take_precedence(spark):
    rows = [(None, "alone"), (None, "copy"), (4, "copy"), (4, "copy"), (4, "other")]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    docs = docs.withColumn("kept", F.lit("old"))
    actual = collect_results(
        mark_exact_duplicates(docs),
        "keep_id",
        "group_size",
        "kept",
        "digest",
        order=["doc_id", "text"],
    )
    assert [row[:3] for row in actual] == [
        (None, 1, True),
        (4, 3, False),
        (4, 3, True),
        (4, 3, True),
        (4, 1, True),
    ]
    assert actual[0][3] == hashlib.sha256(b"alone").digest()


def test_every_shuffle_follows_partial_aggregate_and_includes_text_in_key(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id % 3) AS text")
    plan = deduplicate_texts(docs)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\).*\n.*partial_min", plan)
    assert [re.findall("[a-z]+", keys) for keys in shuffles] == [
        ["digest", "text"],
        ["digest", "salt", "text"],
    ]
