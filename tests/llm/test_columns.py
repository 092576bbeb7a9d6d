from __future__ import annotations

import pytest

from swipeguard.llm import columns
from swipeguard.llm.hot_keys import HotKeys, skew_join
from tests.comparison import assert_same_rows
from tests.test_skew import largest_task_share


@pytest.mark.parametrize(
    ("words", "at_most"), [(columns.FILTER_WORDS, 1010), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, at_most
):
    monkeypatch.setattr(columns, "FILTER_WORDS", words)
    matched_ids = (
        columns.apply_bloom_filter(spark.range(20_000), spark.range(0, 20_000, 20))
        .toArrow()["id"]
        .to_pylist()
    )
    assert set(matched_ids) >= set(range(0, 20_000, 20)) and len(matched_ids) <= at_most


def test_skew_join_is_balanced_and_matches_unsalted_join(spark):
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, -1, id % 999) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = skew_join(skewed_df, counts_df, ["key"], "count", "id")
    assert_same_rows(joined_df.toArrow(), skewed_df.join(counts_df, "key").toArrow())
    assert largest_task_share(joined_df) < 0.35


def test_salt_count_scales_with_key_frequency(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES (0, 12000), (1, 2500), (2, 1100), (3, 400) AS facts(key, rows)"
    )
    salted_df = counts_df.withColumn(
        "salt", HotKeys(counts_df, ["key"], "rows").every_salt()
    )
    assert dict(salted_df.groupBy("key").count().collect()) == {0: 16, 1: 4, 2: 2, 3: 1}
