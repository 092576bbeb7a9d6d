from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from swipeguard.llm.sharding import assign_shards, stored_size, text_group, write_shards
from tests.builders import records
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_results
from tests.test_skew import largest_task_share


def collect_shard_assignments(spark, rows, num_shards, **options):
    """Return ``(shard, slot, doc_id, text)`` tuples in shard order, asserting that slots are contiguous."""
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(
        docs_df,
        num_shards,
        stored_size("text"),
        text_group("text"),
        F.col("doc_id"),
        **options,
    )
    assignments = collect_results(
        sharded_df, "shard", "slot", "doc_id", "text", order=["shard", "slot"]
    )
    for _, shard_rows in groupby(assignments, lambda row: row[0]):
        slots = [row[1] for row in shard_rows]
        assert slots == list(range(len(slots)))
    return assignments


@pytest.mark.parametrize(
    ("shards", "page_size", "giant"),
    [(1, 512, 0), (7, 4, 0), (7, 512, 0), (6, 3, 9000)],
)
def test_contiguous_sharding_minimizes_max_shard_size(spark, shards, page_size, giant):
    rng = random.Random(shards)
    texts = [
        f"{i:03}" + "é" * (rng.randrange(150) + giant * (i == 70)) for i in range(160)
    ]
    assignments = collect_shard_assignments(spark, texts, shards, page_size=page_size)
    sizes = Counter()
    for shard, _, _, text in assignments:
        sizes[shard] += len(text.encode()) + 1
    assert [row[2] for row in assignments] == list(range(160)) and list(sizes) == list(
        range(shards)
    )
    assert max(sizes.values()) == brute_force.min_max_partition_size(
        [len(text.encode()) + 1 for text in texts], shards
    )


def test_colocates_duplicates_and_assigns_slots_to_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        "copy",
        None,
        "copy",
        "",
        long_text,
        {"doc_id": 0, "text": "copy"},
        {"doc_id": None, "text": "no id"},
    ]
    assert collect_shard_assignments(spark, rows, 16) == [
        (0, 0, None, "no id"),
        (1, 0, 0, "copy"),
        (1, 1, 0, "copy"),
        (1, 2, 2, "copy"),
        (2, 0, 1, None),
        (2, 1, 3, ""),
        (3, 0, 4, long_text),
    ]


def test_slot_assignment_spreads_skewed_group_across_tasks(spark):
    df = spark.range(20_000, numPartitions=4)
    sharded_df = assign_shards(
        df, 2, F.lit(1), F.expr("IF(id % 2 = 0, 0, id)"), F.col("id")
    )
    assert sharded_df.filter("shard != id % 2 OR slot != id DIV 2").isEmpty()
    assert largest_task_share(sharded_df) < 0.4


def test_written_shards_contain_full_rows(spark, tmp_path):
    write_shards(
        documents(spark, ["aa", "bb", "aa", "cc"]).select("doc_id", "text"),
        f"{tmp_path}/shards",
        2,
    )
    written = records(spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot")
    assert [(row["shard"], row["text"]) for row in written] == [
        (0, "aa"),
        (0, "aa"),
        (1, "bb"),
        (1, "cc"),
    ]
