from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from swipeguard.llm.columns import word_count
from swipeguard.llm.mixing import DataMixture, cyclic_weights, fixed_weights
from tests.builders import records
from tests.llm.corpora import documents, collect_results


@pytest.fixture(scope="module")
def sized(spark):
    """Return document sizes for four sources. The hot source has a third of the rows and needs multiple histograms."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 9 DIV 3)) AS source",
        "pmod(hash(id), 200) AS words",
    )


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(spark):
    word_counts = {"B": 1000, "a": 10, "b": 150, "é": 0, None: 840}
    docs = documents(
        spark,
        [
            {"source": source, "text": "w " * size or None}
            for source, size in word_counts.items()
        ],
    )
    mixture = DataMixture(docs, word_count("text"), cyclic_weights([1, 2, 3]))
    actual = collect_results(
        mixture.allocation(), "size", "source_size", "target", "taken"
    )
    assert [row[:2] for row in actual] == [
        (size, size) for size in word_counts.values()
    ]
    assert [row[2] for row in actual] == pytest.approx([1520 / 3, 30, 450, 0, 3040 / 3])
    assert [row[3] for row in actual] == [1000, 30, 450, 0, 840]
    assert collect_results(mixture.documents(), "doc_id") == [
        (0,),
        (1,),
        (1,),
        (1,),
        (2,),
        (2,),
        (2,),
        (4,),
    ]
    assert mixture.documents().columns == docs.columns


def test_threshold_sampling_matches_sorting_by_hash(sized):
    mixture = DataMixture(
        sized, F.col("words"), fixed_weights({"hot": 1, "0": 2.5, "1": 1}), seed=5
    )
    rows = records(
        mixture.allocation().withColumn(
            "draw", F.expr("shiftrightunsigned(xxhash64(5, doc_id), 4)")
        ),
        "draw",
    )
    for source in ("hot", "0", "1", "2"):
        source_rows = [row for row in rows if row["source"] == source]
        epochs, budget = divmod(source_rows[0]["target"], source_rows[0]["source_size"])
        closest_total = min(
            accumulate((row["size"] for row in source_rows), initial=0),
            key=lambda total: abs(total - budget),
        )
        assert (
            sum(row["taken"] for row in source_rows)
            == epochs * source_rows[0]["source_size"] + closest_total
        )
        assert [row["copies"] for row in source_rows] == sorted(
            (row["copies"] for row in source_rows), reverse=True
        )


def test_smaller_mixture_is_subset_of_larger_regardless_of_partitioning(sized):
    small, large = (
        Counter(
            DataMixture(df, F.col("words"), cyclic_weights([1, 2]), total)
            .documents()
            .toArrow()["doc_id"]
            .to_pylist()
        )
        for df, total in ((sized, 500_000), (sized.repartition(7), 4_000_000))
    )
    assert small and small < large


def test_cyclic_weights_are_assigned_to_many_sources_in_code_point_order(spark):
    names = [f"{prefix}{i}" for prefix in "Za￿😀" for i in range(150)]
    rows = [
        {"source": name, "text": "w"}
        for name in random.Random(2).sample(names, len(names))
    ]
    sources_df = DataMixture(
        documents(spark, rows), word_count("text"), cyclic_weights([1, 2, 3])
    ).sources
    expected = {name: i % 3 + 1 for i, name in enumerate(sorted(names))}
    assert dict(sources_df.select("source", "weight").collect()) == expected


def test_rows_with_same_id_are_sampled_together_and_long_text_is_fully_counted(spark):
    rows = [{"doc_id": None, "text": "a b", "source": "x"}] * 2 + [
        {"doc_id": 1, "text": "w\n" * 300_000}
    ] * 2
    mixture = DataMixture(
        documents(spark, rows), word_count("text"), fixed_weights({"x": 1, None: 1})
    )
    assert collect_results(mixture.allocation(), "size", "copies") == [
        (2, 3),
        (2, 3),
        (300_000, 1),
        (300_000, 1),
    ]
