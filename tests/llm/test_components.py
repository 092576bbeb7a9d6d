from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from swipeguard.llm import components as module
from swipeguard.llm.components import find_connected_components, union_find_roots
from swipeguard.session import settings
from swipeguard.sources.folders import ScratchSpace
from tests.llm import brute_force

SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_returns_smallest_reachable_node(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(union_find_roots(30, left, right))) == brute_force.components(
        range(30), edges
    )


def test_path_and_star_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(module, "LINKS_AT_ONCE", 100)
    path = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *zip(path, path[1:]),
        *((n, 1000) for n in range(1001, 1300)),
        *((2**62, n) for n in range(2000, 2300)),
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*edges))))
    ).repartition(4)
    with settings(spark, SMALL_TASK_SETTINGS), ScratchSpace(spark, "test") as scratch:
        actual = find_connected_components(edges_df, scratch).collect()
    assert len(actual) == 1201
    assert dict(actual) == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
