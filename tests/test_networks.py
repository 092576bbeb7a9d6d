"""Tests for ring and community detection on small graphs with known results."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest

from swipeguard.operators import graph
from swipeguard.operators.communities import detect_communities
from swipeguard.operators.evaluation import events_with_verdicts
from swipeguard.sources.datasets import read_transactions, read_verdicts
from tests.builders import at, make_dataframe, records, transaction


def uses(spark, edges, hours=(0,)):
    """Build a DataFrame with one transaction per (card, device) edge at each hour offset."""
    rows = [
        transaction(
            i, card_id=card, device_id=device, transaction_timestamp=at(hour * 3600)
        )
        for i, ((card, device), hour) in enumerate(product(edges, hours))
    ]
    return make_dataframe(spark, "card_transactions", rows)


def test_long_card_chain_forms_single_ring(spark):
    chain_edges = [
        (f"card-{i:04}", f"device-{i + step}") for i in range(3000) for step in (0, 1)
    ]
    isolated_edges = [
        ("device-7", "card-0001"),
        ("unlinked", ""),
        ("also-unlinked", ""),
    ]
    rings_df = (
        graph.find_card_rings(uses(spark, chain_edges + isolated_edges))
        .groupBy("ring_id", "ring_cards", "ring_devices")
        .count()
    )
    assert [tuple(row.values()) for row in records(rings_df, "ring_id")] == [
        ("also-unlinked", 1, 0, 1),
        ("card-0000", 3000, 3001, 3000),
        ("device-7", 1, 1, 1),
        ("unlinked", 1, 0, 1),
    ]


def test_separates_gangs_connected_by_public_terminal_and_bridge_card(spark):
    large_gang = [
        (f"a{card:02}", f"gang-a-{device}") for card in range(14) for device in range(2)
    ]
    small_gang = [
        (f"b{card}", f"gang-b-{device}") for card in range(4) for device in range(3)
    ]
    household = [("h1", "kitchen"), ("h2", "kitchen"), ("h2", "own-phone")]
    bridge = [("a00", "gang-b-0")]
    kiosk_edges = [
        (card, "kiosk")
        for card in ["a01", "b1", "h1", *(f"stranger{i}" for i in range(12))]
    ]
    gang_df = uses(spark, large_gang + small_gang + bridge, hours=(0, 1))
    household_df = uses(spark, household, hours=(0, 500))
    transactions_df = gang_df.union(household_df).union(uses(spark, kiosk_edges))

    nodes = {
        row["node_id"]: row for row in records(detect_communities(transactions_df))
    }
    members = {}
    for node_id, row in nodes.items():
        members.setdefault(row["community_id"], set()).add(node_id)
    assert members["a00"] == {node for edge in large_gang for node in edge}
    assert members["b0"] == {node for edge in small_gang for node in edge}
    assert members["h1"] == {"h1", "h2", "kitchen"}
    assert members[None] == {"kiosk", *(f"stranger{i}" for i in range(12))}
    assert [node_id for node_id, row in nodes.items() if row["public_terminal"]] == [
        "kiosk"
    ]
    assert (
        nodes["b2"]["community_cards"],
        nodes["b2"]["community_devices"],
        nodes["b2"]["density"],
    ) == (4, 3, 1)
    assert {row["community_id"] for row in nodes.values() if row["suspected_gang"]} == {
        "a00",
        "b0",
    }


def test_fraud_rate_is_high_for_suspected_gangs_and_low_for_public_terminals(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    transactions_df = read_transactions(spark, data_dir)
    devices_df = (
        detect_communities(transactions_df)
        .filter("node_type = 'device'")
        .withColumnRenamed("node_id", "device_id")
    )
    labeled_df = events_with_verdicts(
        transactions_df, read_verdicts(spark, data_dir)
    ).join(devices_df, "device_id")
    gang_fraud_rate, terminal_fraud_rate, other_fraud_rate = labeled_df.selectExpr(
        "avg(int(is_fraud)) FILTER (WHERE suspected_gang)",
        "avg(int(is_fraud)) FILTER (WHERE public_terminal)",
        "avg(int(is_fraud)) FILTER (WHERE NOT suspected_gang AND NOT public_terminal)",
    ).first()
    assert (
        gang_fraud_rate > 0.75 and terminal_fraud_rate < 0.1 and other_fraud_rate < 0.2
    )


@pytest.mark.parametrize("repeat_buyers", [0, 1, 10])
def test_distinguishes_kiosks_from_gangs_regardless_of_repeat_usage(
    spark, repeat_buyers
):
    gangs = {
        name: [
            (f"{name}{card}", f"gang-{name}-{n}") for card in range(6) for n in range(2)
        ]
        for name in "ab"
    }
    kiosk_edges = [(f"stranger{i}", "kiosk") for i in range(200)]
    other_kiosk_edges = [(f"stranger{i}", "other-kiosk") for i in range(180, 260)]
    transactions_df = (
        uses(spark, gangs["a"], hours=(0, 1))
        .union(
            uses(
                spark,
                [
                    *gangs["b"],
                    *kiosk_edges,
                    *other_kiosk_edges,
                    ("a0", "kiosk"),
                    ("b0", "kiosk"),
                ],
            )
        )
        .union(uses(spark, kiosk_edges[:repeat_buyers], hours=(0.01,)))
    )
    nodes = records(detect_communities(transactions_df))
    cards = [row for row in nodes if row["node_type"] == "card"]
    suspects = {
        row["node_id"]: row["community_id"] for row in cards if row["suspected_gang"]
    }
    assert suspects == {
        card: f"{name}0" for name, edges in gangs.items() for card, _ in edges
    }
    assert {row["node_id"] for row in nodes if row["public_terminal"]} == {
        "kiosk",
        "other-kiosk",
    }
