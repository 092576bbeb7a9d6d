"""Community detection on the card-device graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.times import DAY, micros_between
from swipeguard.operators.events import union_all
from swipeguard.operators.graph import VALID_LINK_SQL, LINK_COLUMNS, walking
from swipeguard.operators.sequences import Sequences, nearest
from swipeguard.operators.skew import Salt, salted_join
from swipeguard.sources.folders import materialize

# Additive smoothing for device cohesion, so a few unrelated cards do not make a device a public terminal.
SMOOTHING_PSEUDOCOUNT = 6
MIN_GANG_DENSITY = 0.25


def detect_communities(
    transactions: DataFrame, max_burst_micros: int = 3 * DAY
) -> DataFrame:
    """Return one row per shared device and per card used on one, with its community.

    A link is *gang-like* if all its activity falls within ``max_burst_micros``, as is typical of a stolen
    card, and the card was either used repeatedly or co-occurs with other cards on a second device. A
    device's *cohesion* is its smoothed fraction of gang-like links, so every unrelated card lowers it.
    Devices with cohesion below 0.5 are public terminals. Their links are excluded, so terminals and cards
    that share only terminals have no community. Label propagation runs to convergence on the other links.

    - ``community_id``: the minimum card ID in the community;
    - ``density``: the fraction of its possible card-device links that exist;
    - ``suspected_gang``: density is at least ``MIN_GANG_DENSITY`` and most links are gang-like.
    """
    shared_links = materialize(
        _shared_device_links(transactions, max_burst_micros), "shared-links"
    )
    private_links = shared_links.filter("NOT terminal")
    # Weight increases with the device's gang-like link count, so a card in both a household and a gang is
    # assigned to the gang. It decreases with lower device cohesion and higher card degree, so that hub
    # nodes do not merge unrelated communities.
    card_degrees = private_links.groupBy("card_id").agg(F.expr("count(*) AS devices"))
    weighted_links = salted_join(
        private_links, card_degrees, ["card_id"], LINK_COLUMNS
    ).selectExpr(
        *LINK_COLUMNS,
        "gang_like",
        "ceil(1000 * cohesion * (1 + gang_links) / devices) AS weight",
    )
    members = _propagate_labels(materialize(weighted_links, "weighted-links"))

    communities = members.groupBy("label").agg(
        F.expr("min(IF(node_type = 'card', node_id, NULL)) AS community_id"),
        F.expr("count_if(node_type = 'card') AS community_cards"),
        F.expr("count_if(node_type = 'device') AS community_devices"),
        F.expr("sum(IF(node_type = 'device', links, 0)) AS inner_links"),
        F.expr("sum(IF(node_type = 'device', gang_like, 0)) AS gang_like"),
    )
    nodes = shared_links.selectExpr(
        "stack(2, 'card', card_id, false, 'device', device_id, terminal) AS (node_type, node_id, public_terminal)"
    )
    node_keys = ["node_type", "node_id"]
    assignments = salted_join(
        members.select(*node_keys, "label"),
        communities.filter("community_cards > 1"),
        ["label"],
        node_keys,
    )
    return (
        nodes.distinct()
        .join(assignments, node_keys, "left")
        .selectExpr(
            *nodes.columns,
            "community_id",
            "community_cards",
            "community_devices",
            "try_divide(inner_links, double(community_cards) * community_devices) AS density",
            f"(2 * gang_like > inner_links AND density >= {MIN_GANG_DENSITY}) IS TRUE AS suspected_gang",
        )
    )


def _shared_device_links(transactions: DataFrame, max_burst_micros: int) -> DataFrame:
    """Return the links of shared devices, with a 0/1 ``gang_like`` flag and the device's ``cohesion``."""
    span = micros_between(
        F.min("transaction_timestamp"), F.max("transaction_timestamp")
    ).alias("span")
    links = materialize(
        transactions.filter(VALID_LINK_SQL).groupBy(*LINK_COLUMNS).agg(span), "links"
    )
    device_degrees = (
        links.groupBy("device_id").agg(F.expr("count(*) AS cards")).filter("cards > 1")
    )
    shared_links = materialize(
        salted_join(links, device_degrees, ["device_id"], LINK_COLUMNS), "shared-links"
    )

    co_occurring = _co_occurring_links(
        shared_links.filter(F.col("span") <= max_burst_micros)
    ).withColumn("in_company", F.lit(True))
    classified_links = shared_links.join(
        co_occurring, list(LINK_COLUMNS), "left"
    ).selectExpr(
        *LINK_COLUMNS,
        f"int((span BETWEEN 1 AND {max_burst_micros} OR in_company) IS TRUE) AS gang_like",
    )
    devices = classified_links.groupBy("device_id").agg(
        F.expr("sum(gang_like) AS gang_links"),
        F.expr(
            f"(sum(gang_like) + {SMOOTHING_PSEUDOCOUNT}) / (count(*) + {SMOOTHING_PSEUDOCOUNT}) AS cohesion"
        ),
    )
    return Salt.measure(shared_links, ["device_id"], LINK_COLUMNS).join(
        classified_links, devices.selectExpr("*", "cohesion < 0.5 AS terminal")
    )


def _co_occurring_links(links: DataFrame) -> DataFrame:
    """Return the links of cards that co-occur on two devices and make up most of the cards on both.

    Each card's devices are sorted by card count and only adjacent ones are paired, so the cost of a
    high-degree card is linear in its links.
    """
    ordered_links = (
        Sequences.of(links, ["card_id"], ["cards", "device_id"])
        .before(smaller=nearest("device_id"))
        .rows
    )
    pairs = materialize(ordered_links.filter("smaller IS NOT NULL"), "device-pairs")
    pair_keys = ["device_id", "smaller", "cards"]
    majority_pairs = pairs.groupBy(*pair_keys).count().filter("2 * count > cards")
    members = salted_join(pairs, majority_pairs, pair_keys, LINK_COLUMNS)
    return members.selectExpr(
        "card_id", "explode(array(device_id, smaller)) AS device_id"
    ).distinct()


def _propagate_labels(links: DataFrame) -> DataFrame:
    """Run label propagation, alternately assigning cards and devices the label with the most link weight.

    The total intra-community weight never decreases, so the loop terminates.
    """

    def select_top_label(votes: DataFrame, node_column: str) -> DataFrame:
        vote_totals = votes.groupBy(node_column, "label").agg(
            F.expr("sum(weight) AS support"),
            F.expr("count(*) AS links"),
            F.expr("sum(gang_like) AS gang_like"),
        )
        top_labels = vote_totals.groupBy(node_column).agg(
            F.expr("max(struct(support, label, links, gang_like)) AS best")
        )
        return materialize(top_labels.select(node_column, "best.*"), "labels")

    with walking(links) as traversal:
        votes, internal_weight = links.withColumn("label", F.col("device_id")), -1
        while True:
            cards = select_top_label(votes, "card_id")
            devices = select_top_label(
                traversal.from_cards(cards.select("card_id", "label")), "device_id"
            )
            previous_weight, internal_weight = (
                internal_weight,
                devices.selectExpr("coalesce(sum(support), 0)").first()[0],
            )
            if internal_weight <= previous_weight:
                break
            votes = traversal.from_devices(devices.select("device_id", "label"))
    return union_all(
        nodes.selectExpr(
            f"'{node_type}' AS node_type",
            f"{node_type}_id AS node_id",
            "label",
            "links",
            "gang_like",
        )
        for node_type, nodes in (("card", cards), ("device", devices))
    )
