"""Reference SQL queries for the jobs in ``networks`` that produce exact results."""

_NETWORK = """
    uses AS (SELECT DISTINCT * FROM card_transactions WHERE card_id IS NOT NULL AND device_id != ''),
    links AS (SELECT DISTINCT card_id, device_id FROM uses),
    cards AS (SELECT DISTINCT card_id FROM card_transactions WHERE card_id IS NOT NULL),
    defrauded AS (
        SELECT DISTINCT card_id FROM card_transactions JOIN fraud_verdicts USING (event_id)
        WHERE is_fraud AND card_id IS NOT NULL)"""

SHARED_DEVICES = f"""
    WITH {_NETWORK}
    SELECT device_id, count(DISTINCT u.card_id) AS card_count, count(DISTINCT d.card_id) AS fraud_cards,
           count(*) AS transaction_count, min(transaction_timestamp) AS first_seen,
           max(transaction_timestamp) AS last_seen, device_id IN (SELECT device_id FROM device_registry) AS registered
    FROM uses u LEFT JOIN defrauded d ON d.card_id = u.card_id GROUP BY device_id HAVING card_count >= 2"""

CARD_DEVICE_RINGS = f"""
    WITH RECURSIVE {_NETWORK},
    rings(card_id, ring_id) USING KEY (card_id) AS (
        SELECT card_id, card_id FROM cards
        UNION ALL
        SELECT l.card_id, min(offer.ring_id)
        FROM (SELECT device_id, min(ring_id) AS ring_id FROM rings JOIN links USING (card_id) GROUP BY device_id) offer
        JOIN links l USING (device_id) JOIN recurring.rings known ON known.card_id = l.card_id
        WHERE offer.ring_id < known.ring_id GROUP BY l.card_id),
    sizes AS (
        SELECT ring_id, count(DISTINCT card_id) AS ring_cards, count(DISTINCT device_id) AS ring_devices
        FROM rings LEFT JOIN links USING (card_id) GROUP BY ring_id)
    SELECT card_id, ring_id, ring_cards, ring_devices FROM rings JOIN sizes USING (ring_id)"""

HOPS_FROM_FRAUD = f"""
    WITH RECURSIVE {_NETWORK},
    reached(card_id, hops, nearest) USING KEY (card_id) AS (
        SELECT card_id, 0, card_id FROM defrauded
        UNION ALL
        SELECT far.card_id, min(hops) + 1, min(nearest)
        FROM reached JOIN links near USING (card_id) JOIN links far USING (device_id)
        WHERE far.card_id NOT IN (SELECT card_id FROM recurring.reached) GROUP BY far.card_id)
    SELECT card_id, hops, nearest AS nearest_fraud_card FROM cards LEFT JOIN reached USING (card_id)"""

FRAUD_PROXIMITY_RANK = f"""
    WITH RECURSIVE {_NETWORK},
    edges(node_type, node_id, to_type, to_id) AS (
        SELECT 'card', card_id, 'device', device_id FROM links
        UNION ALL SELECT 'device', device_id, 'card', card_id FROM links),
    nodes AS (
        SELECT node_type, node_id, count(*) AS links,
               (node_type = 'card' AND node_id IN (SELECT card_id FROM defrauded))::DOUBLE AS initial
        FROM edges GROUP BY node_type, node_id),
    spread(step, node_type, node_id, links, suspicion) AS (
        SELECT 0, * FROM nodes
        UNION ALL
        SELECT step + 1, n.node_type, n.node_id, n.links, 0.15 * initial + 0.85 * sum(suspicion / s.links)
        FROM spread s JOIN edges USING (node_type, node_id) JOIN nodes n ON n.node_type = to_type AND n.node_id = to_id
        WHERE step < 20 GROUP BY step, n.node_type, n.node_id, n.links, initial)
    SELECT * EXCLUDE (step) FROM spread WHERE step = 20"""
