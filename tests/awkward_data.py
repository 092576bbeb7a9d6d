"""Synthetic edge-case tables: hot keys, heavy duplication, ties, boundary values and malformed payloads.

The corrupted JSON is generated for the tests.
"""

from __future__ import annotations

import json
import random
from dataclasses import astuple
from datetime import datetime, timedelta
from decimal import Decimal

from swipeguard.operators.consumers import ServiceGroups
from swipeguard.policy import CATEGORIES_BY_TYPE
from tests.builders import (
    alert_event,
    at,
    make_message,
    risk_event,
    transaction,
    make_transaction_event,
    make_uuid,
)

CARDS = [
    *(f"card-{i}" for i in range(40)),
    "Card-1",
    "card-1 ",
    "",
    "💳" * 50,
    "c" * 51,
    "ｃａｒｄ",
    None,
]
DEVICES = ["phone", "laptop", "Phone", "", "card-1", "d" * 51, None]
COUNTRIES = ["US"] * 8 + ["GB", "NG", "us", "", "ＵＳ", "Far Far Away", None]
AMOUNTS = [
    1.0,
    1.0,
    2.5,
    4.99,
    5.0,
    50.0,
    50.0,
    0.0,
    -3.25,
    0.004,
    0.01,
    1.005,
    499.99,
    500.0,
    799.995,
    800.0,
]
EXTREME_AMOUNTS = [1e10, 9999999999.995, 1e200, float("nan"), float("inf"), None]
TYPE_CATEGORY_PAIRS = [
    (txn_type, categories[0]) for txn_type, categories in CATEGORIES_BY_TYPE.items()
] + [("refund", 'a "b"\\\n'), (None, None)]
LABELS = ["LOW", "MEDIUM", "HIGH"] * 4 + ["high", "SEVERE", None]
SEVERITY_ACTION_PAIRS = [
    ("INFO", "LOG_ONLY"),
    ("WARNING", "REVIEW_TRANSACTION"),
    ("CRITICAL", "BLOCK_CARD"),
] * 4 + [
    ("INFO", "BLOCK_CARD"),
    ("warning", None),
    (None, "CALL"),
]
VERDICTS = [True] + [False] * 14 + [None]
EDGE_CASE_VALUES = [
    None,
    7,
    0.285,
    99.995,
    True,
    "",
    "900",
    "x" * 51,
    ["a", None],
    ["a,b", ""],
    [1],
    {"id": 1},
    "2026",
]
EDGE_CASE_TIMESTAMPS = [
    "2026-06-31T10:00:00Z",
    "2026-06-25T24:00:00Z",
    "2026-06-25 10:00:00Z",
    "2026-06-25T20:00:00.5-03:30",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_card_id() -> str | None:
        return "busy" if rng.random() < 0.4 else rng.choice(CARDS)

    def random_timestamp(days: int) -> datetime:
        """Sample from a coarse grid, so many timestamps tie or are exactly or almost one threshold apart."""
        day = rng.randrange(days)
        hour = rng.choice([0, 1, 2, 14])
        minute = rng.choice([0, 0, 1, 2, 10, 20, 30, 59])
        return at(0) + timedelta(
            days=-day,
            hours=hour,
            minutes=minute,
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )

    def random_purchase() -> dict:
        card_id = random_card_id()
        txn_type, category = (
            TYPE_CATEGORY_PAIRS[0]
            if rng.random() < 0.5
            else rng.choice(TYPE_CATEGORY_PAIRS)
        )
        if card_id in CARDS[:30]:
            device_id = f"chain-{CARDS.index(card_id) // 8}-{CARDS.index(card_id) + rng.randrange(2)}"
        else:
            device_id = "phone" if rng.random() < 0.5 else rng.choice(DEVICES)
        amount = rng.choice(EXTREME_AMOUNTS if rng.random() < 0.02 else AMOUNTS)
        return {
            "card_id": card_id,
            "transaction_type": txn_type,
            "merchant_category": category,
            "amount": amount,
            "country": rng.choice(COUNTRIES),
            "device_id": device_id,
        }

    def fuzz_payload(event: dict) -> bytes | None:
        field = rng.choice(list(event))
        draw = rng.random()
        if draw < 0.06:
            del event[field]
        elif draw < 0.22:
            event[field] = rng.choice(
                EDGE_CASE_TIMESTAMPS
                if field.endswith(("_at", "stamp"))
                else EDGE_CASE_VALUES
            )
        elif draw < 0.32:
            event |= {
                key: value.upper()
                for key, value in event.items()
                if key.endswith(("event_id", "alert_id"))
            }
        elif draw < 0.36:
            event |= {"Amount": 1, "client": {"card_id": "nested", "tags": []}}
        payload = json.dumps(
            event, ensure_ascii=draw < 0.5, indent=rng.choice([None, 1])
        ).encode()
        malformed = [
            None,
            b"",
            b"null",
            payload[:-1],
            payload + b" ok",
            payload + payload,
            b"[" + payload + b"]",
            b"\xff" + payload,
        ]
        malformed += [
            payload.replace(b'"', b"'"),
            payload[:-1] + b', "x": {"y": 1, "y": 2}}',
            payload[:-1] + b",}",
        ]
        return rng.choice(malformed) if rng.random() < 0.06 else payload

    def random_foreign_key(num_keys: int) -> int:
        return 0 if rng.random() < 0.33 else rng.randrange(num_keys)

    history = [
        transaction(i, transaction_timestamp=random_timestamp(12), **random_purchase())
        for i in range(2400)
    ]
    history += [
        transaction(i, transaction_timestamp=None, **random_purchase())
        for i in range(2400, 2440)
    ]
    history += [
        transaction(i, event_id=make_uuid(i).upper(), **random_purchase())
        for i in range(40)
    ]
    history += [
        transaction(2440, event_id="not-an-id"),
        transaction(2441, card_id="loner", device_id=None),
    ]
    history += [transaction(2442, card_id="busy")] * 1300 + rng.sample(history, 100)
    rng.shuffle(history)

    stored_transactions, scores, alerts = [], [], []
    for i in range(500):
        fields = random_purchase() | {"amount": rng.choice(AMOUNTS)}
        event_time = at(i * 40) if i < 300 else random_timestamp(20)
        row = transaction(
            i,
            transaction_timestamp=event_time,
            created_at=rng.choice([random_timestamp(3), None]),
            **fields,
        )
        raw_event = (fuzz_payload(make_transaction_event(i, **fields)) or b"").decode(
            errors="replace"
        )
        amount = Decimal(f"{fields['amount']:.2f}")
        stored_transactions.append(
            row
            | {
                "card_id": fields["card_id"] or "",
                "amount": amount,
                "raw_event": raw_event,
            }
        )
    for i in range(450):
        raw_event = (fuzz_payload(risk_event(i)) or b"").decode(errors="replace")
        row = risk_event(
            i,
            transaction_event_id=make_uuid(random_foreign_key(540)),
            card_id=random_card_id() or "",
            evaluated_at=random_timestamp(3),
        )
        score = rng.choice([Decimal("0.00"), Decimal("0.30"), Decimal("0.70"), None])
        scores.append(
            row
            | {
                "risk_score": score,
                "risk_label": rng.choice(LABELS),
                "raw_event": raw_event,
            }
        )
    for i in range(450):
        raw_event = (fuzz_payload(alert_event(i)) or b"").decode(errors="replace")
        txn_index = random_foreign_key(540)
        severity, action = rng.choice(SEVERITY_ACTION_PAIRS)
        created_at = (
            at(txn_index * 40 + rng.choice([-1, 0, 2, 2, 29.999999, 30]))
            if i % 2
            else random_timestamp(20)
        )
        row = alert_event(
            i,
            transaction_event_id=make_uuid(txn_index),
            card_id=random_card_id() or "",
            created_at=created_at,
        )
        row |= {
            "risk_event_id": make_uuid(f"risk {random_foreign_key(480)}"),
            "severity": severity,
            "action": action,
        }
        alerts.append(
            row | {"inserted_at": random_timestamp(3), "raw_event": raw_event}
        )

    messages = []
    for offset in range(2400):
        i = rng.randrange(300, 1100) if rng.random() < 0.8 else 700
        severity, action = rng.choice(SEVERITY_ACTION_PAIRS)
        transaction_event_id = make_uuid(offset // 8)
        topic, event = rng.choice(
            [("transactions", make_transaction_event(i, **random_purchase()))] * 5
            + [
                (
                    "risk_scores",
                    risk_event(
                        i, card_id=random_card_id(), risk_label=rng.choice(LABELS)
                    ),
                )
            ]
            * 3
            + [
                (
                    "alerts",
                    alert_event(
                        i, card_id=random_card_id(), severity=severity, action=action
                    ),
                )
            ]
            * 3
            + [(rng.choice(["Transactions", "pulse/1"]), {"alive": True})]
        )
        if topic == "risk_scores":
            event |= {
                "evaluated_at": random_timestamp(2).isoformat(),
                "risk_score": rng.choice([0, 0.3, 1]),
            }
        if topic == "alerts":
            event["transaction_event_id"] = transaction_event_id
        key = rng.choice([str(event.get("card_id")).encode()] * 8 + [None, b"\xfe\r\n"])
        metadata = {
            "msg_partition": rng.randrange(3),
            "appended_at": at(offset // 2 * 10),
            "msg_key": key,
        }
        messages.append(
            make_message(topic, offset * 1000, fuzz_payload(event), **metadata)
        )
    messages += (
        rng.sample(messages, 50)
        + [next(row for row in messages if row["topic"] == "transactions")] * 1200
    )
    rng.shuffle(messages)

    submissions = [
        {"submission_id": i, "submitted_at": random_timestamp(1)} | random_purchase()
        for i in range(700)
    ]
    registered_devices = [*DEVICES[:4], *(f"chain-0-{i}" for i in range(9))]
    thresholds = {
        "high_amount_from": 500.0,
        "atm_amount_from": 1.005,
        "medium_from": 30,
        "high_from": 100,
    }
    points = {
        "high_amount_points": 70,
        "foreign_points": 0,
        "new_device_points": 30,
        "atm_points": 45,
    }
    consumer_groups = [
        *astuple(ServiceGroups()),
        "Alert-Service-Group",
        *(f"listener-{i}" for i in range(5)),
    ]
    commits = [
        {
            "commit_id": i,
            "group_id": rng.choice(consumer_groups),
            "topic": rng.choice(["transactions", "risk_scores", "alerts", "unused"]),
            "msg_partition": rng.randrange(4),
            "committed_at": at(rng.choice([0, 0, 60, 50 * 3600])),
            "handled_offset": rng.choice(
                [None, -5, 10**9, *(rng.randrange(2400) * 500 for _ in range(7))]
            ),
        }
        for i in range(300)
    ]
    return {
        "consumer_commits": commits + rng.sample(commits, 20),
        "card_transactions": history,
        "topic_messages": messages,
        "stored_transactions": stored_transactions,
        "stored_risk_scores": scores,
        "stored_alerts": alerts,
        "form_submissions": submissions + rng.sample(submissions, 30),
        "card_registry": [
            {"card_id": card_id} for card_id in ["busy", "idle", *CARDS[:-3]]
        ],
        "device_registry": [
            {"device_id": device_id} for device_id in registered_devices
        ],
        "known_devices": [
            {"card_id": "busy"},
            {"card_id": "idle"},
            {"card_id": "card-35", "device_id": "laptop"},
        ],
        "card_inquiries": [
            {"inquiry_id": i, "card_id": random_card_id()}
            | {
                bound: rng.choice(
                    [
                        random_timestamp(20),
                        random_timestamp(1),
                        random_timestamp(1),
                        None,
                    ]
                )
                for bound in ("from_time", "to_time")
            }
            for i in range(80)
        ],
        "fraud_verdicts": [
            {
                "event_id": make_uuid(i),
                "is_fraud": rng.choice(VERDICTS),
                "decided_at": random_timestamp(12),
            }
            for i in range(2000, 2500)
        ],
        "risk_policies": [
            {"policy_id": 9, "home_country": "US"} | thresholds | points,
            {"policy_id": 4, "home_country": "GB"}
            | thresholds
            | points
            | {"foreign_points": 15, "high_from": 20},
        ],
    }
