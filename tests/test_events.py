"""Test JSON event encoding and decoding. The corrupt payloads are synthetic."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

from hypothesis import given, settings
from hypothesis import strategies as st

from swipeguard.operators.events import decode, encode
from swipeguard.plans import messages as jobs
from swipeguard.schemas import RISK_SCORE, SCORING_FIELDS, TRANSACTION
from swipeguard.sources.datasets import read_archive
from tests.builders import (
    at,
    make_dataframe,
    make_message,
    records,
    make_transaction_event,
    make_uuid,
)
from tests.comparison import run_sql


def decoded(spark, payloads, fields):
    rows = [
        make_message("transactions", offset, payload)
        for offset, payload in enumerate(payloads)
    ]
    return records(
        decode(make_dataframe(spark, "topic_messages", rows), fields), "msg_offset"
    )


def test_decode_requires_single_strict_json_object(spark):
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"1",
        b'"text"',
        b"[{}]",
        b"{oops",
        b"{} ok",
        b"{}{}",
        b"{},{}",
        b"{}]",
    ]
    malformed += [
        b"{},1]",
        b"{'a': 1}",
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": 1,}',
        b'{"a": "\xff"}',
        b'{"a": "\t"}',
    ]
    malformed += [
        b'{"a": 1, "\\u0061": 2}',
        b'{"a": [{"b": 1, "b": 1}]}',
        b"\xef\xbb\xbf{}",
        b"{} // note",
    ]
    well_formed = [
        b"{}",
        b' \n{"a": 1, "A": 1}\t',
        b'{"a": {"b": 1}, "c": {"b": 1}}',
        b'{"a": 1e999, "": "]"}',
    ]
    results = decoded(spark, malformed + well_formed, TRANSACTION.pick("card_id"))
    assert [row["malformed"] for row in results] == [True] * len(malformed) + [
        False
    ] * len(well_formed)


def test_decode_distinguishes_missing_null_and_mistyped_fields(spark):
    missing_country_event = make_transaction_event(0)
    del missing_country_event["country"]
    events = [
        missing_country_event,
        make_transaction_event(1, country=None),
        make_transaction_event(2, country=1, amount="900"),
    ]
    field_errors = [
        (row["missing_fields"], row["bad_fields"])
        for row in decoded(spark, events, TRANSACTION.fields)
    ]
    assert field_errors == [("country", ""), ("", ""), ("", "amount,country")]
    assert [row["problems"] for row in decoded(spark, events, SCORING_FIELDS)] == [
        "country",
        None,
        "amount,country",
    ]
    assert [row["problems"] for row in decoded(spark, events, TRANSACTION.stored)] == [
        None,
        None,
        "amount,country",
    ]


def test_stored_amounts_are_rounded_from_exact_json_literals(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049999999999999999": "1.00",
        "1005e-3": "1.01",
        "7": "7",
    }
    cases |= {
        "9999999999.994": "9999999999.99",
        "9999999999.995": None,
        "1e999": None,
        "true": None,
        '"1"': None,
    }
    cases |= {
        "1.0049999999999999999e0": "1.00",
        "1.004" + "9" * 40: "1.00",
        "5e-3": "0.01",
        "1e-999999999": "0.00",
    }
    cases |= {"99999999999949999999e-10": "9999999999.99", "1e10": None}
    results = decoded(
        spark, [f'{{"amount": {text}}}'.encode() for text in cases], TRANSACTION.stored
    )
    assert [row["amount"] for row in results] == [
        text and Decimal(text) for text in cases.values()
    ]


def test_timestamps_require_full_iso_format_and_valid_datetime(spark):
    valid = ["2026-06-25T22:00:00Z", "2026-06-25T22:00:00.000+00:00"]
    valid += ["2026-06-25T18:30:00-03:30", "2026-06-26T21:00:00+23:00"]
    invalid = [
        "2026",
        "2026-06-25T22:00:00",
        "2026-06-25 22:00:00Z",
        "2026-02-29T00:00:00Z",
        "2026-06-25T24:00:00Z",
    ]
    invalid += [
        "2026-06-25T22:00:60Z",
        "2026-06-25T22:00:00.1234567Z",
        "2026-06-25T22:00:00Z\n",
    ]
    invalid += ["2026-06-31T00:00:00+01:00"]
    results = decoded(
        spark,
        [{"timestamp": text} for text in valid + invalid],
        TRANSACTION.pick("timestamp"),
    )
    assert [row["transaction_timestamp"] for row in results] == [at(0)] * len(valid) + [
        None
    ] * len(invalid)


def test_arrays_require_strings_and_length_limits_count_characters(spark):
    payloads = [
        {"reasons": value}
        for value in ([], ["b", "a"], ["a", None], [None], ["a", 1], [["a"]], "a")
    ]
    reasons = [
        row["reasons"] for row in decoded(spark, payloads, RISK_SCORE.pick("reasons"))
    ]
    assert reasons == [[], ["b", "a"]] + [None] * 5
    events = [
        make_transaction_event(0, card_id="💳" * 50),
        make_transaction_event(1, card_id="c" * 51, event_id=make_uuid(1) + "\n"),
    ]
    assert [row["problems"] for row in decoded(spark, events, TRANSACTION.stored)] == [
        None,
        "card_id,event_id",
    ]


_TEXT = st.none() | st.text()
_TRANSACTION = st.fixed_dictionaries(
    {
        "event_id": st.uuids().map(str),
        "transaction_timestamp": st.none()
        | st.datetimes(datetime(1900, 1, 1), timezones=st.just(timezone.utc)),
        "amount": st.none() | st.floats(allow_nan=False, allow_infinity=False),
        **dict.fromkeys(
            [
                "card_id",
                "transaction_type",
                "merchant_category",
                "country",
                "device_id",
                "source",
            ],
            _TEXT,
        ),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_TRANSACTION, min_size=15, max_size=25))
def test_encode_decode_round_trip(spark, rows):
    encoded_df = encode(
        make_dataframe(spark, "card_transactions", rows), TRANSACTION
    ).select("msg_value")
    assert records(decode(encoded_df, TRANSACTION.fields).select(*rows[0])) == rows


def test_exported_messages_match_transaction_history(spark, awkward_dir, folder):
    exported = records(
        jobs.export_transaction_messages(spark, awkward_dir, folder.path), "event_id"
    )
    history = run_sql(
        "SELECT DISTINCT * FROM card_transactions ORDER BY event_id", awkward_dir
    ).to_pylist()
    rows_with_card = [row for row in history if row["card_id"] is not None]
    partitions_by_card = defaultdict(set)
    for message, row in zip(exported, rows_with_card, strict=True):
        timestamp = row.pop("transaction_timestamp")
        amount = row["amount"]
        row |= {
            "timestamp": timestamp and timestamp.isoformat(),
            "amount": amount if math.isfinite(amount or 0) else None,
        }
        event = {
            key: value
            for key, value in row.items()
            if key != "source" or value is not None
        }
        assert json.loads(message["msg_value"]) == event
        assert (message["msg_key"], message["key_count"]) == (
            row["card_id"],
            len(event),
        )
        assert (message["timestamp_text"], message["amount"]) == (
            event["timestamp"],
            event["amount"],
        )
        partitions_by_card[row["card_id"]].add(message["msg_partition"])
    assert {frozenset(partitions) for partitions in partitions_by_card.values()} == {
        frozenset([i]) for i in range(3)
    }
    assert folder.rejected_transactions.read().count() == len(history) - len(
        rows_with_card
    )
    assert folder.topics.read().select(
        "msg_partition", "msg_offset"
    ).distinct().count() == len(rows_with_card)


def test_topic_dump_writes_each_partition_in_offset_order(spark, awkward_dir, folder):
    expected = defaultdict(list)
    for row in records(
        jobs.replay_topics(spark, awkward_dir, folder.path), "line_number"
    ):
        expected[f"topic={row['topic']}/msg_partition={row['msg_partition']}"].append(
            row["line"]
        )
    jobs.replay_topics(spark, awkward_dir, folder.path)
    (dump_dir,), actual = Path(folder.path, "topic_dump").iterdir(), defaultdict(list)
    for file in sorted(dump_dir.glob("*/*/part-*")):
        actual[unquote(str(file.parent.relative_to(dump_dir)))] += file.read_text(
            encoding="utf-8"
        ).split("\n")[:-1]
    assert actual == expected


def test_topic_dump_can_read_live_topics_instead_of_archive(spark, empty_dir, folder):
    folder.topics.table.append(
        make_dataframe(
            spark,
            "topic_messages",
            [make_message("alerts", 3, b"a\nb", msg_key=b"card")] * 2,
        )
    )
    (dumped_row,) = records(
        jobs.replay_topics(spark, empty_dir, folder.path, source=folder.topics.path)
    )
    assert (
        dumped_row["line"]
        == spark.read.text(f"{folder.path}/topic_dump").first().value
        == "card | a b"
    )


def test_quarantine_is_idempotent_and_preserves_messages(spark, awkward_dir, folder):
    first_count, second_count = (
        jobs.rejected_messages(spark, awkward_dir, folder.path).count()
        for _ in range(2)
    )
    archive_df = read_archive(spark, awkward_dir)
    assert first_count == second_count
    assert (
        folder.rejected_messages.read()
        .select(*archive_df.columns)
        .subtract(archive_df)
        .isEmpty()
    )
