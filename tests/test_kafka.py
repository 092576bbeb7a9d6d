"""Test the options and records passed to Spark's Kafka connector. Addresses are fake; no broker is contacted."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from swipeguard.schemas import ALERT, TRANSACTION
from swipeguard.sources.topics import FileTopics, open_topics
from tests.builders import at, make_dataframe, make_message, records


@pytest.fixture
def connector(spark, monkeypatch):
    """Mock the Kafka connector: capture options and written records, and return one record on read."""
    captured = {}
    record_df = spark.sql(
        "SELECT binary('k') key, binary('v') value, 'prod.tx' topic, 2 partition, 7L offset, "
        "timestamp_seconds(1) timestamp"
    )

    def capture_options(self, **options):
        captured.update(options)
        return self

    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "options", capture_options)
        monkeypatch.setattr(reader, "load", lambda self: record_df)
    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: captured.update(sent=records(self._df))
    )
    return captured


@pytest.fixture
def topics(spark):
    settings = {
        "names": {"transactions": "prod.tx"},
        "start": "latest",
        "options": {"kafka.security.protocol": "SSL"},
    }
    return open_topics(spark, "kafka://a.example:9092,b.example:9092", **settings)


def test_non_kafka_uri_opens_file_topics(spark):
    topics = open_topics(spark, "hdfs:///messages")
    assert topics == FileTopics(
        spark, "hdfs:///messages", repeats=True, bytes_per_batch=topics.bytes_per_batch
    )
    assert topics.bytes_per_batch > 0


def test_read_subscribes_to_physical_topics_and_returns_logical_names(
    topics, connector
):
    (received,) = records(topics.read())
    assert connector["subscribe"] == "prod.tx,risk_scores,alerts"
    assert connector["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    assert connector["kafka.security.protocol"] == "SSL"
    assert list(received) == list(make_message("any", 0, None))
    assert (received["topic"], received["msg_partition"], received["msg_offset"]) == (
        "transactions",
        2,
        7,
    )


def test_stream_starts_from_latest_offsets_with_bounded_batches(topics, connector):
    topics.read_stream(ALERT)
    assert (connector["subscribe"], connector["startingOffsets"]) == (
        "alerts",
        "latest",
    )
    assert int(connector["maxOffsetsPerTrigger"]) == topics.messages_per_batch


def test_stream_can_start_from_timestamp(topics, connector):
    topics.read_stream(TRANSACTION, since=at(0))
    assert (
        int(connector["startingTimestamp"]) == at(0).timestamp() * 1000
        and "startingOffsets" not in connector
    )


def test_stream_resumes_after_processed_offsets(topics, connector):
    resumed_df = topics.after(
        {("transactions", 0): 3, ("transactions", 2): 6}
    ).read_stream(TRANSACTION, since=at(0))
    assert json.loads(connector["startingOffsets"]) == {
        "prod.tx": {"0": 4, "1": -2, "2": 7}
    }
    assert resumed_df.count() == 1
    assert (
        topics.after({("transactions", 0): 3})
        .read_stream(TRANSACTION, since=at(0))
        .isEmpty()
    )


def test_messages_with_same_key_are_sent_in_offset_order(spark, topics, connector):
    batch = [
        make_message("transactions", offset, b"%d" % offset, msg_key=b"card")
        for offset in (2, 0, 1)
    ]
    topics.forward(make_dataframe(spark, "topic_messages", batch), TRANSACTION, "batch")
    assert connector["sent"] == [
        {"topic": "prod.tx", "key": b"card", "value": b"%d" % offset}
        for offset in range(3)
    ]
