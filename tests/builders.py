"""Builders for test rows and messages. All cards, devices and events are synthetic."""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swipeguard.sources.datasets import INPUT_SCHEMAS, table_path

START = datetime(2026, 6, 25, 22, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL(12,2)": pa.decimal128(12, 2),
    "DECIMAL(4,2)": pa.decimal128(4, 2),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_uuid(name: object) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = re.findall(r"(\w+) ([A-Z]+(?:\(\d+,\d+\))?)", INPUT_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        rows,
        pa.schema({col_name: _ARROW_TYPES[sql_type] for col_name, sql_type in columns}),
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(data_dir, table_name),
        )
    return str(data_dir)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dictionaries with UTC timestamps."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def column(df: DataFrame, col_name: str, *order_by: str) -> list:
    return [row[col_name] for row in records(df, *(order_by or [col_name]))]


def transaction(number: int, **changes) -> dict:
    """Build a low-risk purchase made ``number`` seconds after ``START``."""
    return {
        "event_id": make_uuid(number),
        "transaction_timestamp": at(number),
        "card_id": "card-a",
        "transaction_type": "pos_purchase",
        "merchant_category": "grocery",
        "amount": 50.0,
        "country": "US",
        "device_id": "phone",
    } | changes


def make_transaction_event(number: int, **changes) -> dict:
    event = transaction(number)
    event["timestamp"] = event.pop("transaction_timestamp").isoformat()
    return event | changes


def risk_event(number: int, **changes) -> dict:
    return {
        "risk_event_id": make_uuid(f"risk {number}"),
        "transaction_event_id": make_uuid(number),
        "card_id": "card-a",
        "risk_score": 0.4,
        "risk_label": "MEDIUM",
        "reasons": ["HIGH_AMOUNT"],
        "evaluated_at": at(number).isoformat(),
    } | changes


def alert_event(number: int, **changes) -> dict:
    return {
        "alert_id": make_uuid(f"alert {number}"),
        "risk_event_id": make_uuid(f"risk {number}"),
        "transaction_event_id": make_uuid(number),
        "card_id": "card-a",
        "risk_score": 0.4,
        "severity": "WARNING",
        "action": "REVIEW_TRANSACTION",
        "reasons": ["HIGH_AMOUNT"],
        "created_at": at(number).isoformat(),
    } | changes


def make_message(
    topic: str, offset: int, value: dict | bytes | None, **changes
) -> dict:
    """Build a message appended ``offset`` seconds after ``START``."""
    is_event = isinstance(value, dict)
    return {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "appended_at": at(offset),
        "msg_key": str(value.get("card_id")).encode() if is_event else None,
        "msg_value": json.dumps(value).encode() if is_event else value,
    } | changes
