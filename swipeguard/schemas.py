"""Schemas for messages, events and stored tables, and the field requirements of each stage."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto

MESSAGE_SCHEMA = (
    "topic STRING, msg_partition INT, msg_offset BIGINT, appended_at TIMESTAMP, "
    "msg_key BINARY, msg_value BINARY"
)
MESSAGE_POSITION = ("topic", "msg_partition", "msg_offset")
LOG_ORDER = ("appended_at", "msg_partition", "msg_offset")

FORM_COLUMNS = (
    "card_id",
    "transaction_type",
    "merchant_category",
    "amount",
    "country",
    "device_id",
)
_FORM_SCHEMA = (
    "card_id STRING, transaction_type STRING, merchant_category STRING, amount DOUBLE, "
    "country STRING, device_id STRING"
)
TRANSACTION_SCHEMA = (
    f"event_id STRING, transaction_timestamp TIMESTAMP, {_FORM_SCHEMA}, source STRING"
)
SUBMISSION_SCHEMA = f"submission_id BIGINT, submitted_at TIMESTAMP, {_FORM_SCHEMA}"


class FieldType(Enum):
    """The data type of an event field."""

    TEXT = auto()
    UUID = auto()
    TIME = auto()
    NUMBER = auto()
    DECIMAL = auto()
    LIST = auto()


class FieldRequirement(Enum):
    """The presence, nullability and type constraints that a stage enforces on a field."""

    VALUE = "present, of its type and not null"
    KEY = "present, and null or of its type"
    TYPE = "absent, null or of its type"
    NOTHING = "read if it has its type, never a reason to reject"


@dataclass(frozen=True)
class Field:
    """A top-level JSON field. ``size`` is the maximum string length or the decimal precision."""

    name: str
    kind: FieldType
    need: FieldRequirement = FieldRequirement.VALUE
    size: int | None = None

    @property
    def column(self) -> str:
        """The field's column name in DataFrames and tables."""
        return "transaction_timestamp" if self.name == "timestamp" else self.name

    @property
    def sql_type(self) -> str:
        return {
            FieldType.TIME: "TIMESTAMP",
            FieldType.NUMBER: "DOUBLE",
            FieldType.DECIMAL: f"DECIMAL({self.size},2)",
            FieldType.LIST: "ARRAY<STRING>",
        }.get(self.kind, "STRING")


@dataclass(frozen=True)
class EventType:
    """An event type's topic, payload fields and stored table columns (primary key first)."""

    topic: str
    fields: tuple[Field, ...]
    stored: tuple[Field, ...]
    insert_time: str
    lookups: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.stored[0].column

    @property
    def transaction_link(self) -> str:
        """The column that holds the ID of the associated transaction."""
        return "event_id" if self.key == "event_id" else "transaction_event_id"

    @property
    def time(self) -> Field:
        """The event-time field."""
        return next(field for field in self.fields if field.kind is FieldType.TIME)

    @property
    def table_schema(self) -> str:
        columns = ", ".join(f"{field.column} {field.sql_type}" for field in self.stored)
        return f"{columns}, {self.insert_time} TIMESTAMP, raw_event STRING"

    @property
    def fields_with_any_ids(self) -> tuple[Field, ...]:
        """The fields with UUIDs relaxed to plain text, since scoring and alerting pass IDs through as is."""
        return tuple(
            replace(f, kind=FieldType.TEXT) if f.kind is FieldType.UUID else f
            for f in self.fields
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


TRANSACTION = EventType(
    topic="transactions",
    fields=(
        Field("event_id", FieldType.UUID),
        Field("timestamp", FieldType.TIME),
        Field("card_id", FieldType.TEXT),
        Field("transaction_type", FieldType.TEXT),
        Field("merchant_category", FieldType.TEXT),
        Field("amount", FieldType.NUMBER),
        Field("country", FieldType.TEXT),
        Field("device_id", FieldType.TEXT),
        Field("source", FieldType.TEXT, FieldRequirement.TYPE),
    ),
    stored=(
        Field("event_id", FieldType.UUID),
        Field("card_id", FieldType.TEXT, size=50),
        Field("timestamp", FieldType.TIME),
        Field("amount", FieldType.DECIMAL, size=12),
        Field("country", FieldType.TEXT, FieldRequirement.TYPE, size=10),
        Field("device_id", FieldType.TEXT, FieldRequirement.TYPE, size=50),
    ),
    insert_time="created_at",
    lookups=("card_id", "transaction_timestamp"),
)

RISK_SCORE = EventType(
    topic="risk_scores",
    fields=(
        Field("risk_event_id", FieldType.UUID),
        Field("transaction_event_id", FieldType.UUID),
        Field("card_id", FieldType.TEXT),
        Field("risk_score", FieldType.NUMBER),
        Field("risk_label", FieldType.TEXT),
        Field("reasons", FieldType.LIST),
        Field("evaluated_at", FieldType.TIME),
    ),
    stored=(
        Field("risk_event_id", FieldType.UUID),
        Field("transaction_event_id", FieldType.UUID),
        Field("card_id", FieldType.TEXT, size=50),
        Field("risk_score", FieldType.DECIMAL, FieldRequirement.KEY, size=4),
        Field("risk_label", FieldType.TEXT, FieldRequirement.KEY, size=20),
        Field("evaluated_at", FieldType.TIME),
    ),
    insert_time="created_at",
    lookups=("card_id", "transaction_event_id"),
)

ALERT = EventType(
    topic="alerts",
    fields=(
        Field("alert_id", FieldType.UUID),
        Field("risk_event_id", FieldType.UUID),
        Field("transaction_event_id", FieldType.UUID),
        Field("card_id", FieldType.TEXT),
        Field("risk_score", FieldType.NUMBER),
        Field("severity", FieldType.TEXT),
        Field("action", FieldType.TEXT),
        Field("reasons", FieldType.LIST),
        Field("created_at", FieldType.TIME),
    ),
    stored=(
        Field("alert_id", FieldType.UUID),
        Field("risk_event_id", FieldType.UUID),
        Field("transaction_event_id", FieldType.UUID),
        Field("card_id", FieldType.TEXT, size=50),
        Field("severity", FieldType.TEXT, FieldRequirement.KEY, size=20),
        Field("action", FieldType.TEXT, FieldRequirement.KEY, size=50),
        Field("created_at", FieldType.TIME),
    ),
    insert_time="inserted_at",
    lookups=("card_id", "severity"),
)

EVENT_TYPES = (TRANSACTION, RISK_SCORE, ALERT)

# Transaction fields read by the scoring stage. The last two support a policy's extra signals.
SCORING_FIELDS = (
    Field("event_id", FieldType.TEXT),
    Field("card_id", FieldType.TEXT),
    Field("amount", FieldType.NUMBER),
    Field("country", FieldType.TEXT, FieldRequirement.KEY),
    Field("device_id", FieldType.TEXT, FieldRequirement.KEY),
    Field("transaction_type", FieldType.TEXT, FieldRequirement.KEY),
    Field("merchant_category", FieldType.TEXT, FieldRequirement.NOTHING),
    Field("timestamp", FieldType.TIME, FieldRequirement.NOTHING),
)

# Risk event fields required by the alerting stage.
ALERTING_FIELDS = (
    Field("risk_event_id", FieldType.TEXT),
    Field("transaction_event_id", FieldType.TEXT),
    Field("card_id", FieldType.TEXT),
    Field("risk_score", FieldType.NUMBER, FieldRequirement.KEY),
    Field("risk_label", FieldType.TEXT, FieldRequirement.KEY),
    Field("reasons", FieldType.LIST, FieldRequirement.KEY),
)
