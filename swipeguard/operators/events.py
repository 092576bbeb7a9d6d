"""Serialization, parsing and validation of JSON event messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.functions import payloads
from swipeguard.functions.times import format_iso_timestamp
from swipeguard.functions.values import is_finite
from swipeguard.schemas import EventType, Field, FieldType, FieldRequirement

FieldsByTopic = Mapping[str, Sequence[Field]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sorted_names_sql(conditions: Mapping[str, str]) -> str:
    """Build SQL for a sorted, comma-separated list of the names whose condition is true."""
    name_exprs = [
        f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    ]
    return f"concat_ws(',', {', '.join(name_exprs)})" if name_exprs else "''"


def decode(
    df: DataFrame,
    fields: Sequence[Field],
    payload_column: str = "msg_value",
    checks: Mapping[str, FieldsByTopic] | None = None,
) -> DataFrame:
    """Parse fields from a JSON column in a batch or stream. Invalid payloads never fail the job.

    Adds one column per field, null unless the value satisfies the field's type and constraints, and:

    - ``malformed``: the payload is not valid UTF-8 containing exactly one strict JSON object;
    - ``missing_fields``: required keys that are absent;
    - ``bad_fields``: keys with an invalid non-null value;
    - ``problems``: null if every field meets its requirement, else ``malformed`` or the failing fields.

    Each entry in ``checks`` adds a column like ``problems`` that validates the fields listed for the
    message's topic, reusing the parsed payload. The column is null for other topics.
    """
    checks = checks or {}
    all_fields = [
        *fields,
        *(
            field
            for by_topic in checks.values()
            for topic_fields in by_topic.values()
            for field in topic_fields
        ),
    ]
    variant_schema = f"STRUCT<{', '.join(dict.fromkeys(f'{field.name}: VARIANT' for field in all_fields))}>"
    raw_aliases, typed_exprs = {}, {}
    for field in all_fields:
        raw_column = raw_aliases.setdefault(
            payloads.json_value(field, f"_object.{field.name}", payload_column),
            f"_raw_{len(raw_aliases)}",
        )
        converted = (
            payloads.parse_iso_timestamp(raw_column)
            if field.kind is FieldType.TIME
            else payloads.enforce_field_constraints(field, raw_column)
        )
        typed_exprs[_typed_column_name(field)] = converted

    error_exprs = {"problems": _validation_errors_sql(fields)}
    for name, by_topic in checks.items():
        cases = " ".join(
            f"WHEN '{topic}' THEN {_validation_errors_sql(topic_fields)}"
            for topic, topic_fields in by_topic.items()
        )
        error_exprs[name] = f"CASE topic {cases} END"
    missing_conditions = {
        field.name: f"_object.{field.name} IS NULL"
        for field in fields
        if field.need in (FieldRequirement.VALUE, FieldRequirement.KEY)
    }
    invalid_conditions = {
        field.name: _is_invalid_sql(field, FieldRequirement.TYPE) for field in fields
    }
    output_exprs = {
        **{field.column: _typed_column_name(field) for field in fields},
        "malformed": "_object IS NULL",
        "missing_fields": f"IF(_object IS NULL, NULL, {sorted_names_sql(missing_conditions)})",
        "bad_fields": f"IF(_object IS NULL, NULL, {sorted_names_sql(invalid_conditions)})",
        **{name: f"nullif(_{name}, '')" for name in error_exprs},
    }
    passthrough_columns = [
        f"`{name}`" for name in df.columns if name not in output_exprs
    ]
    return (
        df.selectExpr("*", f"{payloads.parse_guarded_json(payload_column)} AS _sealed")
        .selectExpr(
            *passthrough_columns,
            f"{payloads.extract_json_object('_sealed', payload_column, variant_schema)} AS _object",
        )
        .selectExpr("*", *(f"{sql} AS {name}" for sql, name in raw_aliases.items()))
        .selectExpr(
            *passthrough_columns,
            "_object",
            *(f"{sql} AS {name}" for name, sql in typed_exprs.items()),
        )
        .selectExpr("*", *(f"{sql} AS _{name}" for name, sql in error_exprs.items()))
        .selectExpr(
            *passthrough_columns,
            *(f"{sql} AS {name}" for name, sql in output_exprs.items()),
        )
        # The generator blocks predicate pushdown. Without it, a filter on the output would be
        # rewritten in terms of the payload and reparse it for each field that it references.
        .selectExpr(
            *passthrough_columns, f"inline(array(struct({', '.join(output_exprs)})))"
        )
    )


def _typed_column_name(field: Field) -> str:
    return f"_{field.name}_as_{field.kind.name}_{field.size}"


def _is_invalid_sql(field: Field, requirement: FieldRequirement) -> str:
    variant = f"_object.{field.name}"
    typed_is_null = f"{_typed_column_name(field)} IS NULL"
    return {
        FieldRequirement.VALUE: typed_is_null,
        FieldRequirement.KEY: f"{typed_is_null} AND NOT is_variant_null({variant})",
        FieldRequirement.TYPE: f"{typed_is_null} AND NOT is_variant_null({variant}) AND {variant} IS NOT NULL",
        FieldRequirement.NOTHING: "false",
    }[requirement]


def _validation_errors_sql(fields: Sequence[Field]) -> str:
    invalid_fields_sql = sorted_names_sql(
        {field.name: _is_invalid_sql(field, field.need) for field in fields}
    )
    return f"IF(_object IS NULL, 'malformed', {invalid_fields_sql})"


def event_json(event: EventType) -> Column:
    """Serialize a typed row as the event's JSON. Nulls are kept, but optional fields are omitted if all are null."""

    def format_field(field: Field) -> Column:
        column = F.col(field.column)
        if field.kind is FieldType.TIME:
            column = format_iso_timestamp(column)
        elif field.kind is FieldType.NUMBER:
            column = F.when(is_finite(column), column)
        return column.alias(field.name)

    def to_json(columns: Iterable[Column]) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    field_columns = {field: format_field(field) for field in event.fields}
    optional_columns = [
        field.column for field in event.fields if field.need is FieldRequirement.TYPE
    ]
    base_json = to_json(
        column
        for field, column in field_columns.items()
        if field.column not in optional_columns
    )
    if not optional_columns:
        return base_json
    return F.when(F.coalesce(*optional_columns).isNull(), base_json).otherwise(
        to_json(field_columns.values())
    )


def encode(df: DataFrame, event: EventType) -> DataFrame:
    """Serialize typed rows as messages for the event's topic, keyed by card ID."""
    return df.withColumns(
        {
            "topic": F.lit(event.topic),
            "msg_key": F.col("card_id").cast("binary"),
            "msg_value": event_json(event).cast("binary"),
        }
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter("problems IS NULL")


def rejected_rows(decoded: DataFrame, stage: str) -> DataFrame:
    """Return the rows that failed validation, tagged with the stage that rejected them."""
    return decoded.filter("problems IS NOT NULL").withColumn("stage", F.lit(stage))
