"""SQL fragments for strict JSON parsing with Spark's VARIANT type.

``from_json`` is too permissive for events: it accepts single quotes, NaN and duplicate keys, coerces
numbers to strings, and cannot distinguish a missing key from a null. VARIANT preserves those
distinctions and a number's original digits. Each fragment evaluates to null for an invalid value.
"""

from __future__ import annotations

from swipeguard.schemas import Field, FieldType

UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_HOURS_AND_MINUTES = r"([01]\d|2[0-3]):[0-5]\d"
TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOURS_AND_MINUTES}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOURS_AND_MINUTES})\z"


def parse_guarded_json(payload: str) -> str:
    """Parse a binary or string payload as the array ``[payload, hash of payload]``.

    The parser stops after the first value and would ignore trailing text. The hash guards against
    this: it is the second element only if the payload is exactly one JSON value.
    """
    text = f"CAST({payload} AS STRING)"
    return f"IF(is_valid_utf8({text}), try_parse_json(concat('[', {text}, ',', xxhash64({payload}), ']')), NULL)"


def extract_json_object(guarded_json: str, payload: str, sql_type: str) -> str:
    """Extract the object from ``parse_guarded_json(payload)`` as a struct or map of variants."""
    hash_matches = (
        f"try_variant_get({guarded_json}, '$[1]', 'BIGINT') = xxhash64({payload})"
    )
    return f"IF({hash_matches}, try_variant_get({guarded_json}, '$[0]', '{sql_type}'), NULL)"


def json_type(variant: str) -> str:
    """Return the JSON type name of a variant."""
    return f"""
        CASE left(schema_of_variant({variant}), 4)
            WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number'
        END"""


def json_value(field: Field, variant: str, payload: str) -> str:
    """Read a variant as a string, number or array if its JSON type matches the field, without type coercion."""
    schema = f"schema_of_variant({variant})"
    if field.kind in (FieldType.NUMBER, FieldType.DECIMAL):
        is_number = (
            f"substring_index({schema}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        )
        number = f"try_cast({variant} AS {field.sql_type})"
        if field.kind is FieldType.DECIMAL:
            # VARIANT stores numbers with an exponent or over 38 digits as doubles, so reparse them to keep precision.
            is_inexact = f"{schema} = 'DOUBLE' AND abs(CAST({variant} AS DOUBLE)) BETWEEN 0.001 AND 1e38"
            exact_value = f"from_json(CAST({payload} AS STRING), '{field.name} {field.sql_type}').{field.name}"
            number = f"IF({is_inexact}, {exact_value}, {number})"
        return f"IF({is_number}, {number}, NULL)"
    if field.kind is FieldType.LIST:
        return f"IF({schema} IN ('ARRAY<STRING>', 'ARRAY<VOID>'), CAST({variant} AS ARRAY<STRING>), NULL)"
    return f"IF({schema} = 'STRING', CAST({variant} AS STRING), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp that ends in ``Z`` or a numeric offset."""
    # Casting only supports offsets of up to 18 hours, so larger ones are subtracted manually.
    local_time = f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS TIMESTAMP)"
    fallback = f"{local_time} - try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    return f"IF({text} RLIKE r'{TIME_PATTERN}', coalesce(try_cast({text} AS TIMESTAMP), {fallback}), NULL)"


def enforce_field_constraints(field: Field, value: str) -> str:
    """Return a typed value if it meets the field's format, length or range constraints, otherwise null."""
    if field.kind is FieldType.UUID:
        return f"IF({value} RLIKE r'{UUID_PATTERN}', {value}, NULL)"
    if field.kind is FieldType.NUMBER:
        return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"
    if field.kind is FieldType.DECIMAL:
        return f"try_cast({value} AS {field.sql_type})"
    if field.kind is FieldType.LIST:
        return f"IF(size({value}) = 0 OR get(sort_array({value}), 0) IS NOT NULL, {value}, NULL)"
    if field.size is not None:
        return f"IF(length({value}) <= {field.size}, {value}, NULL)"
    return value
