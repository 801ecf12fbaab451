"""Encode and decode the event wire format: a UTF-8 JSON object with a user ID, value and timestamp."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_values,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    to_json,
    transform,
    transform_values,
    translate,
    try_multiply,
    when,
)

from adstrata.functions.times import MICROS_PER_SECOND, parse_timestamp

# Payload keys in serialization order, and the timestamp format.
DECLARED_KEYS = ("user_id", "value", "timestamp")
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Lenient decoding treats numeric timestamps at or above this value as epoch milliseconds.
EPOCH_MILLIS_THRESHOLD = 100_000_000_000

_JSON_INTEGER = r"-?(?:0|[1-9]\d*)"
_JSON_NUMBER = _JSON_INTEGER + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"
_NON_FINITE = "NaN|-?Infinity"

# A canonical payload has only the declared keys, in order and non-null, and a UTC timestamp with
# microsecond precision. Each alternative added to this pattern would slow decoding of every message.
_CANONICAL_PAYLOAD = (
    r'\{"user_id": *[1-9]\d*, *"value": *(?:0|-?[1-9]\d*)\.\d+, *"timestamp": *'
    r'"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\d\d\d\d\+00:00"\}'
)
_USUAL_TIME = "YYYY-MM-DDTHH:MM:SS.ffffff"
_USUAL_ENDING = '+00:00"}'


def encode_event(user_id: Column, value: Column, event_time: Column) -> Column:
    """Serialize an event to JSON bytes, with explicit nulls and a microsecond UTC timestamp."""
    fields = (
        field.alias(key)
        for key, field in zip(DECLARED_KEYS, (user_id, value, event_time))
    )
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": TIME_FORMAT,
        "timeZone": "UTC",
    }
    return to_json(struct(*fields), options).cast("binary")


def parse_declared_fields(payload: Column, user_id_type: str = "int") -> Column:
    """Parse a payload's declared fields into a struct, leaving the timestamp as a string.

    A field of the wrong type becomes null without affecting the others. ``fault`` is the corrupt
    record column, which is null unless there was a parse error.
    """
    return _parse_json(
        payload, f"user_id {user_id_type}", "value double", "timestamp string"
    )


def parse_noncanonical_fields(payload: Column) -> Column:
    """Apply :func:`parse_declared_fields`, returning null if and only if the payload is canonical.

    Decoding dominates the cost of ingestion. Most payloads are canonical, and extracting their
    fields as substrings gives the same event more cheaply than running a JSON parser on each.
    """
    text = payload.cast("string")
    is_canonical = text.endswith(_USUAL_ENDING) & _full_match(text, _CANONICAL_PAYLOAD)
    parsed = coalesce(parse_declared_fields(payload), parse_declared_fields(lit("{}")))
    return when(is_canonical, None).otherwise(parsed)


def decode_event(payload: Column, fields: Column) -> Column:
    """Decode a payload into a struct of ``user_id``, ``value`` and ``event_time``.

    ``fields`` is a precomputed :func:`parse_noncanonical_fields` column, as it is used several times.
    """
    return when(fields.isNull(), _parse_canonical_event(payload)).otherwise(
        parse_event(payload, fields)
    )


def parse_event(payload: Column, fields: Column) -> Column:
    """Build an event from declared fields. Timestamps are ISO strings or unquoted integer epoch seconds."""
    # Quoted and unquoted integers look the same as strings, so reparse numeric timestamps as bigint.
    epoch_seconds = _parse_json(payload, "timestamp bigint")["timestamp"]
    from_epoch = timestamp_micros(try_multiply(epoch_seconds, lit(MICROS_PER_SECOND)))
    # The parser continues after field-level errors. Parsing with no fields detects only syntax errors.
    is_valid_json = _parse_json(payload)["fault"].isNull()

    text = fields["timestamp"]
    event_time = coalesce(
        parse_timestamp(text), when(_full_match(text, r"-?\d+"), from_epoch)
    )
    event = _event_struct(fields["user_id"], fields["value"], event_time)
    return when(fields["fault"].isNull() | is_valid_json, event)


def _parse_canonical_event(payload: Column) -> Column:
    """Extract the event from a canonical payload, whose timestamp is at a fixed offset from the end."""

    def extract_number(position: int) -> Column:
        return substring_index(
            substring_index(payload.cast("string"), ",", position), ":", -1
        )

    time_bytes = substring(
        payload.cast("binary"), -len(_USUAL_TIME + _USUAL_ENDING), len(_USUAL_TIME)
    )
    event_time = concat(time_bytes.cast("string"), lit("Z")).try_cast("timestamp")
    return _event_struct(
        extract_number(1).try_cast("int"), extract_number(2).cast("double"), event_time
    )


def parse_top_level_fields(payload: Column) -> Column:
    """Map a JSON object's top-level keys to variants, in order. Return null for any other input."""
    return from_json(payload.cast("string"), "map<string, variant>")


def key_types(payload: Column) -> Column:
    """Map a UTF-8 JSON object's top-level keys to their JSON types. Return null for any other input."""
    text = payload.cast("string")
    canonical_types = map_from_arrays(
        lit(list(DECLARED_KEYS)), lit(["number", "number", "string"])
    )
    parsed_types = transform_values(
        parse_top_level_fields(text), lambda _, field: _json_type(field)
    )
    return when(_full_match(text, _CANONICAL_PAYLOAD), canonical_types).when(
        is_valid_utf8(text), parsed_types
    )


def _json_type(field: Column) -> Column:
    """Return the JSON type name of a variant."""
    variant_type = substring_index(schema_of_variant(field), "<", 1)
    return (
        when(
            variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
            lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )


def parse_event_lenient(fields: Column) -> Column:
    """Parse an event on a best-effort basis from the output of :func:`parse_top_level_fields`."""
    variants = (_get_field_ignore_case(fields, key) for key in DECLARED_KEYS)
    return _event_struct(
        *map(
            _evaluate_once,
            variants,
            (_parse_user_lenient, _parse_value_lenient, _parse_time_lenient),
        )
    )


def _get_field_ignore_case(fields: Column, key: str) -> Column:
    """Look up ``key``, falling back to the first ASCII case-insensitive match."""

    def matches_key(name: Column, _: Column) -> Column:
        return translate(name, string.ascii_uppercase, string.ascii_lowercase) == key

    return coalesce(fields[key], get(map_values(map_filter(fields, matches_key)), 0))


def _parse_user_lenient(field: Column) -> Column:
    """Parse a user ID from any 64-bit integer, quoted or unquoted."""
    text = field.try_cast("string")
    is_integer = schema_of_variant(field).isin("BIGINT", "STRING") & _full_match(
        text, _JSON_INTEGER
    )
    return when(is_integer, text.try_cast("bigint"))


def _parse_value_lenient(field: Column) -> Column:
    """Parse a JSON number, NaN or infinity, quoted or unquoted."""
    text = field.try_cast("string")
    return when(
        _full_match(text, f"{_JSON_NUMBER}|{_NON_FINITE}"), text.try_cast("double")
    )


def _parse_time_lenient(field: Column) -> Column:
    """Parse an ISO string, or unquoted epoch seconds or milliseconds rounded to the nearest microsecond."""
    epoch = field.try_cast("decimal(30, 14)")
    micros = when(epoch >= EPOCH_MILLIS_THRESHOLD, epoch * 1000).otherwise(
        epoch * MICROS_PER_SECOND
    )
    json_type = _json_type(field)
    from_epoch = timestamp_micros(F.round(micros).try_cast("bigint"))
    from_text = parse_timestamp(field.try_cast("string"))
    return when(json_type == "number", from_epoch).when(
        json_type == "string", from_text
    )


def _parse_json(payload: Column, *fields: str) -> Column:
    schema = ", ".join([*fields, "fault string"])
    return from_json(
        payload.cast("string"), schema, {"columnNameOfCorruptRecord": "fault"}
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Return ``use(value)``, binding ``value`` to a lambda variable to avoid repeated evaluation."""
    return transform(array(value), use)[0]


def _event_struct(user_id: Column, value: Column, event_time: Column) -> Column:
    return struct(
        user_id.alias("user_id"), value.alias("value"), event_time.alias("event_time")
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
