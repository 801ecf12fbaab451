"""Compare strict decoding with Python's JSON parser on single-character mutations of synthetic payloads."""

import json
import re
from datetime import timedelta

from pyspark.sql.functions import col, unix_micros

from adstrata.functions.times import utc
from adstrata.operators.codec import decode_messages
from tests.building import MESSAGES_SCHEMA, make_dataframe, make_message
from tests.comparing import assert_rows_equal

ORIGINAL_PAYLOADS = [
    '{"user_id": 17, "value": 2.5, "timestamp": "2026-03-23T08:15:02.481930+00:00"}',
    '{"user_id": 17, "value": 2.5, "timestamp": "2026-03-23T08:15:02.4+00:00", "d": {"a": [1]}}',
    '{"user_id": "17", "value": {"amount": [3.75]}, "timestamp": 1774236675}',
    '{"timestamp": {"a": [1, true]}, "value": "NaN", "user_id": 5}',
]


def reference_parse_micros(timestamp):
    if type(timestamp) is int:
        return timestamp * 10**6
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    if type(timestamp) is not str or not re.fullmatch(pattern, timestamp.strip()):
        return None
    try:
        return (utc(timestamp.strip()) - utc("1970-01-01")) // timedelta(microseconds=1)
    except ValueError:
        return None


def reference_decode(payload):
    try:
        fields, _ = json.JSONDecoder().raw_decode(payload.lstrip())
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, None
    user_id, value, timestamp = map(fields.get, ("user_id", "value", "timestamp"))
    return (
        user_id if type(user_id) is int else None,
        float(value) if type(value) in (int, float) or value == "NaN" else None,
        reference_parse_micros(timestamp),
    )


def test_decoding_corrupted_payloads_matches_reference_parser(spark):
    mutated_payloads = sorted(
        {
            payload[:position] + char + payload[position + skip :]
            for payload in ORIGINAL_PAYLOADS
            for position in range(len(payload) + 1)
            for char in ("", *'{}[]",:\\ 01.e\t')
            for skip in (0, 1)
        }
    )
    messages_df = make_dataframe(
        spark,
        MESSAGES_SCHEMA,
        [
            make_message(payload, offset)
            for offset, payload in enumerate(mutated_payloads)
        ],
    )
    decoded_df = decode_messages(messages_df).select(
        col("payload").cast("string"), "user_id", "value", unix_micros("event_time")
    )
    assert_rows_equal(
        decoded_df,
        [(payload, *reference_decode(payload)) for payload in mutated_payloads],
    )
