"""Tests for the message wire format. All payloads, including malformed ones, are synthetic."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from adstrata.functions import payloads
from adstrata.operators.codec import decode_messages, encode_events, repair_messages
from adstrata.plans import messages as plans
from adstrata.plans.tables import ad_events
from adstrata.schemas import EVENT_COLUMNS
from tests.awkward import EDGE_CASE_PAYLOADS, TIMESTAMP_STRINGS
from tests.building import (
    EVENTS_SCHEMA,
    INF,
    MESSAGES_SCHEMA,
    NAN,
    at,
    event,
    make_dataframe,
    make_message,
)
from tests.comparing import assert_rows_equal

TEN_AM_MICROS = 1_767_261_600_000_000
NULL_EVENT = (None, None, None)


def make_json_payload(user="1", value="2.5", time='"2026-01-01T10:00:00Z"'):
    return f'{{"user_id":{user},"value":{value},"timestamp":{time}}}'


def make_messages_df(spark, raw_payloads):
    return make_dataframe(
        spark,
        MESSAGES_SCHEMA,
        [make_message(payload, offset) for offset, payload in enumerate(raw_payloads)],
    )


def select_event_columns(decoded_df):
    return decoded_df.select(
        "msg_offset", "user_id", "value", unix_micros("event_time")
    )


def test_invalid_fields_and_malformed_payloads_decode_to_nulls(spark):
    cases = {
        make_json_payload(): (1, 2.5, TEN_AM_MICROS),
        make_json_payload(time='"2026-01-01T10:00:00.123456+00:00"'): (
            1,
            2.5,
            TEN_AM_MICROS + 123_456,
        ),
        make_json_payload(time='"2026-01-01T12:00:00+02:00"'): (1, 2.5, TEN_AM_MICROS),
        make_json_payload(time='"2026-01-01 10:00:00"'): (1, 2.5, TEN_AM_MICROS),
        make_json_payload(time="1767261600"): (1, 2.5, TEN_AM_MICROS),
        make_json_payload(time="1767261600000"): (1, 2.5, TEN_AM_MICROS * 1000),
        make_json_payload(time="1767261600000000"): (1, 2.5, None),
        make_json_payload(time='"1767261600"'): (1, 2.5, None),
        make_json_payload(time="1767261600.5"): (1, 2.5, None),
        make_json_payload(time='"soon"'): (1, 2.5, None),
        make_json_payload(user='"7"'): (None, 2.5, TEN_AM_MICROS),
        make_json_payload(user="3000000000"): (None, 2.5, TEN_AM_MICROS),
        make_json_payload(user="7.0"): (None, 2.5, TEN_AM_MICROS),
        make_json_payload().replace("user_id", "USER_ID"): (None, 2.5, TEN_AM_MICROS),
        make_json_payload(value="2"): (1, 2.0, TEN_AM_MICROS),
        make_json_payload(value='"2.5"'): (1, None, TEN_AM_MICROS),
        make_json_payload(value='"NaN"'): (1, NAN, TEN_AM_MICROS),
        make_json_payload(value="-Infinity"): (1, -INF, TEN_AM_MICROS),
        make_json_payload(value='2.5,"extra":{"value":9}'): (1, 2.5, TEN_AM_MICROS),
        make_json_payload(value=f'2.5,"trace":"{"x" * 100_000}"'): (
            1,
            2.5,
            TEN_AM_MICROS,
        ),
        make_json_payload()[:-1]: NULL_EVENT,
        f"[{make_json_payload()}]": NULL_EVENT,
        "{}": NULL_EVENT,
        "": NULL_EVENT,
        b"\xff\xfe": NULL_EVENT,
        None: NULL_EVENT,
    }
    decoded_df = select_event_columns(decode_messages(make_messages_df(spark, cases)))
    assert_rows_equal(
        decoded_df, [(offset, *fields) for offset, fields in enumerate(cases.values())]
    )


def test_truncated_payload_decodes_to_all_nulls(spark):
    full_payload = make_json_payload(user='"bad"', value='{"amount":[1,2]}')
    decoded_df = decode_messages(
        make_messages_df(spark, [full_payload[:n] for n in range(len(full_payload))])
    )
    assert_rows_equal(decoded_df.select(*EVENT_COLUMNS).distinct(), [NULL_EVENT])


def test_timestamp_strings_parse_identically_in_messages_and_exports(spark):
    decoded_df = decode_messages(
        make_messages_df(
            spark,
            [make_json_payload(time=json.dumps(text)) for text in TIMESTAMP_STRINGS],
        )
    )
    expected = [
        (offset, at(expected_time))
        for offset, expected_time in enumerate(TIMESTAMP_STRINGS.values())
    ]
    assert_rows_equal(decoded_df.select("msg_offset", "event_time"), expected)


@pytest.mark.parametrize(
    "usual",
    [
        '{"user_id": 214748364, "value": -10.5, "timestamp": "2026-02-28T23:59:59.500009+00:00"}',
        '{"user_id":1,"value":0.25,"timestamp":"0100-10-10T00:00:00.000000+00:00"}',
        '{"user_id": 214748364, "value": -10.5e1, "timestamp": "2026-02-28T23:59:59.5+01:00"}',
    ],
)
def test_field_extraction_matches_json_parsing_for_single_character_mutations(
    spark, usual
):
    mutated_payloads = [
        usual[:position] + char + usual[position + skip :]
        for position in range(len(usual) + 1)
        for char in ("", *'09-+.eZ ,:"\n')
        for skip in (0, 1)
    ]
    payload_col = col("payload")
    parsed = payloads.parse_event(
        payload_col, payloads.parse_declared_fields(payload_col)
    )
    expected_fields = struct(*(parsed[name].alias(name) for name in EVENT_COLUMNS))
    is_mismatch = ~struct(*EVENT_COLUMNS).eqNullSafe(expected_fields)
    assert (
        decode_messages(make_messages_df(spark, mutated_payloads + EDGE_CASE_PAYLOADS))
        .filter(is_mismatch)
        .collect()
        == []
    )


def test_encoding_writes_explicit_nulls_and_microsecond_precision(spark):
    events_df = make_dataframe(
        spark, EVENTS_SCHEMA, [event("10:00:00.480", 7, 2.5), event(None, None, None)]
    )
    assert [tuple(row) for row in encode_events(events_df).collect()] == [
        (
            None,
            b'{"user_id":7,"value":2.5,"timestamp":"2026-01-01T10:00:00.480000+00:00"}',
        ),
        (None, b'{"user_id":null,"value":null,"timestamp":null}'),
    ]


def test_encode_decode_round_trip_is_lossless(spark):
    rng = random.Random(1)
    values = [None, NAN, INF, -INF, 5e-324, 1.7976931348623157e308, 2e23]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(300)]
    rows = [
        event(at("10:00") + timedelta(days=rng.uniform(-100_000, 100_000)), user, value)
        for user, value in enumerate(values, start=-(2**31))
    ]
    far_future_time = timestamp_micros(lit(TEN_AM_MICROS * 1000 + 1))
    events_df = make_dataframe(spark, EVENTS_SCHEMA, rows).select(*EVENT_COLUMNS)
    events_df = events_df.union(spark.range(1).select("id", lit(1.0), far_future_time))
    decoded_df = decode_messages(encode_events(events_df)).select(*EVENT_COLUMNS)
    assert events_df.exceptAll(decoded_df).isEmpty()


def test_repair_returns_only_modified_messages(spark):
    cases = {
        make_json_payload(user='"7"'): (7, 2.5, TEN_AM_MICROS),
        make_json_payload(user="3000000000"): (3_000_000_000, 2.5, TEN_AM_MICROS),
        make_json_payload(value='"1e-1"'): (1, 0.1, TEN_AM_MICROS),
        make_json_payload(time="1767261600123"): (1, 2.5, TEN_AM_MICROS + 123_000),
        make_json_payload(time="100000000000"): (1, 2.5, 10**14),
        make_json_payload(time="1767261600.0000006"): (1, 2.5, TEN_AM_MICROS + 1),
        make_json_payload(time="1.7672616e9"): (1, 2.5, TEN_AM_MICROS),
        make_json_payload(user='2,"User_ID":3').replace("user_id", "USER_ID"): (
            2,
            2.5,
            TEN_AM_MICROS,
        ),
        make_json_payload(): None,
        make_json_payload(time="99999999999"): None,
        make_json_payload(user="null", value="NaN"): None,
        make_json_payload(user='null,"USER_ID":3'): None,
        make_json_payload(user='" 7"', value='"2.5 "', time='"1767261600"'): None,
        make_json_payload(user='"7"')[:-1]: None,
    }
    repaired_df = select_event_columns(repair_messages(make_messages_df(spark, cases)))
    assert_rows_equal(
        repaired_df,
        [(offset, *fields) for offset, fields in enumerate(cases.values()) if fields],
    )


@pytest.mark.parametrize("plan", [plans.publish_events, plans.publish_event_stream])
def test_published_messages_match_source_events(spark, awkward_dir, plan):
    messages = plan(spark, awkward_dir).collect()
    published_events = [(row.user_id, row.value, at(row.time_text)) for row in messages]
    assert_rows_equal(
        published_events, ad_events(spark, awkward_dir).select(*EVENT_COLUMNS)
    )
    for row in messages:
        fields = json.loads(row.payload)
        assert list(fields) == ["user_id", "value", "timestamp"]
        assert fields["timestamp"] == row.time_text
