"""Edge-case test tables with nulls, NaN, infinities, duplicates, and boundary timestamps.

All data is synthetic, including the malformed payloads.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import building
from tests.building import INF, NAN, at, event, make_message, payload, window

USERS = [None, 0, 1, 1, 1, 1, 2, 3, -5, 2**31 - 1, 2**31, 2**40]
VALUES = [None, 0.0, -0.0, 0.1, 0.25, 2.5, 7.0, 19.99, 33.0, 48.75, -3.5, 1e6]
NON_FINITE_ROWS = [
    (10, NAN),
    (10, 1.0),
    (11, INF),
    (12, INF),
    (12, -INF),
    (13, None),
    (14, -INF),
]

TIMESTAMP_STRINGS = {
    "2026-02-09 17:40:12": "2026-02-09 17:40:12",
    "2026-02-09T17:40:12Z": "2026-02-09 17:40:12",
    "2026-02-09T23:10:12.5+05:30": "2026-02-09 17:40:12.500",
    "2026-02-09T12:40:12-05:00": "2026-02-09 17:40:12",
    "2026-02-09T17:40:59.999999999Z": "2026-02-09 17:40:59.999999",
    "2026-03-08 02:30:00": "2026-03-08 02:30",
    " \t2026-02-09 17:40:12\r\n": "2026-02-09 17:40:12",
    " 2026-02-09T17:40:12Z\n": "2026-02-09 17:40:12",
    "2026-02-16": "2026-02-16",
    "2024-02-29 ": "2024-02-29",
    "2026-02-29": None,
    "2026-13-01 10:00:00": None,
    "2026-02-11 25:61:00": None,
    "2026-02-11 24:00:00": None,
    "2026-02-11 10:00:00+25:00": None,
    "2026-02-11 10:00:00 sharp": None,
    "17/02/2026 08:30": None,
    "17-02-2026": None,
    "1772118298": None,
    "10:00:00": None,
    "now": None,
    "epoch": None,
    "２０２６-02-09": None,
    "": None,
    None: None,
}

_TIMESTAMP_FIELD = '"timestamp": "2026-03-24T17:59:00Z"'

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"  \n",
    b"\x8b\xc3(\xff",
    "ping",
    "42",
    "null",
    '"text"',
    "{}",
    '{"user_id": 1, "value": 2',
    '{"user_id": "x", "value": 2, "timestamp": "2026-03',
    f'[{{"user_id": 1, "value": 2, {_TIMESTAMP_FIELD}}}]',
    f' {{ {_TIMESTAMP_FIELD} ,\n"value":2,"user_id":1 }} ',
    f'{{"user_id": 1, "value": 2, {_TIMESTAMP_FIELD}, "device": {{"user_id": 9, "value": "v"}}}}',
    f'{{"device": {{"user_id": 9}}, "tags": [1, "a"], "caf\\u00e9": true, "café ": null, {_TIMESTAMP_FIELD}}}',
    f'{{"user\\u005fid": 4, "value": 1, {_TIMESTAMP_FIELD}}}',
    f'{{"USER_ID": 5, "User_Id": 6, "Value": "1.5", {_TIMESTAMP_FIELD}}}',
    f'{{"USER_ID": 5, "user_id": null, "value": 1, {_TIMESTAMP_FIELD}}}',
    '{"user_id": 5, "value": 1, "Timestamp": "2026-03-24 17:59:00"}',
    *(
        f'{{"user_id": {user}, "value": 2.5, {_TIMESTAMP_FIELD}}}'
        for user in (
            *(
                "null",
                "-2147483648",
                "-2147483649",
                "9223372036854775807",
                "9223372036854775808",
            ),
            *(
                '"7"',
                '"-7"',
                '" 7"',
                '"7.0"',
                '"null"',
                "7.0",
                "7.5",
                "1e2",
                "true",
                "[7]",
            ),
        )
    ),
    *(
        f'{{"user_id": {20 + index}, "value": {value}, {_TIMESTAMP_FIELD}}}'
        for index, value in enumerate(
            (
                *(
                    "NaN",
                    '"NaN"',
                    "Infinity",
                    '"-Infinity"',
                    "101e-2",
                    "-0.0",
                    "1" + "0" * 25,
                ),
                *('"2.5"', '"1e3"', '"2.5 "', '"free"', '""', "true", '{"amount": 1}'),
            )
        )
    ),
    *(
        f'{{"user_id": 8, "value": 2.5, "timestamp": {time}}}'
        for time in (
            *(
                "1774375140",
                '"1774375140"',
                "1774375140.6644996",
                "1774375140664.5",
                "0",
                "null",
            ),
            *(
                '"2026-03-24 17:59:00"',
                '"2026-03-24T23:29:00+05:30"',
                '"2026-03-24"',
                '"soon"',
            ),
            *('"2026-02-30T00:00:00Z"', "[1]", "true"),
        )
    ),
]


def write_tables(output_dir: Path, seed: int = 7) -> str:
    """Write an edge-case version of each recorded table, with rows shuffled across two files."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    silver_schema = building.SILVER_SCHEMA.set(
        0, building.SILVER_SCHEMA.field(0).with_name("time_window")
    )
    typed_events_schema = pa.schema(
        {
            "ts": pa.timestamp("us"),
            "user_id": "int64",
            "event_type": "string",
            "value": "double",
        }
    )
    event_types = [None, "click", "Click", "click ", "café", "café"]
    tables = {
        "ad_events": (building.EVENTS_SCHEMA, events),
        "events": (
            typed_events_schema,
            [(t, user, rng.choice(event_types), value) for user, value, t, _ in events],
        ),
        "topic_messages": (building.MESSAGES_SCHEMA, _generate_messages(rng)),
        "silver_history": (silver_schema, _silver(rng)),
        "backfill_events": (building.EXPORT_SCHEMA, _generate_export_rows(rng)),
        "gold_snapshot": (building.GOLD_SCHEMA, _generate_gold_rows(rng)),
    }
    for name, (schema, rows) in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        rng.shuffle(rows)
        for part in range(2):
            file = output_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(building.make_arrow_table(schema, rows[part::2]), file)
    return str(output_dir)


def _random_time_near(rng: random.Random, base_time: str, minutes: int):
    """Return a random time near ``base_time``, usually within 1 microsecond of a 30-second boundary."""
    jitter_us = rng.choice([0, 0, -1, 1, rng.randrange(30_000_000)])
    half_minutes = rng.randint(-2 * minutes, 2 * minutes)
    return at(base_time) + timedelta(seconds=30 * half_minutes, microseconds=jitter_us)


def _random_delay(rng: random.Random) -> timedelta:
    return timedelta(seconds=rng.choice([0, 0, 0, 1, -4, 45, 300, 1200, 90_000]))


def _generate_events(rng: random.Random) -> list[tuple]:
    times = [_random_time_near(rng, "2026-03-12 18:00", 20) for _ in range(400)]
    for base_time in ("2026-03-02", "2026-03-03", "2026-03-08 02:30", "2026-03-16"):
        times += [_random_time_near(rng, base_time, 2) for _ in range(20)]
    times += [_random_time_near(rng, "2026-03-22 23:10", 50) for _ in range(80)]
    rows = [
        event(time, rng.choice(USERS), rng.choice(VALUES), time + _random_delay(rng))
        for time in times
    ]
    rows += [event("2026-03-12 17:00", user, value) for user, value in NON_FINITE_ROWS]
    rows += [event(None, user, 90.0, "2026-03-12 18:00") for user in USERS]
    rows += [event(None, None, None), event("1970-01-01", 1, 2.0, "2026-03-05")]
    rows += [
        event("1970-01-01 03:00", 1, 2.0, "2026-03-15"),
        event("2026-03-23 00:10", 2),
    ]
    rows += [event(t, 30) for t in ("2026-03-05 10:00", "2026-03-05 10:30")]
    rows += [event("2026-03-05 11:00:00.000001", 30), event("2026-03-22 23:30", 30)]
    rows += [
        event("2026-03-06", 31, value) for value in [1.0, 2.0] * 30 + [40.0, 900.0, 5e4]
    ]
    events_per_minute = {"12 17:59": 20, "12 18:00": 25, "12 18:01": 19, "12 18:02": 21}
    events_per_minute |= {"23 00:05": 20, "23 00:07": 20}
    for minute, count in events_per_minute.items():
        rows += [event(f"2026-03-{minute}:{second:02}", 32) for second in range(count)]
    rows += [event("2026-03-23 00:08", 33)] * 20
    return rows + rng.sample(rows, 60)


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = [
        (body, _random_time_near(rng, "2026-03-24 18:00", 3))
        for body in EDGE_CASE_PAYLOADS
    ]
    for base_time in ("2026-03-24 18:00", "2026-03-25 18:00"):
        for time in (_random_time_near(rng, base_time, 25) for _ in range(250)):
            body = payload(time, rng.choice(USERS), rng.choice(VALUES))
            messages.append((body, time + _random_delay(rng)))
    future_times = (
        "2026-03-25 17:10",
        "2026-03-25 17:10:00.000001",
        "2031-01-01",
        1774458000000,
    )
    messages += [(payload(time), at("2026-03-25 17:00")) for time in future_times]
    messages += rng.sample(messages, 30)
    messages.sort(
        key=lambda message: message[1] + timedelta(seconds=rng.randint(-90, 90))
    )
    offsets, rows = [5, 2**20 - 100, 2**33], []
    for body, broker_time in messages:
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1, 1, 1, 4])
        rows.append(make_message(body, offsets[partition], broker_time, partition))
    return [
        *rows,
        make_message(payload("2026-03-24 17:00"), 9, "2026-03-24 17:00", partition=7),
    ]


def _silver(rng: random.Random) -> list[tuple]:
    rows = []
    for base_time in (
        "2026-02-09 17:40",
        "2026-02-16",
        "2026-03-01",
        "2026-03-02 22:30",
    ):
        for _ in range(150):
            size = rng.choice([30, 60, 60, 60, 300])
            start = at(base_time) + timedelta(
                seconds=size * (rng.randint(-4000, 4000) // size)
            )
            mean = rng.choice([None, *(rng.uniform(-5, 50) for _ in range(5))])
            rows.append(
                (window(start, size), rng.choice(USERS), mean, rng.randint(0, 4))
            )
    rows += [
        (window("2026-02-09 17:40"), user, value, 2) for user, value in NON_FINITE_ROWS
    ]
    ends = ("2026-02-16", "2026-03-01", "2026-03-02 22:00", "2026-03-02 23:00")
    rows += [
        (window(at(end) - timedelta(minutes=1)), 40 + n, 1.5, 1)
        for n, end in enumerate(ends)
    ]
    rows += [(window("2026-02-14", 3 * 86_400), 1, 4.0, 100)]
    rows += [
        (window(f"2026-02-20 {start}"), 2, 4.0, 1)
        for start in ("10:00", "10:31", "11:01:30")
    ]
    start, end = window("2026-02-10")
    rows += [
        (bounds, 1, 3.0, 1) for bounds in ((None, end), (start, None), (None, None))
    ]
    rows += [((end, start), 1, 3.0, 1), ((start, start), 1, 3.0, 1)]
    return rows + rng.sample(rows, 40) + rows[-22:]


def _generate_export_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (rng.choice(USERS), rng.choice(VALUES), text)
        for text in [*TIMESTAMP_STRINGS] * 4
    ]
    rows += [(user, 5.0, "2026-02-09 17:40:30") for user, _ in NON_FINITE_ROWS]
    return [*rows, (1, NAN, "2026-02-16 00:01:00"), (None, None, None)]


def _generate_gold_rows(rng: random.Random) -> list[tuple]:
    revenues = {
        None: 2.5,
        0: -0.0,
        1: 2.5,
        2: 0.7,
        3: NAN,
        -5: -40.0,
        10: None,
        11: 1.0,
        12: 0.0,
    }
    revenues |= {user: rng.choice([2.5, 2.5, 8.0, 31.25]) for user in range(100, 134)}
    rows = [(user, revenue, rng.randint(0, 9)) for user, revenue in revenues.items()]
    return rows + rows[:12]
