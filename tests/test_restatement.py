"""Test restating gold from a topic. The malformed payloads are synthetic."""

from adstrata.sources.layers import read_gold
from tests.building import run_cli, payload
from tests.comparing import assert_rows_equal

PAYLOADS = [
    payload("09:00:10", 1, 10.0),
    '{"VALUE": "1e1", "user_id": "1", "timestamp": 1767258010000}',
    payload("10:05", 1, 40.0),
    payload("09:00:20", 1, 30.0),
    payload("2040-01-01", 2),
    "not JSON",
]


def test_every_message_is_counted_as_event_duplicate_or_reject(spark, feed):
    feed.send(*PAYLOADS)
    command = f"restate --settings {feed.settings()} --rejects {feed.path('rejects')}"
    assert run_cli(f"{command} --silver {feed.path('silver')}") == 1
    assert (
        run_cli(
            f"{command} --silver {feed.path('restated')} --output {feed.path('account')}"
        )
        == 0
    )

    expected_audit_rows = [
        (1, 4, 0, 1, 3, 30.0),
        (2, 1, 1, 0, 0, None),
        (None, 1, 1, 0, 0, None),
    ]
    assert_rows_equal(spark.read.parquet(feed.path("account")), expected_audit_rows)
    assert_rows_equal(read_gold(spark, feed.path("gold")), [(1, 30.0, 3)])
    rejects_df = spark.read.parquet(feed.path("rejects")).selectExpr(
        "string(payload)", "reason"
    )
    assert_rows_equal(
        rejects_df, [(PAYLOADS[4], "future_time"), (PAYLOADS[5], "undecodable")]
    )
