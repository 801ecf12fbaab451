"""Test watermark data loss and cost metrics against hand-computed results for a fixed timeline."""

import pytest

from adstrata.operators.watermarks import costs_by_watermark, losses_by_watermark
from adstrata.operators.windows import DEFAULT, PRODUCTION, Windowing
from adstrata.sources.layers import read_silver
from adstrata.streaming.silver import start_silver
from tests.building import EVENTS_SCHEMA, event, make_dataframe
from tests.comparing import assert_rows_equal

# One batch per arrival minute. The third closes the first window, so the fourth is dropped as late.
BATCHES = [
    [event("10:00:10", 1), event("10:00:20", None), event(None, 1, 1.0, "10:00:30")],
    [event("10:00:50", 1, 1.0, "10:01:30")],
    [event("10:02:00", 2)],
    [event("10:00:55", 1, 7.0, "10:03:00")],
]


@pytest.fixture
def events(spark):
    return make_dataframe(
        spark, EVENTS_SCHEMA, [row for batch in BATCHES for row in batch]
    )


def test_longer_watermark_delay_drops_fewer_events(events):
    losses_df = losses_by_watermark(events, sizes=[60], delays=[60, 61])
    assert_rows_equal(losses_df, [(60, 60, 5, 1, 7.0, 1), (60, 61, 5, 0, 0.0, 0)])


def test_latency_is_measured_to_end_of_batch_that_closes_window(events):
    expected_emitted = (60, 60, 2, 3, (170 + 160 + 90) / 3, 170.0, 3)
    expected_still_open = (300, 600, 0, 0, None, None, 3)
    assert_rows_equal(
        costs_by_watermark(events, [DEFAULT, PRODUCTION]),
        [expected_emitted, expected_still_open],
    )
    with pytest.raises(ValueError, match="tumbling"):
        costs_by_watermark(events, [Windowing(slide="30 seconds")])


def test_streaming_output_matches_predicted_counts(spark, feed, events):
    for batch in BATCHES:
        feed.add(*batch)
        start_silver(
            feed.stream(), feed.path("silver"), DEFAULT, feed.options()
        ).awaitTermination()
    actual_df = read_silver(spark, feed.path("silver")).selectExpr(
        "count(*)", "sum(event_count)"
    )
    predicted_df = costs_by_watermark(events, [DEFAULT]).select(
        "silver_rows", "silver_events"
    )
    assert_rows_equal(actual_df, predicted_df)
