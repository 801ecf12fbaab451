"""Expected silver output of the streaming job for the recorded topic, expressed in DuckDB SQL."""

from adstrata.plans.common_sql import (
    DECODED,
    closed_windows,
    parse_timestamp,
    with_bounds,
)

_IN_EPOCH_SECONDS = """
SELECT start_us // 1000000 AS window_start_s, end_us // 1000000 AS window_end_s,
       user_id, avg_value, event_count
FROM """

DEFAULT_SILVER = _IN_EPOCH_SECONDS + closed_windows(DECODED, 60, 60)

PRODUCTION_SILVER = _IN_EPOCH_SECONDS + closed_windows(DECODED, 300, 600)

RESTARTED_SILVER = _IN_EPOCH_SECONDS + closed_windows(
    DECODED, 30, 30, first_run="broker_time < '2026-03-24 18:00:00Z'"
)

_FROM_STARTING_OFFSETS = f"""(
    SELECT * FROM {DECODED} QUALIFY msg_offset >=
        min(msg_offset) FILTER (broker_time >= '2026-03-24 18:00:00Z')
            OVER (PARTITION BY partition_id))"""

SILVER_WITHOUT_BACKLOG = _IN_EPOCH_SECONDS + closed_windows(
    _FROM_STARTING_OFFSETS, 300, 600
)

_NOT_FUTURE_DATED = (
    f"(SELECT * FROM {DECODED} WHERE us <= epoch_us(broker_time) + 600000000)"
)

GUARDED_SILVER = with_bounds(
    closed_windows(
        _NOT_FUTURE_DATED, 300, 600, first_run="broker_time < '2026-03-25 18:00:00Z'"
    )
)

_EXPORTED = f"""(
    SELECT user_id, value, epoch_us({parse_timestamp("time_text")}) AS us FROM backfill_events)"""
_SENT = f"(SELECT try_cast(user_id AS INTEGER)::BIGINT AS user_id, value, us FROM {_EXPORTED})"

SILVER_BY_ROUTE = f"""
SELECT 'direct' AS route, * FROM ({with_bounds(closed_windows(_EXPORTED, 60, 60))})
UNION ALL SELECT 'published', * FROM ({with_bounds(closed_windows(_SENT, 60, 60))})"""
