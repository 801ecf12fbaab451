"""Expected results of the streaming jobs that run alongside silver, expressed in DuckDB SQL."""

from adstrata.plans.common_sql import (
    GOLD_AGGREGATES,
    IDENTIFIED_EVENTS,
    SILVER_AGGREGATES,
    TIMED_EVENTS,
    micros_to_timestamp,
    closed_windows,
    floor_us,
    assign_runs,
    watermark,
    windows,
    with_bounds,
)
from adstrata.plans.recovery_sql import FIRST_RUN_FILTER

DEDUPLICATED_SILVER = with_bounds(
    closed_windows(f"(SELECT DISTINCT user_id, value, us FROM {TIMED_EVENTS})", 60, 60)
)

SLIDING_SILVER = with_bounds(f"""(
    SELECT {floor_us(60)} - back * 60000000 AS start_us, start_us + 300000000 AS end_us,
           user_id, {SILVER_AGGREGATES}
    FROM (SELECT *, unnest(range(5)) AS back FROM {TIMED_EVENTS})
    WHERE end_us <= {watermark(TIMED_EVENTS, 600)} GROUP BY ALL)""")

LIVE_WINDOWS = with_bounds(
    f"""(
    SELECT start_us, end_us, user_id, {SILVER_AGGREGATES}, max(run_no) AS last_run
    FROM {assign_runs(TIMED_EVENTS, 300, 600, FIRST_RUN_FILTER)} WHERE NOT late GROUP BY ALL)"""
)

SESSIONS = f"""
WITH marked AS (
    SELECT *, us - lag(us) OVER (PARTITION BY user_id ORDER BY us) > 1800000000 AS after_pause
    FROM {IDENTIFIED_EVENTS}),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY us) AS visit
    FROM marked)
SELECT user_id, min(event_time) AS session_start, {micros_to_timestamp("max(us) + 1800000000")} AS session_end,
       {SILVER_AGGREGATES}
FROM numbered GROUP BY user_id, visit
HAVING max(us) + 1800000000 <= {watermark(IDENTIFIED_EVENTS, 600)} // 1000 * 1000"""

HOURLY_GOLD = f"""
SELECT date_trunc('hour', {micros_to_timestamp("start_us")}) AS hour_start, user_id, count(*) AS windows,
       {GOLD_AGGREGATES}
FROM {windows(TIMED_EVENTS, 60)}
WHERE epoch_us(hour_start) + 3600000000 <= {watermark(TIMED_EVENTS, 60)} GROUP BY ALL"""

LEADERBOARD = f"""
SELECT {micros_to_timestamp("start_us")} AS hour_start,
       row_number() OVER (PARTITION BY start_us ORDER BY event_count DESC, user_id)::INT
           AS position,
       user_id, avg_value, event_count
FROM {closed_windows(IDENTIFIED_EVENTS, 3600, 600)} QUALIFY position <= 5"""

VALUE_ALERTS = """
SELECT user_id, value, event_time, received_at, usual_value, value / usual_value AS ratio
FROM ad_events
JOIN (SELECT DISTINCT user_id, total_revenue AS usual_value FROM gold_snapshot) USING (user_id)
WHERE isfinite(usual_value) AND usual_value > 0 AND isfinite(value) AND value > 10 * usual_value"""

BURSTS = f"""
WITH busy AS (
    SELECT *,
           start_us // 60000000 - row_number() OVER (PARTITION BY user_id ORDER BY start_us) AS run
    FROM {windows(IDENTIFIED_EVENTS, 60)} WHERE event_count >= 20)
SELECT user_id, {micros_to_timestamp("min(start_us)")} AS burst_start, {micros_to_timestamp("max(end_us)")} AS burst_end,
       sum(event_count)::BIGINT AS event_count, max(event_count) AS peak_per_minute
FROM busy GROUP BY user_id, run
HAVING max(end_us) + 60000000 <= {watermark(IDENTIFIED_EVENTS, 60)}"""
