"""DuckDB reference queries for the silver plans."""

from adstrata.plans.common_sql import (
    BOUNDED_SILVER,
    GOLD_AGGREGATES,
    SILVER,
    SILVER_AGGREGATES,
    TIMED_EVENTS,
    merge_into_silver,
    parse_timestamp,
    assign_windows,
    windows,
    with_bounds,
)

TYPED_EVENTS = "(SELECT *, epoch_us(ts) AS us FROM events)"

MINUTE_WINDOWS = with_bounds(windows(TIMED_EVENTS, 60))

HOURS_BY_TYPE = with_bounds(f"""(
    SELECT start_us, end_us, event_type, {SILVER_AGGREGATES}
    FROM {assign_windows(TYPED_EVENTS, 3600)} GROUP BY ALL)""")

DAILY_AUDIT = f"""
WITH marked AS (
    SELECT *, (window_start, window_end, user_id) AS key,
           row_number() OVER (PARTITION BY key, avg_value, event_count) > 1 AS replayed,
           dense_rank() OVER (PARTITION BY key ORDER BY avg_value, event_count) > 1 AS conflicts
    FROM {BOUNDED_SILVER})
SELECT window_start::DATE AS window_date,
       (epoch_us(window_end) - epoch_us(window_start)) // 1000000 AS window_seconds,
       count(*) AS stored_rows, count(DISTINCT key) AS window_keys,
       count(*) FILTER (replayed) AS replayed_rows,
       coalesce(sum(event_count) FILTER (replayed), 0)::BIGINT AS replayed_events,
       count(DISTINCT key) FILTER (conflicts) AS conflicting_keys,
       count(*) FILTER (avg_value IS NULL OR NOT isfinite(avg_value)) AS unusable_means
FROM marked GROUP BY ALL"""

OVERLAPS = f"""
WITH combined AS (
    SELECT user_id, window_start, window_end, sum(event_count)::BIGINT AS event_count
    FROM {SILVER} WHERE window_start < window_end GROUP BY ALL)
SELECT one.*, count(*) AS overlapping_windows, sum(other.event_count)::BIGINT AS overlapping_events
FROM combined AS one JOIN combined AS other
  ON one.user_id IS NOT DISTINCT FROM other.user_id
 AND one.window_start < other.window_end AND other.window_start < one.window_end
WHERE (one.window_start, one.window_end) <> (other.window_start, other.window_end)
GROUP BY ALL"""

OUTAGES = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT max(window_end) OVER (
               ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
           window_start AS gap_end
    FROM {SILVER} WHERE window_start < window_end)
WHERE gap_seconds >= 1800"""

COMPACTED = f"SELECT DISTINCT window_start::DATE AS window_date, * FROM {SILVER}"

WITH_REBUILT_DAY = f"""
SELECT * FROM {SILVER} WHERE window_start::DATE IS DISTINCT FROM '2026-03-02'
UNION ALL
SELECT * FROM ({MINUTE_WINDOWS}) WHERE window_start::DATE = '2026-03-02'"""

_EXPORT = (
    f"(SELECT *, epoch_us({parse_timestamp('time_text')}) AS us FROM backfill_events)"
)

WITH_BACKFILL = merge_into_silver(SILVER, _EXPORT)

GOLD_AFTER_EXPIRY = f"""
SELECT user_id, {GOLD_AGGREGATES},
       count(*) FILTER (window_start < '2026-02-16 00:00:00Z') AS expired_rows,
       count(*) - expired_rows AS kept_rows
FROM {SILVER} GROUP BY user_id"""
