"""Expected results of the recovery plans, expressed in DuckDB SQL."""

from adstrata.plans.common_sql import (
    TIMED_EVENTS,
    micros_to_timestamp,
    closed_windows,
    gold,
    assign_runs,
    watermark,
    windows,
    with_bounds,
)

FIRST_RUN_FILTER = "received_at < '2026-03-12 18:00:00Z'"

_FIRST_RUN = f"(SELECT * FROM {TIMED_EVENTS} WHERE {FIRST_RUN_FILTER})"
_BOTH_RUNS = assign_runs(TIMED_EVENTS, 60, 60, FIRST_RUN_FILTER)

UNINTERRUPTED_SILVER = with_bounds(closed_windows(TIMED_EVENTS, 60, 60))

REFILLED_SILVER = with_bounds(f"""(
    SELECT * FROM (
        SELECT *, 1 AS run_no FROM {closed_windows(_FIRST_RUN, 60, 60)}
        UNION ALL SELECT *, 2 FROM {closed_windows(TIMED_EVENTS, 60, 60)})
    QUALIFY run_no = min(run_no) OVER (PARTITION BY start_us, user_id))""")

_OLD_JOB = f"(SELECT * FROM {TIMED_EVENTS} WHERE event_time < '2026-03-12 18:00:00Z')"
_NEW_JOB = f"(SELECT * FROM {TIMED_EVENTS} WHERE event_time >= '2026-03-12 18:00:00Z')"

SILVER_ACROSS_CUTOVER = with_bounds(
    f"({windows(_OLD_JOB, 60)} UNION ALL {closed_windows(_NEW_JOB, 300, 600)})"
)

LATE_EVENTS = f"""
SELECT user_id, value, event_time, received_at, {micros_to_timestamp("start_us")} AS window_start
FROM {_BOTH_RUNS} WHERE late"""

RECONCILIATION = f"""
WITH batch AS ({gold(windows(TIMED_EVENTS, 60))}),
stream AS ({gold(closed_windows(TIMED_EVENTS, 60, 60, FIRST_RUN_FILTER))}),
missing AS (
    SELECT user_id, count(*) FILTER (late) AS late_events,
           count(*) FILTER (end_us > {watermark(TIMED_EVENTS, 60)}) AS open_events
    FROM {_BOTH_RUNS} GROUP BY user_id)
SELECT batch.user_id, batch.total_events AS batch_events,
       coalesce(stream.total_events, 0) AS silver_events, late_events, open_events,
       batch.total_revenue AS batch_revenue, stream.total_revenue AS stream_revenue
FROM batch JOIN missing ON batch.user_id IS NOT DISTINCT FROM missing.user_id
LEFT JOIN stream ON batch.user_id IS NOT DISTINCT FROM stream.user_id"""

OPEN_WINDOWS = with_bounds(
    f"(SELECT * FROM {windows(TIMED_EVENTS, 300)} WHERE end_us > {watermark(TIMED_EVENTS, 600)})"
)

ROW_COUNTS_BY_RUN = f"""
WITH written AS (
    SELECT CASE WHEN end_us <= {watermark(_FIRST_RUN, 600)} THEN 1 ELSE 2 END AS run, event_count
    FROM {closed_windows(TIMED_EVENTS, 300, 600, FIRST_RUN_FILTER)})
SELECT run_no,
       (SELECT count(*) FROM ad_events WHERE ({FIRST_RUN_FILTER}) = (run_no = 1)) AS input_rows,
       count(run) AS output_rows, coalesce(sum(event_count), 0)::BIGINT AS output_events
FROM (VALUES (1), (2)) AS runs(run_no) LEFT JOIN written ON run = run_no GROUP BY run_no"""
