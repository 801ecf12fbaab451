"""DuckDB reference queries for the analysis reports."""

from adstrata.plans.common_sql import (
    BOUNDED_SILVER,
    REVENUE_SORT_ORDER,
    GOLD_AGGREGATES,
    TIMED_EVENTS,
    floor_us,
    windows,
)

_WEIGHTED_MEAN = """sum(avg_value * event_count) FILTER (isfinite(avg_value))
    / nullif(sum(event_count) FILTER (isfinite(avg_value)), 0)"""
_WEEKLY_ROWS = f"""(
    SELECT *, date_trunc('week', window_start)::DATE AS week_start
    FROM {BOUNDED_SILVER} WHERE user_id IS NOT NULL)"""

DISTINCT_EVENTS = """
SELECT user_id, value, event_time, min(received_at) AS received_at, count(*) AS copies
FROM ad_events WHERE event_time IS NOT NULL GROUP BY user_id, value, event_time"""

DAILY_DELAYS = f"""
WITH ranked AS (
    SELECT received_at::DATE AS arrival_date, epoch_us(received_at) - us AS delay,
           100 * count(*) OVER (PARTITION BY arrival_date ORDER BY delay) AS reached,
           count(*) OVER (PARTITION BY arrival_date) AS n
    FROM {TIMED_EVENTS})
SELECT arrival_date, count(*) AS events, count(*) FILTER (delay < 0) AS early_events,
       min(delay) FILTER (reached >= 50 * n) AS p50_us,
       min(delay) FILTER (reached >= 95 * n) AS p95_us,
       min(delay) FILTER (reached >= 99 * n) AS p99_us, max(delay) AS max_us
FROM ranked GROUP BY arrival_date"""

_LOSSES = " UNION ALL ".join(
    f"""SELECT {size} AS window_seconds, {delay} AS delay_seconds,
               (SELECT count(*) FROM batched) AS timed_events, count(*) AS lost_events,
               coalesce(sum(value) FILTER (isfinite(value)), 0) AS lost_value,
               count(DISTINCT user_id) AS affected_users
        FROM batched WHERE {floor_us(size)} + {size * 1_000_000} <= seen - {delay * 1_000_000}"""
    for size in (30, 60, 300)
    for delay in (30, 60, 600, 3600)
)

_BATCHED = f"""batched AS (
    SELECT *, max(us) OVER (ORDER BY date_trunc('minute', received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS seen
    FROM {TIMED_EVENTS})"""

LOSSES_BY_WATERMARK = f"WITH {_BATCHED} {_LOSSES}"

COSTS_BY_WATERMARK = f"""
WITH {_BATCHED},
batches AS (
    SELECT date_trunc('minute', received_at) AS batch, max(us) AS newest FROM batched GROUP BY ALL),
kept AS (
    SELECT *, {floor_us("window_seconds")}
                  + (window_seconds + delay_seconds)::BIGINT * 1000000 AS closes_at
    FROM batched, (VALUES (30, 30), (60, 60), (300, 600)) AS profiles(window_seconds, delay_seconds)
    WHERE seen IS NULL OR closes_at > seen),
closings AS (
    SELECT closes_at, (SELECT min(batch) FROM batches WHERE newest >= closes_at) AS closed_in
    FROM (SELECT DISTINCT closes_at FROM kept)),
waits AS (
    SELECT *, (epoch_us(closed_in) + 60000000 - epoch_us(received_at)) / 1e6 AS wait
    FROM kept JOIN closings USING (closes_at)),
state_rows AS (
    SELECT window_seconds, closed_in, date_trunc('minute', min(received_at)) AS opened_in
    FROM waits GROUP BY window_seconds, closes_at, closed_in, user_id),
held AS (
    SELECT window_seconds, batch, count(*) AS held
    FROM state_rows JOIN batches ON batch BETWEEN opened_in AND coalesce(closed_in, 'infinity')
    GROUP BY ALL)
SELECT window_seconds, delay_seconds,
       count(DISTINCT (closes_at, user_id)) FILTER (wait IS NOT NULL) AS silver_rows,
       count(wait) AS silver_events, avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds,
       (SELECT max(held) FROM held WHERE window_seconds = waits.window_seconds) AS peak_state_rows
FROM waits GROUP BY window_seconds, delay_seconds"""

REVENUE_BY_METHOD = f"""
WITH valued AS (SELECT * FROM {TIMED_EVENTS} WHERE isfinite(value))
SELECT user_id, valued_events, windows, window_mean, event_mean, value_sum
FROM (SELECT user_id, count(*) AS valued_events, avg(value) AS event_mean, sum(value) AS value_sum
      FROM valued GROUP BY ALL)
JOIN (SELECT user_id AS same_user, count(*) AS windows, avg(avg_value) AS window_mean
      FROM {windows("valued", 60)} GROUP BY ALL) ON user_id IS NOT DISTINCT FROM same_user"""

GOLD_BY_WINDOW_SIZE = " UNION ALL ".join(
    f"""SELECT {size} AS window_seconds, user_id, count(*) AS silver_rows, {GOLD_AGGREGATES}
        FROM {windows(TIMED_EVENTS, size)} GROUP BY user_id"""
    for size in (30, 60, 300)
)

_CLIPPING_PASSES = ", ".join(f"""kept_{iteration + 1} AS (
        SELECT user_id, value, valued_events,
               rounds + bool_or(far) OVER (PARTITION BY user_id)::INT AS rounds
        FROM (
            SELECT *, min(value) OVER own < max(value) OVER own
                      AND abs(value - avg(value) OVER own)
                          > 3.000000003 * stddev_samp(value) OVER own AS far
            FROM kept_{iteration} WINDOW own AS (PARTITION BY user_id))
        QUALIFY NOT far)""" for iteration in range(10))

CLIPPED_MEANS = f"""
WITH kept_0 AS (
    SELECT user_id, value, count(*) OVER (PARTITION BY user_id) AS valued_events, 0 AS rounds
    FROM ad_events WHERE isfinite(value)),
{_CLIPPING_PASSES}
SELECT user_id, valued_events, count(*) AS kept_events, avg(value) AS clipped_mean, rounds
FROM kept_10 GROUP BY ALL"""

TRAFFIC_BY_PERIOD = f"""
SELECT CASE grouping(day, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS grain,
       coalesce(hour, day) AS period_start, count(*) AS events,
       count(*) - count(user_id) AS anonymous_events, count(DISTINCT user_id) AS users,
       coalesce(sum(value) FILTER (isfinite(value)), 0) AS value_sum
FROM (SELECT *, date_trunc('day', event_time) AS day, date_trunc('hour', event_time) AS hour
      FROM {TIMED_EVENTS})
GROUP BY ROLLUP (day, hour)"""

HOURLY_SILVER = f"""
SELECT date_trunc('hour', window_start) AS hour_start, user_id, count(*) AS source_rows,
       sum(event_count)::BIGINT AS event_count, {_WEIGHTED_MEAN} AS avg_value
FROM (SELECT DISTINCT * FROM {BOUNDED_SILVER}) GROUP BY hour_start, user_id"""

GOLD_VERSIONS = f"""
WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
    FROM (SELECT DISTINCT user_id, window_start::DATE AS valid_from FROM {BOUNDED_SILVER}))
SELECT versions.*, {GOLD_AGGREGATES}
FROM versions JOIN {BOUNDED_SILVER} AS silver
  ON versions.user_id IS NOT DISTINCT FROM silver.user_id AND window_start::DATE <= valid_from
GROUP BY ALL"""

DAILY_TOP_USERS = f"""
SELECT window_date,
       row_number() OVER (PARTITION BY window_date ORDER BY {REVENUE_SORT_ORDER})::INT AS position,
       user_id, total_revenue, total_events
FROM (SELECT window_start::DATE AS window_date, user_id, {GOLD_AGGREGATES}
      FROM {BOUNDED_SILVER} GROUP BY ALL)
WHERE NOT isnan(total_revenue) QUALIFY position <= 10"""

WEEK_OVER_WEEK = f"""
WITH weeks AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY total_events DESC) AS events_rank
    FROM (SELECT week_start, user_id, {GOLD_AGGREGATES} FROM {_WEEKLY_ROWS} GROUP BY ALL))
SELECT this.*, earlier.total_revenue AS prior_revenue, earlier.total_events AS prior_events,
       earlier.events_rank AS prior_rank
FROM weeks AS this LEFT JOIN weeks AS earlier
  ON this.user_id = earlier.user_id AND this.week_start = earlier.week_start + 7"""

TRAILING_HOURS = f"""
SELECT ends.user_id, ends.window_end, count(*) AS trailing_rows,
       sum(event_count)::BIGINT AS trailing_events, {_WEIGHTED_MEAN} AS trailing_mean
FROM (SELECT DISTINCT user_id, window_end FROM {BOUNDED_SILVER}) AS ends
JOIN {BOUNDED_SILVER} AS silver ON ends.user_id IS NOT DISTINCT FROM silver.user_id
 AND epoch_us(silver.window_end) > epoch_us(ends.window_end) - 3600000000
 AND silver.window_end <= ends.window_end
GROUP BY ALL"""

RETENTION_COHORTS = f"""
WITH visits AS (
    SELECT *, min(week_start) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, week_start FROM {_WEEKLY_ROWS})),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since, cohort_users"""
