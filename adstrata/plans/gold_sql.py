"""Expected results of the gold plans, expressed in DuckDB SQL."""

from adstrata.plans.common_sql import (
    REVENUE_SORT_ORDER,
    DECODED,
    GOLD_AGGREGATES,
    SILVER,
    TIMED_EVENTS,
    closed_windows,
    gold,
    assign_windows,
    windows,
)
from adstrata.plans.messages_sql import LENIENTLY_DECODED
from adstrata.plans.silver_sql import TYPED_EVENTS

_ALL_REVENUE = (
    "coalesce(sum(total_revenue) FILTER (NOT isnan(total_revenue)), 0) AS all_revenue"
)
_REVENUE_TEXT = """if(isnan(all_revenue), '$NaN',
    replace(printf('$%.2f', all_revenue), 'inf', 'Infinity')) AS all_revenue_text"""
_ALL_EVENTS = "coalesce(sum(total_events), 0)::BIGINT AS all_events"
_GOLD_NAN_AS_NULL = """(
    SELECT user_id, if(isnan(total_revenue), NULL, total_revenue) AS total_revenue, total_events
    FROM gold_snapshot)"""

GOLD_FROM_EVENTS = gold(windows(TYPED_EVENTS, 60))

GOLD_FROM_SILVER = gold("silver_history")

GOLD_FROM_TOPIC = gold(closed_windows(DECODED, 60, 60))

_FILTERS_BY_RUN = (
    "false",
    "window_end <= '2026-03-02 22:00:00Z'",
    "window_end <= '2026-03-02 23:00:00Z'",
    "true",
)

SUMMARIES_BY_RUN = " UNION ALL ".join(
    f"""SELECT {run_no} AS run_no, count(*) > 0 AS has_data, count(*) AS users,
               {_ALL_REVENUE}, {_ALL_EVENTS}
        FROM ({gold(f"{SILVER} WHERE {run_filter}")})"""
    for run_no, run_filter in enumerate(_FILTERS_BY_RUN)
)

INCREMENTAL_GOLD = f"""
SELECT user_id, {GOLD_AGGREGATES},
       max(CASE WHEN window_end < '2026-02-16 00:00:00Z' THEN 1
                WHEN window_end < '2026-03-01 00:00:00Z' THEN 2 ELSE 3 END) AS last_run
FROM {SILVER} GROUP BY user_id"""

MERGED_GOLD = f"""
SELECT coalesce(fresh.user_id, published.user_id) AS user_id,
       if(fresh.total_events IS NULL, published.total_revenue, fresh.total_revenue)
           AS total_revenue,
       coalesce(fresh.total_events, published.total_events) AS total_events,
       CASE WHEN fresh.total_events IS NULL THEN 'kept'
            WHEN published.total_events IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       published.total_revenue AS old_revenue, published.total_events AS old_events
FROM ({GOLD_FROM_SILVER}) AS fresh
FULL JOIN (SELECT DISTINCT * FROM gold_snapshot) AS published
  ON fresh.user_id IS NOT DISTINCT FROM published.user_id"""

_AS_RECEIVED = (
    f"(SELECT try_cast(user_id AS INTEGER) AS user_id, value, us FROM {TIMED_EVENTS})"
)

SUMMARY_FROM_EVENTS = f"""
WITH silver AS {closed_windows(_AS_RECEIVED, 300, 600)}
SELECT (SELECT count(*) FROM ad_events) AS messages, (SELECT count(*) FROM silver) AS silver_rows,
       count(*) AS users, {_ALL_REVENUE}, {_REVENUE_TEXT}, {_ALL_EVENTS}
FROM ({gold("silver")})"""

_EVENTS_WITH_ROUND = """(
    SELECT try_cast(user_id AS INTEGER) AS user_id, epoch_us(event_time) AS us,
           1 + (received_at >= '2026-03-09')::INT + (received_at >= '2026-03-16')::INT AS arrived
    FROM ad_events)"""

TOTALS_BY_ROUND = f"""
WITH events AS {_EVENTS_WITH_ROUND},
rounds AS (
    SELECT round_no, count(arrived) AS messages, max(us) - 600000000 AS watermark
    FROM (VALUES (1), (2), (3)) AS numbers(round_no) LEFT JOIN events ON arrived <= round_no
    GROUP BY round_no),
counted AS (
    SELECT DISTINCT user_id, end_us
    FROM {assign_windows("events", 300)} LEFT JOIN rounds ON round_no = arrived - 1
    WHERE watermark IS NULL OR end_us > watermark),
stored AS (
    SELECT round_no, messages, count(end_us) AS silver_rows,
           count(DISTINCT [user_id]) FILTER (end_us IS NOT NULL) AS users
    FROM rounds LEFT JOIN counted ON end_us <= watermark GROUP BY ALL)
SELECT round_no, 'publish' AS job, messages AS rows_read, messages AS rows_written FROM stored
UNION ALL SELECT round_no, 'silver', messages, silver_rows FROM stored
UNION ALL SELECT round_no, 'gold', (sum(silver_rows) OVER (ORDER BY round_no))::BIGINT,
                 (sum(users) OVER (ORDER BY round_no))::BIGINT FROM stored"""

RESTATED_GOLD = f"""
WITH judged AS (
    SELECT *, coalesce(user_id IS NOT NULL AND isfinite(value)
                       AND us <= epoch_us(broker_time) + 600000000, false) AS accepted
    FROM {LENIENTLY_DECODED}),
events AS (SELECT DISTINCT user_id, value, us FROM judged WHERE accepted),
restated AS ({gold(windows("events", 60))})
SELECT judged.user_id, count(*) AS messages, count(*) FILTER (NOT accepted) AS rejected_messages,
       count(*) FILTER (accepted) - coalesce(any_value(total_events), 0) AS resent_messages,
       coalesce(any_value(total_events), 0) AS total_events,
       any_value(total_revenue) AS total_revenue
FROM judged LEFT JOIN restated ON judged.user_id IS NOT DISTINCT FROM restated.user_id
GROUP BY judged.user_id"""

RANKING_WITH_SUMMARY = f"""
SELECT * EXCLUDE (all_events), {_REVENUE_TEXT}, all_events
FROM (
    SELECT row_number() OVER (ORDER BY {REVENUE_SORT_ORDER}) AS position, *,
           coalesce(sum(total_revenue) OVER (), 0) AS all_revenue,
           (sum(total_events) OVER ())::BIGINT AS all_events
    FROM {_GOLD_NAN_AS_NULL})"""

SUMMARY_TOTALS = f"""
SELECT count(*) > 0 AS has_data, count(*) AS users, {_ALL_REVENUE}, {_REVENUE_TEXT}, {_ALL_EVENTS}
FROM gold_snapshot"""

REVENUE_SERIES = f"SELECT user_id, total_revenue FROM {_GOLD_NAN_AS_NULL} ORDER BY {REVENUE_SORT_ORDER}"

TOP_USERS = f"""
SELECT row_number() OVER (ORDER BY {REVENUE_SORT_ORDER})::INT AS position, user_id, total_revenue
FROM (SELECT DISTINCT * FROM {_GOLD_NAN_AS_NULL}) QUALIFY position <= 20"""

REVENUE_DECILES = f"""
WITH ranked AS (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY {REVENUE_SORT_ORDER}) - 1) // count(*) OVER () AS decile
    FROM (SELECT DISTINCT * FROM gold_snapshot WHERE isfinite(total_revenue)))
SELECT decile::INT AS decile, count(*) AS users, sum(total_revenue) AS revenue,
       sum(total_events)::BIGINT AS events, min(total_revenue) AS min_revenue,
       sum(revenue) OVER (ORDER BY decile) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM ranked GROUP BY ranked.decile"""
