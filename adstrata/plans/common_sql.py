"""DuckDB SQL fragments shared by the plans' reference queries.

The queries favour simplicity over scalability: they use the self-joins and global sorts that the
Spark code avoids, which makes them an independent check. The session time zone must be UTC.
"""

from __future__ import annotations

SILVER_AGGREGATES = "avg(value) AS avg_value, count(*) AS event_count"
GOLD_AGGREGATES = (
    "avg(avg_value) AS total_revenue, sum(event_count)::BIGINT AS total_events"
)
REVENUE_SORT_ORDER = "total_revenue DESC NULLS LAST, user_id NULLS LAST"

TIMED_EVENTS = (
    "(SELECT *, epoch_us(event_time) AS us FROM ad_events WHERE event_time IS NOT NULL)"
)
IDENTIFIED_EVENTS = f"(SELECT * FROM {TIMED_EVENTS} WHERE user_id IS NOT NULL)"

SILVER = """(
    SELECT time_window.start AS window_start, time_window."end" AS window_end,
           user_id, avg_value, event_count
    FROM silver_history)"""
BOUNDED_SILVER = f"""(
    SELECT * FROM {SILVER} WHERE window_start IS NOT NULL AND window_end IS NOT NULL)"""


def parse_timestamp(text: str) -> str:
    """Build SQL that parses an ISO date with optional time and zone, yielding null if invalid."""
    trimmed = rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"
    time_pattern = (
        r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?"
    )
    return rf"""CASE WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d([T ]{time_pattern})?')
        THEN try_cast({trimmed} AS TIMESTAMPTZ) END"""


JSON_OBJECTS = r"""(
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body END AS doc
    FROM (SELECT *, decode(payload, 'replace') AS body FROM topic_messages))"""

DECODED = f"""(
    SELECT *,
        CASE WHEN json_type(doc, 'user_id') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc ->> 'user_id' AS INTEGER) END AS user_id,
        CASE WHEN json_type(doc, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR (doc ->> 'value') IN ('NaN', 'Infinity', '-Infinity')
             THEN try_cast(doc ->> 'value' AS DOUBLE) END AS value,
        CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
             THEN try((doc ->> 'timestamp')::BIGINT * 1000000)
             ELSE epoch_us({parse_timestamp("doc ->> 'timestamp'")}) END AS us
    FROM {JSON_OBJECTS})"""


def floor_us(seconds: int | str) -> str:
    """Build SQL that floors the epoch microseconds ``us`` to the epoch-aligned window start."""
    size_us = f"({seconds}::BIGINT * 1000000)"
    return f"(us - (us % {size_us} + {size_us}) % {size_us})"


def micros_to_timestamp(micros: str) -> str:
    """Build SQL that converts epoch microseconds to a timestamp."""
    return f"make_timestamptz({micros})"


def watermark(events: str, delay: int, predicate: str = "true") -> str:
    """Build SQL for the max event time of rows matching ``predicate``, minus ``delay`` seconds."""
    return f"(SELECT max(us) - {delay * 1_000_000} FROM {events} WHERE {predicate})"


def assign_windows(events: str, size: int) -> str:
    """Build SQL that adds window bounds to events, dropping those without a timestamp."""
    start = floor_us(size)
    return f"""(SELECT *, {start} AS start_us, {start} + {size * 1_000_000} AS end_us
        FROM {events} WHERE us IS NOT NULL)"""


def assign_runs(events: str, size: int, delay: int, first_run: str) -> str:
    """Build SQL that tags windowed events with ``run_no``, and as ``late`` if run 2 drops them."""
    return f"""(
        SELECT *, CASE WHEN {first_run} THEN 1 ELSE 2 END AS run_no,
               run_no = 2
                   AND coalesce(end_us <= {watermark(events, delay, first_run)}, false) AS late
        FROM {assign_windows(events, size)})"""


def windows(events: str, size: int) -> str:
    """Build SQL that aggregates all events into silver."""
    return f"""(SELECT start_us, end_us, user_id, {SILVER_AGGREGATES}
        FROM {assign_windows(events, size)} GROUP BY ALL)"""


def closed_windows(events: str, size: int, delay: int, first_run: str = "true") -> str:
    """Silver as a stream writes it, when it is restarted after the events of ``first_run``."""
    return f"""(
        SELECT start_us, end_us, user_id, {SILVER_AGGREGATES}
        FROM {assign_runs(events, size, delay, first_run)}
        WHERE NOT late AND end_us <= {watermark(events, delay)} GROUP BY ALL)"""


def with_bounds(silver: str) -> str:
    """Build a query that converts window bounds to timestamps."""
    return f"""SELECT {micros_to_timestamp("start_us")} AS window_start, {micros_to_timestamp("end_us")} AS window_end,
        * EXCLUDE (start_us, end_us) FROM {silver}"""


def gold(silver: str) -> str:
    """Build a query that rolls silver up to gold."""
    return f"SELECT user_id, {GOLD_AGGREGATES} FROM {silver} GROUP BY user_id"


def merge_into_silver(silver: str, events: str) -> str:
    """Build a query that aggregates new events into one-minute windows and merges them into silver."""
    return f"""
        WITH together AS (
            SELECT *, bool_or(is_new) OVER (PARTITION BY window_start, window_end, user_id) AS hit
            FROM (SELECT *, false AS is_new FROM {silver}
                  UNION ALL SELECT *, true FROM ({with_bounds(windows(events, 60))})))
        SELECT window_start, window_end, user_id, avg_value, event_count, 'kept' AS action
        FROM together WHERE NOT hit
        UNION ALL
        SELECT window_start, window_end, user_id,
               sum(avg_value * event_count)
                   / nullif(sum(event_count) FILTER (avg_value IS NOT NULL), 0),
               sum(event_count)::BIGINT, if(bool_and(is_new), 'inserted', 'updated')
        FROM together WHERE hit GROUP BY ALL"""
