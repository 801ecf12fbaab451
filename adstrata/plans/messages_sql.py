"""Expected results of the message plans, expressed in DuckDB SQL."""

from adstrata.plans.common_sql import DECODED, JSON_OBJECTS, parse_timestamp

DECODED_EVENTS = f"""
SELECT partition_id, msg_offset, user_id, value, us AS event_time_us FROM {DECODED}"""

ARCHIVED_EVENTS = f"""
SELECT partition_id, msg_offset, broker_time::DATE AS arrival_date, user_id, value,
       us AS event_time_us
FROM {DECODED}"""

EXPORT_WITH_TIMES = f"""
SELECT user_id, value, time_text, {parse_timestamp("time_text")} AS event_time
FROM backfill_events"""

QUARANTINED_MESSAGES = f"""
SELECT partition_id, msg_offset, broker_time,
       CASE WHEN user_id IS NULL AND value IS NULL AND us IS NULL THEN 'undecodable'
            WHEN us IS NULL THEN 'no_time'
            WHEN us > epoch_us(broker_time) + 600000000 THEN 'future_time'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason,
       octet_length(payload) AS payload_bytes
FROM {DECODED} WHERE reason IS NOT NULL"""

HOURLY_QUALITY = f"""
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) - count(user_id) AS null_user,
       count(*) - count(value) AS null_value,
       count(*) - count(us) AS null_time,
       count(*) FILTER (user_id IS NULL AND value IS NULL AND us IS NULL) AS undecodable,
       count(*) FILTER (NOT isfinite(value)) AS nonfinite_value
FROM {DECODED} GROUP BY ALL"""

PAYLOAD_FIELD_USAGE = f"""
SELECT f.key AS field,
       CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN f.type = 'VARCHAR' THEN 'string' ELSE lower(f.type) END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       f.key IN ('user_id', 'value', 'timestamp') AS declared
FROM {JSON_OBJECTS}, json_each(doc) AS f WHERE encode(doc) = payload GROUP BY ALL"""

_STRICT_AND_LENIENT_CTES = rf"""
WITH strict AS {DECODED},
fields AS (
    SELECT partition_id, msg_offset, lower(f.key) AS name,
           {{'type': f.type, 'text': f.value ->> '$'}} AS f
    FROM strict, json_each(doc) AS f WHERE regexp_full_match(f.key, '[A-Za-z_]+')
    QUALIFY row_number() OVER (
        PARTITION BY partition_id, msg_offset, name ORDER BY f.key <> name, f.id) = 1),
picked AS (
    SELECT partition_id, msg_offset,
           any_value(f) FILTER (name = 'user_id') AS u,
           any_value(f) FILTER (name = 'value') AS v,
           any_value(f) FILTER (name = 'timestamp') AS t
    FROM fields GROUP BY ALL),
lenient AS (
    SELECT partition_id, msg_offset,
        CASE WHEN regexp_full_match(u.text, '-?(0|[1-9]\d*)')
             THEN try_cast(u.text AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(v.text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')
             THEN try_cast(v.text AS DOUBLE) END AS value,
        CASE WHEN t.type = 'VARCHAR' THEN epoch_us({parse_timestamp("t.text")})
             ELSE try(round(t.text::DECIMAL(29, 12)
                 * if(t.text::DECIMAL(29, 12) >= 100000000000, 1000, 1000000))::BIGINT)
             END AS event_time_us
    FROM picked)"""

LENIENTLY_DECODED = f"""({_STRICT_AND_LENIENT_CTES}
    SELECT broker_time, user_id, value, event_time_us AS us
    FROM topic_messages LEFT JOIN lenient USING (partition_id, msg_offset))"""

REPAIRED_EVENTS = f"""{_STRICT_AND_LENIENT_CTES}
SELECT lenient.* FROM lenient JOIN strict USING (partition_id, msg_offset)
WHERE lenient.user_id IS DISTINCT FROM strict.user_id
   OR lenient.value IS DISTINCT FROM strict.value OR event_time_us IS DISTINCT FROM us"""

RECOVERED_EVENTS = f"""
SELECT repaired.*
FROM ({REPAIRED_EVENTS}) AS repaired JOIN ({QUARANTINED_MESSAGES}) USING (partition_id, msg_offset)
WHERE user_id IS NOT NULL AND isfinite(value)
  AND event_time_us <= epoch_us(broker_time) + 600000000"""

OFFSET_AUDIT = """
SELECT partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gaps, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (backward) AS time_reversals,
       count(*) / (SELECT count(*) FROM topic_messages) AS share
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
           broker_time < lag(broker_time) OVER in_order AS backward
    FROM topic_messages WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset))
GROUP BY partition_id"""
