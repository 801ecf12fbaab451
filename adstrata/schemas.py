"""Spark DDL schemas and column names for each layer."""

WINDOW = "struct<start: timestamp, end: timestamp>"

MESSAGES = "msg_offset bigint, partition_id bigint, broker_time timestamp, msg_key binary, payload binary"
EVENTS = "user_id bigint, value double, event_time timestamp, received_at timestamp"
EXPORTED_EVENTS = "user_id bigint, value double, time_text string"
SILVER = f"window {WINDOW}, user_id bigint, avg_value double, event_count bigint"
GOLD = "user_id bigint, total_revenue double, total_events bigint"

MESSAGE_COLUMNS = ("msg_offset", "partition_id", "broker_time", "msg_key", "payload")
RAW_COLUMNS = ("msg_key", "payload")
EVENT_COLUMNS = ("user_id", "value", "event_time")
SILVER_KEY = ("window", "user_id")
SILVER_COLUMNS = ("window", "user_id", "avg_value", "event_count")
GOLD_COLUMNS = ("user_id", "total_revenue", "total_events")

BATCH_COLUMN = "batch_id"
