"""Restatement job that rebuilds silver and gold by reprocessing an entire topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from adstrata.jobs.gold import refresh_gold
from adstrata.operators.codec import decode_leniently
from adstrata.operators.joins import join_null_safe
from adstrata.operators.message_checks import with_rejection_reason
from adstrata.operators.windows import DEFAULT, Windowing, distinct_window_metrics
from adstrata.schemas import MESSAGE_COLUMNS, RAW_COLUMNS
from adstrata.sources.layers import read_gold
from adstrata.sources.replacing import replace_folder
from adstrata.sources.scratch import materialize


@dataclass(frozen=True)
class RestatementPaths:
    """Paths overwritten by a restatement. ``silver`` must not be the streaming job's output."""

    rejects: str
    silver: str
    gold: str


def restate(
    messages: DataFrame, paths: RestatementPaths, windowing: Windowing = DEFAULT
) -> DataFrame:
    """Rebuild silver and gold, and return a per-user reconciliation of message counts.

    Unlike the streaming job, this repairs malformed messages where possible, rejects the rest with
    a reason, deduplicates resent events and includes late events. Messages are decoded once. Gold
    is built from the persisted silver, and each path keeps its old data until its write completes.
    """
    is_rejected = isnotnull("reason")
    raw_if_rejected = {name: when(is_rejected, col(name)) for name in RAW_COLUMNS}
    validated_df = materialize(
        with_rejection_reason(decode_leniently(messages)).withColumns(raw_if_rejected)
    )
    replace_folder(
        validated_df.filter(is_rejected).select(*MESSAGE_COLUMNS, "reason"),
        paths.rejects,
    )
    replace_folder(
        distinct_window_metrics(validated_df.filter(~is_rejected), windowing),
        paths.silver,
    )
    refresh_gold(messages.sparkSession, paths.silver, paths.gold)

    message_counts = validated_df.groupBy("user_id").agg(
        count("*").alias("messages"), count("reason").alias("rejected_messages")
    )
    gold = read_gold(messages.sparkSession, paths.gold)
    total_events = coalesce("total_events", lit(0))
    return join_null_safe(message_counts, gold, ["user_id"], "left").select(
        *message_counts.columns,
        (col("messages") - col("rejected_messages") - total_events).alias(
            "resent_messages"
        ),
        total_events.alias("total_events"),
        "total_revenue",
    )
