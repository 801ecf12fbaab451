"""Event-time metrics for ad events on Spark: JSON topic to silver windows to per-user gold metrics."""

__version__ = "0.1.0"
