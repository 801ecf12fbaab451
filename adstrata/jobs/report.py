"""Reporting job that builds dashboard views from the gold layer."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from adstrata.operators.report import headline, rank_users, with_summary_totals
from adstrata.sources.layers import read_gold

NO_DATA = "No data yet."


class ReportError(RuntimeError):
    """Raised when gold is missing or unreadable. An empty table is not an error."""


@dataclass(frozen=True)
class Report:
    """A snapshot of gold. All views stay consistent even if gold is refreshed."""

    ranking: DataFrame

    def summary(self) -> str:
        """Format the summary totals as text."""
        totals = headline(self.ranking).first()
        if not totals.has_data:
            return NO_DATA
        revenue = totals.all_revenue_text
        return f"Revenue {revenue}, {totals.all_events} events, {totals.users} users"

    def table(self) -> DataFrame:
        """Return every gold row with its rank and the summary totals."""
        return with_summary_totals(self.ranking)

    def series(self) -> DataFrame:
        """Return ``user_id`` and ``total_revenue`` in rank order for charting."""
        return self.ranking.orderBy("position").select("user_id", "total_revenue")


def build_report(
    spark: SparkSession, path: str | None = None, table: str | None = None
) -> Report:
    """Read gold from a path or catalog table and rank its users."""
    try:
        return Report(rank_users(read_gold(spark, path, table)))
    except (PySparkException, Py4JJavaError) as error:
        raise ReportError(f"could not read gold from {path or table}") from error
