"""Null-safe equi-joins with skew handling for hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from adstrata.sources.scratch import materialize

# Hot keys are detected by sampling. A key at the per-task row limit yields about this many rows.
_SAMPLED_ROWS_PER_TASK = 1_000


@dataclass(frozen=True)
class JoinLimits:
    """Maximum rows to broadcast, and maximum rows per join key in a single task."""

    broadcast_rows: int = 1_000_000
    rows_per_task: int = 5_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null join keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


class LookupTable:
    """A narrow lookup table with few rows per key, for joining to arbitrarily skewed facts.

    The table is materialized once and counted. A small table is broadcast to avoid shuffling the
    facts. For a large table, only the matching rows are broadcast if the facts have few distinct
    keys, as in a streaming micro-batch. Otherwise, each hot key is salted across enough tasks.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], limits: JoinLimits = JoinLimits()
    ):
        self.table = materialize(table)
        self.rows = self.table.count()
        self._keys = list(keys)
        self._limits = limits

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        return self._prepare(facts)(how)

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the facts into matched and unmatched rows."""
        join = self._prepare(facts)
        return join("left_semi"), join("left_anti")

    def _prepare(self, facts: DataFrame) -> Callable[[str], DataFrame]:
        """Choose a join strategy and return a function that applies it for a given join type."""
        broadcast_side = (
            self.table
            if self.rows <= self._limits.broadcast_rows
            else self._few_needed(facts)
        )
        if broadcast_side is not None:
            return lambda how: join_null_safe(
                facts, broadcast(broadcast_side), self._keys, how
            )
        salted_inputs = self._salted(facts)
        return lambda how: join_null_safe(
            *salted_inputs, [*self._keys, "_salt"], how
        ).drop("_salt")

    def _few_needed(self, facts: DataFrame) -> DataFrame | None:
        """Return the lookup rows matching the fact keys, or None if too many to broadcast.

        An approximate distinct count rules out high-cardinality facts without shuffling them.
        Anything that is broadcast is counted exactly first.
        """
        limit = self._limits.broadcast_rows
        if (
            facts.select(approx_count_distinct(xxhash64(*self._keys))).first()[0]
            > limit
        ):
            return None
        fact_keys = materialize(facts.select(*self._keys).distinct())
        if fact_keys.count() > limit:
            return None
        matched = materialize(
            join_null_safe(self.table, broadcast(fact_keys), self._keys, "left_semi")
        )
        return matched if matched.count() <= limit else None

    def _salted(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add a ``_salt`` to each fact, and replicate each lookup row for every salt of its key."""
        hot_keys = broadcast(self._hot_keys(facts))
        num_salts = coalesce("_salts", lit(1))
        # Salting by input partition spreads even identical rows and is deterministic on retry.
        salted_facts = join_null_safe(facts, hot_keys, self._keys, "left").select(
            *facts.columns, pmod(spark_partition_id(), num_salts).alias("_salt")
        )
        salted_table = join_null_safe(self.table, hot_keys, self._keys, "left").select(
            *self.table.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
        return salted_facts, salted_table

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the keys that need multiple tasks, with the task count as ``_salts``.

        Sampling and the row limit only affect load balancing: all other keys are joined unsalted.
        """
        sample_fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / self._limits.rows_per_task)
        num_salts = ceil(
            count("*") / (sample_fraction * self._limits.rows_per_task)
        ).cast("int")
        return materialize(
            facts.sample(sample_fraction, seed=0)
            .groupBy(*self._keys)
            .agg(num_salts.alias("_salts"))
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(self._limits.broadcast_rows)
        )
