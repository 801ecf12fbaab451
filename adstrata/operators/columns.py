"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row.

    Predicate pushdown inlines a plain projection into each downstream filter, which would reparse
    a payload or timestamp for every condition. The ``inline`` generator acts as a pushdown barrier.
    """
    with_struct = df.withColumn("_struct", struct)
    return with_struct.select("*", inline(array("_struct"))).drop("_struct")
