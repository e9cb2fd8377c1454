"""Helpers for operators that consist of column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later steps use them.

    Spark otherwise may copy an expression into every place that uses it, even into a lambda
    that runs for each element of an array.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
