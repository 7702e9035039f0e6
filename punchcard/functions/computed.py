"""Columns that are worked out once per row, however many later steps read them.

Spark moves a filter below the columns it reads and puts their expressions in
its place. Where such a column holds regular expressions, each later filter
and column repeats them, and their number multiplies from step to step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new ``columns`` that later filters read as values; filters do not move below the one-row ``inline``."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
