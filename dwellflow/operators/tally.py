"""Union helpers for combining counts from multiple branches of a query plan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from dwellflow.functions.columns import total


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum every non-key column by ``keys``, defaulting to 0 when there are no values.

    This replaces a chain of outer joins with a single shuffle. Pass a DataFrame with only the key
    columns to guarantee that its keys appear in the result.
    """
    union_df = union_by_name(*dfs)
    return union_df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in union_df.columns if name not in keys)
    )
