"""Join helpers that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from dwellflow.functions.columns import total
from dwellflow.sources.location import Location
from dwellflow.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    rows: DataFrame,
    folder: Location | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Materialize the typically small side of a join and broadcast it if its estimated size fits ``limit_bytes``.

    Broadcasting avoids shuffling the large side. Above the limit, the join falls back to a sort-merge
    join, where adaptive query execution (AQE) splits hot keys.
    """
    return broadcast_if_small_with_metrics(rows, folder, limit_bytes)[0]


def broadcast_if_small_with_metrics(
    rows: DataFrame,
    folder: Location | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    **metric_exprs: Column,
) -> tuple[DataFrame, dict]:
    """Like ``broadcast_if_small``, but also return aggregate metrics collected in the same pass."""
    estimated_bytes = total(sum(map(_estimate_field_bytes, rows.schema)))
    materialized, metrics = materialize_with_metrics(
        rows, folder, bytes=estimated_bytes, **metric_exprs
    )
    return (
        F.broadcast(materialized)
        if metrics["bytes"] <= limit_bytes
        else materialized.hint("merge")
    ), metrics


def join_back(
    rows: DataFrame, summaries: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``summaries``, an aggregate with one row per ``key``.

    AQE only splits a hot key if both sides come directly from the join's own shuffle. The join would
    otherwise reuse the aggregate's partitioning, so the aggregate is rebalanced first.
    """
    return rows.join(summaries.hint("rebalance"), key, how)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return F.lit(8)
    raise TypeError(f"cannot tell the size of {field.name}, which is {field.dataType}")
