"""Exact distinct device counts per time bucket, computed with bitmasks.

A device that stays is present in many consecutive buckets. Before the shuffle, these are encoded as
one 64-bit mask per *page* of 64 buckets, so a stay shuffles one row per page instead of one per bucket.
Masks are grouped by device and page, which avoids skew from both high-volume devices and crowded buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import floor_to
from dwellflow.functions.columns import integer_divide

BUCKETS_PER_PAGE = 64


def build_bucket_masks(
    df: DataFrame,
    first_bucket: Column,
    step: int,
    origin: int = 0,
    **last_buckets: Column,
) -> DataFrame:
    """Encode rows as (mac, page, ...) bitmasks over buckets of ``step`` seconds, aligned to ``origin``.

    ``last_buckets`` maps each mask name to its last bucket. Each row sets the bits from ``first_bucket``
    through that bucket, which must not be earlier. Buckets are identified by their start time, and
    ``page`` is the start time of a mask's first bucket.
    """
    page = F.col("page")
    page_length = BUCKETS_PER_PAGE * step
    pages = F.sequence(
        floor_to(first_bucket, page_length, origin),
        F.greatest(first_bucket, *last_buckets.values()),
        F.lit(page_length),
    )

    def build_mask(last_bucket: Column) -> Column:
        low_bit = F.greatest(integer_divide(first_bucket - page, step), F.lit(0))
        high_bit = F.least(
            integer_divide(last_bucket - page, step), F.lit(BUCKETS_PER_PAGE - 1)
        )
        return F.when(
            last_bucket >= page, _bit_range_mask(low_bit, high_bit)
        ).otherwise(0)

    masks = (
        build_mask(last_bucket).alias(name)
        for name, last_bucket in last_buckets.items()
    )
    return df.withColumn("page", F.explode(pages)).select("mac", "page", *masks)


def merge_masks(masks: DataFrame) -> DataFrame:
    """Reduce the output of ``build_bucket_masks`` to one row per device and page with a bitwise OR."""
    return masks.groupBy("mac", "page").agg(
        *(F.bit_or(name).alias(name) for name in _mask_columns(masks))
    )


def count_devices_per_bucket(masks: DataFrame, step: int) -> DataFrame:
    """Return (time, ...) with a distinct device count per mask column, for each bucket that has any bit set."""
    bit_flags = {
        name: F.bit_get(name, "position") == 1 for name in _mask_columns(masks)
    }
    return (
        merge_masks(masks)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS_PER_PAGE - 1)))
        )
        .filter(F.greatest(F.lit(False), *bit_flags.values()))
        .groupBy((F.col("page") + F.col("position").cast("long") * step).alias("time"))
        .agg(*(F.count_if(is_set).alias(name) for name, is_set in bit_flags.items()))
    )


def _mask_columns(masks: DataFrame) -> list[str]:
    return [name for name in masks.columns if name not in ("mac", "page")]


def _bit_range_mask(low_bit: Column, high_bit: Column) -> Column:
    all_bits = F.lit(-1).cast("long")
    lower_bound_mask = F.call_function("shiftleft", all_bits, low_bit.cast("int"))
    upper_bound_mask = F.call_function(
        "shiftrightunsigned", all_bits, (BUCKETS_PER_PAGE - 1 - high_bit).cast("int")
    )
    return lower_bound_mask.bitwiseAND(upper_bound_mask)
