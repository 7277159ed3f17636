"""Buffer streaming input so that jobs process complete deliveries, regardless of micro-batch boundaries.

A large delivery spans many files and has no end marker. Rows with the highest ``batch_no`` are
therefore buffered in the store until a higher number arrives or the stream is drained.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellflow.operators.tally import union_by_name
from dwellflow.sources.scratch import ScratchFolder
from dwellflow.sources.store import Store, Table
from dwellflow.streaming.runner import ApplyBatch

logger = logging.getLogger(__name__)


def buffer_until_complete(
    apply: ApplyBatch, held_back: Table, land_whole: bool = False
) -> ApplyBatch:
    """Wrap ``apply`` so that it receives each delivery once and in full, with the columns of the buffer ``held_back``.

    Set ``land_whole`` if the producer moves each delivery in atomically as one directory; nothing is then buffered.
    Rows of an already closed delivery are applied on arrival and counted as ``out_of_order_rows``.
    """
    return partial(
        _apply_complete_deliveries,
        apply=apply,
        held_back=held_back,
        land_whole=land_whole,
    )


def drain(
    spark: SparkSession,
    location: str,
    job_name: str,
    apply: ApplyBatch,
    held_back: Table,
    publish_remaining: Callable[[Store], None] | None = None,
) -> None:
    """Permanently finalize a stopped stream: flush its buffered delivery and publish any remaining output."""
    store = Store(spark, location)
    if store.settings is None:
        return
    if store.settings["job"] != job_name:
        raise ValueError(
            f"{location} belongs to {store.settings['job']}, not {job_name}"
        )
    if store.progress.get("drained"):
        return
    if store.partitions(held_back):
        with ScratchFolder(spark, "drain") as scratch:
            apply(store.take(held_back), store, scratch)
    if publish_remaining:
        publish_remaining(store)
    store.commit(drained=True)


def _apply_complete_deliveries(
    batch_df: DataFrame,
    store: Store,
    scratch: ScratchFolder,
    apply: ApplyBatch,
    held_back: Table,
    land_whole: bool,
) -> None:
    progress = store.progress
    batch_no = F.col("batch_no")
    if progress.get("drained"):
        raise RuntimeError(
            "this stream has been drained; start a new one in another location"
        )
    df = batch_df.select(*held_back.columns)
    prev_first_open = progress.get("first_open_delivery")
    min_batch_no, max_batch_no, out_of_order_count = df.agg(
        F.min(batch_no), F.max(batch_no), F.count_if(batch_no < F.lit(prev_first_open))
    ).first()
    if max_batch_no is None:
        return
    if out_of_order_count:
        progress["out_of_order_rows"] = (
            progress.get("out_of_order_rows", 0) + out_of_order_count
        )
        logger.warning(
            "%d rows belong to deliveries that were already closed", out_of_order_count
        )

    first_open = (
        max_batch_no + land_whole
        if prev_first_open is None
        else max(max_batch_no + land_whole, prev_first_open)
    )
    progress["first_open_delivery"] = first_open
    closed_dfs = [df.filter(batch_no < first_open)] if min_batch_no < first_open else []
    if first_open != prev_first_open and store.partitions(held_back):
        closed_dfs.append(store.take(held_back))
    if closed_dfs:
        apply(union_by_name(*closed_dfs), store, scratch)
    if max_batch_no == first_open:
        store.write(held_back, df.filter(batch_no == first_open))
