"""The order-dependent sessionization step of visit extraction, run on Arrow batches inside Spark tasks.

Whether a gap of between one and two slots ends a visit depends on when that visit started, which in
turn depends on the preceding gaps. Window functions cannot express this, so it is implemented as a fold.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPAN_COLUMNS = ["mac", "first_time", "last_time", "second_num"]
SESSIONIZED_SCHEMA = (
    "mac string, first_time long, last_time long, second_num long, "
    "is_first boolean, is_open boolean, slot_size int"
)


def fold_spans(
    batches: Iterable[pa.RecordBatch], slots: Sequence[int], keep_open: bool
) -> Iterator[pa.RecordBatch]:
    """Merge spans, sorted by (mac, first_time), into one span per visit, for each slot size.

    Only the latest visit is buffered between batches, so memory use does not depend on
    the length of a device's history.
    """
    pending_by_slot: dict[int, pa.RecordBatch] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        for slot in slots:
            visits = _merge_spans(pending_by_slot.get(slot), batch, slot)
            pending_by_slot[slot] = visits.slice(visits.num_rows - 1)
            finalized = visits.slice(0, visits.num_rows - 1)
            yield (
                finalized
                if keep_open
                else finalized.filter(pc.invert(finalized["is_open"]))
            )
    if keep_open:
        yield from pending_by_slot.values()


def _merge_spans(
    held_back: pa.RecordBatch | None, spans: pa.RecordBatch, slot: int
) -> pa.RecordBatch:
    begins_with_first_visit = True
    if held_back is not None:
        begins_with_first_visit = held_back["is_first"][0].as_py()
        spans = pa.concat_batches(
            [held_back.select(SPAN_COLUMNS).cast(spans.schema), spans]
        )
    mac = spans["mac"]
    first_times, last_times, second_counts = (
        spans[name].to_numpy() for name in SPAN_COLUMNS[1:]
    )
    is_new_device = np.append(
        True, pc.not_equal(mac[1:], mac[:-1]).to_numpy(zero_copy_only=False)
    )
    max_last_times = _segmented_running_max(last_times, is_new_device)
    starts = np.flatnonzero(
        _flag_visit_starts(first_times, max_last_times, is_new_device, slot)
    )
    ends = np.append(starts[1:], len(first_times)) - 1
    return pa.record_batch(
        {
            "mac": mac.take(starts),
            "first_time": first_times[starts],
            "last_time": max_last_times[ends],
            "second_num": np.add.reduceat(second_counts, starts),
            "is_first": np.append(begins_with_first_visit, is_new_device[starts[1:]]),
            "is_open": np.append(is_new_device[starts[1:]], True),
            "slot_size": np.full(len(starts), slot, np.int32),
        }
    )


def _segmented_running_max(
    values: np.ndarray, is_segment_start: np.ndarray
) -> np.ndarray:
    """Return the running maximum, resetting wherever ``is_segment_start`` is true."""
    if np.all(is_segment_start[1:] | (values[1:] >= values[:-1])):
        return values
    order = np.lexsort((values, np.cumsum(is_segment_start)))
    return values[order][np.maximum.accumulate(np.argsort(order))]


def _flag_visit_starts(
    first_times: np.ndarray,
    max_last_times: np.ndarray,
    is_new_device: np.ndarray,
    slot: int,
) -> np.ndarray:
    """Flag the spans that start a visit. Only gaps of between one and two slots are processed sequentially."""
    previous_ends = np.roll(max_last_times, 1)
    # Viewed as unsigned, the difference is correct even for times at opposite ends of the 64-bit range.
    gap = (first_times - np.minimum(previous_ends, first_times)).view(np.uint64)
    is_start = is_new_device | (gap >= 2 * slot)
    ambiguous_rows = np.flatnonzero(~is_start & (gap > slot))
    known_start_rows = np.maximum.accumulate(
        np.where(is_start, np.arange(len(first_times)), 0)
    )[ambiguous_rows]
    columns = (
        ambiguous_rows,
        previous_ends[ambiguous_rows],
        first_times[ambiguous_rows],
        known_start_rows,
        first_times[known_start_rows],
    )
    start_row, in_time = -1, 0
    for row, gap_start, gap_end, known_start_row, known_start_time in zip(
        *(column.tolist() for column in columns)
    ):
        if known_start_row > start_row:
            start_row = known_start_row
            in_time = known_start_time
        slot_end = gap_start + (in_time - gap_start) % slot
        if gap_end > slot_end + slot:
            is_start[row], start_row, in_time = True, row, gap_end
    return is_start
