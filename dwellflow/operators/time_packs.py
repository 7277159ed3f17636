"""A compact encoding of sighting times that reduces shuffle size, applied to Arrow batches inside Spark tasks.

A *pack* holds the distinct seconds at which one device was detected within one *page*, a fixed time range of 65,536
seconds. It stores the MAC address once plus two bytes per second, instead of repeating the address on every row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from dwellflow.operators.slot_fold import fold_spans

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACK_SCHEMA = "mac string, page long, sighting_num long, seconds binary"
SUMMARY_SCHEMA = (
    "mac string, first_time long, last_time long, sighting_num long, second_num long"
)

_PAGE_BITS, _SECOND = 16, np.dtype("<u2")
# Approximate chunk sizes for packing and unpacking. They bound task memory and do not affect the result.
_PACKED_BYTES, _UNPACKED_BYTES = 16 << 20, 1 << 20


def pack_sightings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode (mac, time) rows, in any order, as packs. May emit multiple packs per device and page."""
    for batch in _coalesce_batches(batches):
        macs = batch["mac"].dictionary_encode()
        time = batch["time"].to_numpy()
        device_ids = macs.indices.to_numpy()
        order = np.lexsort((time, device_ids))
        device_ids, time = device_ids[order], time[order]
        page = time >> _PAGE_BITS
        is_new_pack = _flag_changes(device_ids) | _flag_changes(page)
        starts = np.flatnonzero(is_new_pack)
        yield pa.record_batch(
            {
                "mac": macs.dictionary.take(device_ids[starts]),
                "page": page[starts],
                "sighting_num": np.diff(starts, append=len(time)),
                "seconds": _encode_seconds(np.cumsum(is_new_pack), time),
            }
        )


def summarise_devices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate packs, sorted by (mac, page), into one ``SUMMARY_SCHEMA`` row per device."""
    return _combine_across_batches(
        map(_summarize_pages, _merge_packs_by_page(batches)), _merge_summaries
    )


def fold_packs(
    batches: Iterable[pa.RecordBatch], slot: int
) -> Iterator[pa.RecordBatch]:
    """Sessionize packs, sorted by (mac, page), into one span per visit, including open visits."""
    return fold_spans(
        (_split_into_spans(packs, slot) for packs in _merge_packs_by_page(batches)),
        [slot],
        keep_open=True,
    )


def _merge_packs_by_page(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge packs, sorted by (mac, page), into one pack per device and page."""
    return _combine_across_batches(_split_batches(batches), _merge_packs)


def _combine_across_batches(
    batches: Iterable[pa.RecordBatch],
    combine: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine adjacent rows across batches, buffering only the last row, whose group may continue in the next batch."""
    pending = None
    for batch in batches:
        combined = combine(
            batch
            if pending is None
            else pa.concat_batches([pending.cast(batch.schema), batch])
        )
        pending = combined[-1:]
        if combined.num_rows > 1:
            yield combined[:-1]
    if pending is not None:
        yield pending


def _merge_packs(packs: pa.RecordBatch) -> pa.RecordBatch:
    is_new_pack = _flag_changes(packs["mac"]) | _flag_changes(packs["page"])
    starts = np.flatnonzero(is_new_pack)
    row_indices, time = _decode_seconds(packs)
    return pa.record_batch(
        {
            "mac": packs["mac"].take(starts),
            "page": packs["page"].take(starts),
            "sighting_num": np.add.reduceat(packs["sighting_num"].to_numpy(), starts),
            "seconds": _encode_seconds(np.cumsum(is_new_pack)[row_indices], time),
        }
    )


def _split_into_spans(packs: pa.RecordBatch, slot: int) -> pa.RecordBatch:
    """Split each pack into spans at gaps longer than one slot, since shorter gaps never end a visit."""
    row_indices, time = _decode_seconds(packs)
    starts, ends = _run_boundaries(
        _flag_changes(row_indices) | (np.diff(time, prepend=time[0]) > slot)
    )
    return pa.record_batch(
        {
            "mac": packs["mac"].take(row_indices[starts]),
            "first_time": time[starts],
            "last_time": time[ends],
            "second_num": ends - starts + 1,
        }
    )


def _summarize_pages(packs: pa.RecordBatch) -> pa.RecordBatch:
    row_indices, time = _decode_seconds(packs)
    starts, ends = _run_boundaries(_flag_changes(row_indices))
    return pa.record_batch(
        {
            "mac": packs["mac"],
            "first_time": time[starts],
            "last_time": time[ends],
            "sighting_num": packs["sighting_num"],
            "second_num": ends - starts + 1,
        }
    )


def _merge_summaries(summaries: pa.RecordBatch) -> pa.RecordBatch:
    starts, ends = _run_boundaries(_flag_changes(summaries["mac"]))
    return pa.record_batch(
        {
            "mac": summaries["mac"].take(starts),
            "first_time": summaries["first_time"].take(starts),
            "last_time": summaries["last_time"].take(ends),
            "sighting_num": np.add.reduceat(
                summaries["sighting_num"].to_numpy(), starts
            ),
            "second_num": np.add.reduceat(summaries["second_num"].to_numpy(), starts),
        }
    )


def _encode_seconds(pack_ids: np.ndarray, time: np.ndarray) -> pa.BinaryArray:
    """Encode each pack's distinct seconds as ascending offsets within its page, one binary value per pack."""
    keys = np.sort(pack_ids << _PAGE_BITS | time.astype(_SECOND))
    keys = keys[_flag_changes(keys)]
    offsets = (
        np.append(np.flatnonzero(_flag_changes(keys >> _PAGE_BITS)), len(keys))
        * _SECOND.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(keys.astype(_SECOND)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_seconds(packs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and timestamp of every second encoded in the packs."""
    seconds = packs["seconds"].cast(pa.binary())
    row_indices = np.repeat(
        np.arange(len(seconds)),
        pc.binary_length(seconds).to_numpy() // _SECOND.itemsize,
    )
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(seconds)], seconds), b""
    )[0]
    return row_indices, packs["page"].to_numpy()[
        row_indices
    ] << _PAGE_BITS | np.frombuffer(concatenated.as_buffer(), _SECOND)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, chunk_bytes = [], 0
    for batch in filter(len, batches):
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= _PACKED_BYTES:
            yield pa.concat_batches(chunk)
            chunk, chunk_bytes = [], 0
    if chunk:
        yield pa.concat_batches(chunk)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packs in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(packs["seconds"]).to_numpy()) // _UNPACKED_BYTES
        )
        for start, stop in pairwise(
            [*np.flatnonzero(_flag_changes(slice_ids)), len(packs)]
        ):
            yield packs[start:stop]


def _flag_changes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Flag values that differ from the previous value. The first value is always flagged."""
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _run_boundaries(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a boolean mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts[1:], len(is_run_start)) - 1
