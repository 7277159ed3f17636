"""Explicit input schemas, which avoid the extra read that schema inference requires."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _build_schema(*long_cols: str, text: tuple[str, ...] = ()) -> StructType:
    string_fields = [StructField(name, StringType()) for name in text]
    return StructType(
        string_fields + [StructField(name, LongType()) for name in long_cols]
    )


SIGHTING = _build_schema("time", text=("mac",))
VISIT = _build_schema("in_time", "out_time", "stay_time", text=("mac",))
READING = _build_schema("time", "num")

# Some log lines also include the probe that detected the device, and the signal strength in dBm.
PROBE_SIGHTING = _build_schema("time", "rssi", text=("mac", "probe"))

# ``batch_no`` identifies the delivery that a row arrived in; a higher number is a later delivery.
DELIVERED_SIGHTING = _build_schema("time", "batch_no", text=("mac",))
DELIVERED_VISIT = _build_schema(
    "in_time", "out_time", "stay_time", "batch_no", text=("mac",)
)

# A radio frame captured by one probe, with the sender's sequence number and a fingerprint of its radio type.
DELIVERED_FRAME = _build_schema(
    "time", "rssi", "seq", "batch_no", text=("mac", "probe", "fingerprint")
)

ARCHIVED_LINE = _build_schema("line_id", text=("file_name", "line"))
