"""Device location during a visit: derives zone stops from frames detected by multiple probes.

Each probe is named after its zone. Every window here is partitioned by device and day,
so equipment that is detected continuously for weeks is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.operators.records import filter_not_null
from dwellflow.operators.running import RunningAggregate, with_running_aggregates
from dwellflow.operators.visits import heard_spans, visits_from_spans
from dwellflow.rules import VISIT_RULE, VisitRule
from dwellflow.sources.scratch import ScratchFolder, materialize


def assign_device_zones(probe_sightings: DataFrame) -> DataFrame:
    """Return (mac, time, zone), where the zone is the probe with the strongest signal.

    A null RSSI ranks last, and ties are broken by ascending probe name.
    """
    # Bitwise NOT reverses the RSSI sort order and, unlike negation, cannot overflow.
    sort_key = F.struct(F.isnull("rssi"), F.bitwise_not("rssi"), "probe")
    valid_sightings = filter_not_null(probe_sightings, "mac", "time", "probe")
    return valid_sightings.groupBy("mac", "time").agg(
        F.min(sort_key)["probe"].alias("zone")
    )


def zone_arrivals(
    probe_sightings: DataFrame, scratch: ScratchFolder, rule: VisitRule = VISIT_RULE
) -> DataFrame:
    """Return (mac, in_time, out_time, zone, start, from_zone, gap) for each visit start or zone change.

    Includes each device's last (open) visit. ``from_zone`` is the zone of the previous sighting, ``gap`` seconds
    earlier; both are null at the start of a visit. The result is materialized in ``scratch``.
    """
    zones = materialize(assign_device_zones(probe_sightings), scratch)
    visits = visits_from_spans(heard_spans(zones, rule.slot), rule, keep_open=True)
    visit_starts = visits.select(
        "mac",
        F.col("in_time").alias("time"),
        F.struct("in_time", "out_time").alias("begun"),
    )
    zone_history = with_running_aggregates(
        zones.join(visit_starts, ["mac", "time"], "left"),
        ["mac"],
        "time",
        under_way=RunningAggregate.max("begun"),
        previous=RunningAggregate.max(F.struct("time", "zone")),
    )
    visit = F.coalesce("begun", "under_way")
    previous = F.when(F.col("begun").isNull(), F.col("previous"))
    arrivals = zone_history.filter(~previous["zone"].eqNullSafe(F.col("zone"))).select(
        "mac",
        visit["in_time"].alias("in_time"),
        visit["out_time"].alias("out_time"),
        "zone",
        F.col("time").alias("start"),
        previous["zone"].alias("from_zone"),
        (F.col("time") - previous["time"]).alias("gap"),
    )
    return materialize(arrivals, scratch)


def zone_stops(arrivals: DataFrame) -> DataFrame:
    """Convert ``zone_arrivals`` output to stops that last until the next arrival or the end of the visit.

    Output columns: (mac, in_time, out_time, zone, start, end).
    """
    with_next_start = with_running_aggregates(
        arrivals,
        ["mac"],
        "start",
        descending=True,
        next_start=RunningAggregate.min("start"),
    )
    # A device's next visit starts after this one ends, so the earlier of the two times is always correct.
    end = F.least("next_start", "out_time").alias("end")
    return with_next_start.select("mac", "in_time", "out_time", "zone", "start", end)
