"""Zone-level reports: dwell time, transitions between zones, and frequent routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.clock import day_start
from dwellflow.operators.records import filter_not_null
from dwellflow.operators.running import RunningAggregate, with_running_aggregates
from dwellflow.operators.stops import zone_arrivals
from dwellflow.rules import VISIT_RULE, VisitRule
from dwellflow.sources.scratch import ScratchFolder, materialize

_VISIT_KEY = ["mac", "in_time"]


def zone_transitions(
    probe_sightings: DataFrame, rule: VisitRule = VISIT_RULE
) -> DataFrame:
    """Count within-visit transitions per zone pair, with their ``share`` of all transitions from the source zone."""
    with ScratchFolder(probe_sightings.sparkSession, "zones") as scratch:
        transitions = (
            filter_not_null(zone_arrivals(probe_sightings, scratch, rule), "from_zone")
            .groupBy("from_zone", F.col("zone").alias("to_zone"))
            .agg(
                F.count("*").alias("move_num"),
                F.count_distinct("mac").alias("device_num"),
                F.avg("gap").alias("avg_gap"),
            )
        )
        total_outgoing = F.sum("move_num").over(Window.partitionBy("from_zone"))
        return materialize(
            transitions.withColumn("share", F.col("move_num") / total_outgoing)
        )


def zone_dwell(stops: DataFrame) -> DataFrame:
    """Aggregate ``zone_stops`` by zone and UTC start day: stop, device, entry and exit counts, and dwell seconds."""
    return stops.groupBy(day_start("start").alias("day_start"), "zone").agg(
        F.count("*").alias("stop_num"),
        F.count_distinct("mac").alias("device_num"),
        F.count_if(F.col("start") == F.col("in_time")).alias("entry_num"),
        F.count_if(F.col("end") == F.col("out_time")).alias("exit_num"),
        F.sum(F.col("end") - F.col("start")).alias("dwell_time"),
    )


def frequent_routes(
    probe_sightings: DataFrame,
    top_n: int = 200,
    min_length: int = 3,
    rule: VisitRule = VISIT_RULE,
) -> DataFrame:
    """Return (place, route, visit_num) for the ``top_n`` most frequent routes of at least ``min_length`` zones.

    A route is a subsequence of a visit's zones, so it need not be contiguous. Ties are broken by the shorter
    route, then lexicographically by zone.

    Routes are extended one zone at a time, as in PrefixSpan (Pei et al., 2001), from the earliest time at which
    each visit completes them. A route ranks below all of its subsequences, so only candidates built from the
    current top routes need counting, and the result is exact. A visit's full path is never collected into one row.
    """
    sort_keys = [F.desc("visit_num"), F.size("route"), "route"]
    with ScratchFolder(probe_sightings.sparkSession, "routes") as scratch:
        arrivals = zone_arrivals(probe_sightings, scratch, rule).select(
            *_VISIT_KEY, "zone", "start"
        )
        stops = materialize(
            with_running_aggregates(
                arrivals,
                ["mac", "zone"],
                "start",
                last_here=RunningAggregate.max("start"),
            ),
            scratch,
        )
        first_stops = stops.filter(
            F.col("last_here").isNull() | (F.col("last_here") < F.col("in_time"))
        )
        visit_routes = first_stops.select(
            *_VISIT_KEY,
            F.array("zone").alias("route"),
            F.col("start").alias("completed_at"),
        )
        for _ in range(1, min_length):
            visit_routes = _extend_routes(visit_routes, stops, _VISIT_KEY)

        top_routes = _count_routes(visit_routes).orderBy(*sort_keys).limit(top_n)
        for length in range(min_length, min_length + top_n):
            top_routes = materialize(top_routes, scratch)
            # Small enough to broadcast: at most ``top_n`` times the number of distinct zones in the top routes.
            candidates = _generate_candidates(
                top_routes.filter(F.size("route") == length)
            )
            if candidates.isEmpty():
                break
            matched_prefixes = visit_routes.join(F.broadcast(candidates), "route")
            visit_routes = materialize(
                _extend_routes(matched_prefixes, stops, [*_VISIT_KEY, "zone"]), scratch
            )
            top_routes = (
                top_routes.union(_count_routes(visit_routes))
                .orderBy(*sort_keys)
                .limit(top_n)
            )
        rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("place")
        return materialize(top_routes.select(rank, "route", "visit_num"))


def _extend_routes(
    visit_routes: DataFrame, stops: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Extend each visit's completed routes with its first subsequent stop in each zone."""
    completed_at = F.col("completed_at")
    is_next_stop_in_zone = (F.col("start") > completed_at) & (
        F.col("last_here").isNull() | (F.col("last_here") <= completed_at)
    )
    route = F.concat("route", F.array("zone")).alias("route")
    extended = visit_routes.join(stops, join_keys).filter(is_next_stop_in_zone)
    return extended.select(*_VISIT_KEY, route, F.col("start").alias("completed_at"))


def _count_routes(visit_routes: DataFrame) -> DataFrame:
    return visit_routes.groupBy("route").agg(F.count("*").alias("visit_num"))


def _generate_candidates(routes: DataFrame) -> DataFrame:
    """Return the (route, zone) extensions of ``routes`` whose suffix after the first zone is also in ``routes``."""
    overlap_length = F.size("route") - 1
    suffixes = routes.select(
        "route", F.slice("route", 2, overlap_length).alias("shared")
    )
    prefixes = routes.select(
        F.slice("route", 1, overlap_length).alias("shared"),
        F.element_at("route", -1).alias("zone"),
    )
    return suffixes.join(F.broadcast(prefixes), "shared").select("route", "zone")
