"""Find devices that repeatedly arrive and leave at the same times, such as those of one person or household.

Two devices are companions if they share at least ``min_shared`` visits and those make up at least half
of each device's visits. A self-join on the visit key would be quadratic in a visit's frequency (its
number of devices), so candidates come from prefix filtering (Chaudhuri et al., 2006), which has no
false negatives:

* With each device's visits sorted by ascending frequency, the first two visits that companions share
  precede all their other shared visits. A device's highest-frequency visits can therefore be left out
  of the join, and a pair that matches only once can be discarded.
* If even the second of these visits has a high frequency, it is joined only as part of a composite key
  with the first.

Each candidate pair is then verified with an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellflow.functions.clock import day_start
from dwellflow.functions.columns import integer_divide
from dwellflow.operators.components import connected_components
from dwellflow.operators.joins import broadcast_if_small, join_back
from dwellflow.operators.records import visit_intervals
from dwellflow.sources.scratch import ScratchFolder, materialize

MIN_SHARED_VISITS = 3

_VISIT_KEY = ["in_time", "out_time"]
# Number of hash buckets used to break ties between visits with the same frequency.
_RANKS_PER_CROWD_SIZE = 32


def companion_pairs(
    visits: DataFrame, min_shared: int = MIN_SHARED_VISITS
) -> DataFrame:
    """Return (mac_a, mac_b, shared_num, a_num, b_num): each pair with its shared and per-device visit counts."""
    with ScratchFolder(visits.sparkSession, "companions") as scratch:
        return materialize(
            _find_matching_pairs(
                _find_shared_visits(visits, min_shared, scratch), scratch
            )
        )


def companion_groups(
    visits: DataFrame, min_shared: int = MIN_SHARED_VISITS
) -> DataFrame:
    """Return (mac, group_mac, group_size) for the connected components of the companion graph.

    ``group_mac`` is the smallest MAC in the group. Devices with identical shared visits, compared by a
    128-bit fingerprint, are linked to one representative (``delegate``), and only representatives are
    paired. A large party therefore needs only one edge per member.
    """
    with ScratchFolder(visits.sparkSession, "companions") as scratch:
        return materialize(
            _build_groups(_find_shared_visits(visits, min_shared, scratch), scratch)
        )


def daily_parties(visits: DataFrame) -> DataFrame:
    """Count distinct visits and devices per UTC day, both as is and deduplicated by companion group.

    ``party_num`` counts visits by members of a group with the same start and end times as one.
    ``household_num`` counts groups plus ungrouped devices.
    """
    groups = broadcast_if_small(companion_groups(visits).select("mac", "group_mac"))
    return (
        visit_intervals(visits)
        .join(groups, "mac", "left")
        .withColumn("household", F.coalesce("group_mac", "mac"))
        .groupBy(day_start("in_time").alias("day_start"))
        .agg(
            F.count_distinct("mac", "in_time", "out_time").alias("visit_num"),
            F.count_distinct("household", "in_time", "out_time").alias("party_num"),
            F.count_distinct("mac").alias("device_num"),
            F.count_distinct("household").alias("household_num"),
        )
    )


def _build_groups(shared_visits: DataFrame, scratch: ScratchFolder) -> DataFrame:
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *_VISIT_KEY)) for seed in (1, 2))
    )
    devices = (
        shared_visits.groupBy("mac", "needed")
        .agg(fingerprint.alias("fingerprint"), F.count("*").alias("shared_num"))
        .filter(F.col("shared_num") >= F.col("needed"))
    )
    # Pick the member with the lowest overlap threshold, since it matches every companion of the other members.
    representatives = devices.groupBy("fingerprint").agg(
        F.min(F.struct("needed", "mac"))["mac"].alias("delegate")
    )
    members = materialize(
        join_back(devices, representatives, "fingerprint").select("mac", "delegate"),
        scratch,
    )
    representative_visits = shared_visits.join(
        members.filter(F.col("mac") == F.col("delegate")), "mac", "left_semi"
    )
    groups = connected_components(
        members.union(
            _find_matching_pairs(representative_visits, scratch).select(
                "mac_a", "mac_b"
            )
        ),
        scratch,
    )
    group_sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return (
        join_back(groups, group_sizes, "root")
        .select("node", "root", "group_size")
        .toDF("mac", "group_mac", "group_size")
    )


def _find_shared_visits(
    visits: DataFrame, min_shared: int, scratch: ScratchFolder
) -> DataFrame:
    """Return the visits shared by multiple devices, for devices with at least ``min_shared`` visits.

    ``crowd`` is the visit's frequency (its number of devices), ``visit_num`` is the device's total visit
    count, and ``needed`` is its overlap threshold: the number of visits a companion must share.
    """
    if min_shared < 2:
        raise ValueError(f"min_shared must be at least 2, got {min_shared}")
    distinct_visits = materialize(visit_intervals(visits).distinct(), scratch)
    frequencies = (
        distinct_visits.groupBy(*_VISIT_KEY)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    eligible_devices = (
        distinct_visits.groupBy("mac")
        .agg(F.count("*").alias("visit_num"))
        .filter(F.col("visit_num") >= min_shared)
    )
    min_overlap = F.greatest(
        F.lit(min_shared), integer_divide(F.col("visit_num") + 1, 2)
    )
    shared_visits = distinct_visits.join(
        materialize(frequencies, scratch), _VISIT_KEY
    ).join(materialize(eligible_devices, scratch), "mac")
    return materialize(shared_visits.withColumn("needed", min_overlap), scratch)


def _find_matching_pairs(shared_visits: DataFrame, scratch: ScratchFolder) -> DataFrame:
    blocking_keys = _build_blocking_keys(shared_visits, scratch)
    left = blocking_keys.toDF("key", "visits_in_key", "mac_a", "a_num", "a_needs")
    right = blocking_keys.toDF("key", "visits_in_key", "mac_b", "b_num", "b_needs")
    min_overlap = F.greatest("a_needs", "b_needs")
    candidates = (
        left.join(right, ["key", "visits_in_key"])
        .filter(
            (F.col("mac_a") < F.col("mac_b"))
            & (F.least("a_num", "b_num") >= min_overlap)
        )
        .groupBy("mac_a", "a_num", "a_needs", "mac_b", "b_num", "b_needs")
        .agg(F.sum("visits_in_key").alias("matched_num"))
        .filter(F.col("matched_num") >= 2)
        .drop("matched_num")
    )
    device_visits = shared_visits.select("mac", *_VISIT_KEY)
    return (
        candidates.join(device_visits.withColumnRenamed("mac", "mac_a"), "mac_a")
        .join(device_visits.withColumnRenamed("mac", "mac_b"), ["mac_b", *_VISIT_KEY])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_num"))
        .filter(F.col("shared_num") >= min_overlap)
        .select("mac_a", "mac_b", "shared_num", "a_num", "b_num")
    )


def _build_blocking_keys(shared_visits: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return (key, visits_in_key, mac, visit_num, needed) such that companions' common keys cover at least two visits."""
    tie_break = F.pmod(F.xxhash64(*_VISIT_KEY), F.lit(_RANKS_PER_CROWD_SIZE))
    ranked_visits = shared_visits.withColumn(
        "rank", F.col("crowd") * _RANKS_PER_CROWD_SIZE + tie_break
    )
    prefix_visits = join_back(
        ranked_visits, _compute_rank_limits(ranked_visits), "mac"
    ).filter(F.col("rank") <= F.col("second_limit"))
    second_prefix = materialize(prefix_visits, scratch).withColumn(
        "visit", F.struct("rank", *_VISIT_KEY)
    )
    first_prefix = second_prefix.filter(F.col("rank") <= F.col("first_limit")).select(
        "mac", F.col("visit").alias("first")
    )

    def select_keys(df: DataFrame, *visit_cols: str) -> DataFrame:
        key = F.xxhash64(*visit_cols).alias("key")
        key_size = F.lit(len(visit_cols)).alias("visits_in_key")
        return df.select(key, key_size, "mac", "visit_num", "needed")

    # Companions' visit counts differ by at most a factor of two, so both devices pass the same one of these filters.
    low_frequency = second_prefix.filter(F.col("crowd") <= 2 * F.col("visit_num"))
    high_frequency = second_prefix.filter(F.col("crowd") > F.col("visit_num"))
    visit_pairs = high_frequency.join(first_prefix, "mac").filter(
        F.col("first") < F.col("visit")
    )
    return select_keys(low_frequency, "visit").union(
        select_keys(visit_pairs, "first", "visit")
    )


def _compute_rank_limits(ranked_visits: DataFrame) -> DataFrame:
    """Return, per device, the maximum possible ranks of the first and second visits shared with a companion."""

    def max_rank_with_remaining(min_remaining: Column) -> Column:
        return F.max(F.when(F.col("from_here_on") >= min_remaining, F.col("rank")))

    return (
        ranked_visits.groupBy("mac", "needed", "rank")
        .count()
        .withColumn(
            "from_here_on",
            F.sum("count").over(Window.partitionBy("mac").orderBy(F.desc("rank"))),
        )
        .groupBy("mac")
        .agg(
            max_rank_with_remaining(F.col("needed")).alias("first_limit"),
            max_rank_with_remaining(F.col("needed") - 1).alias("second_limit"),
        )
        .filter(F.col("first_limit").isNotNull())
    )
