"""Link a phone's MAC addresses by radio fingerprint and frame counter, both of which survive an address change.

A handover is a candidate if a new address with the same fingerprint continues the counter soon after an old one was
last seen, and this is far more likely for one phone than for an unrelated device, given how many such addresses first
appear in that hour. It is accepted if, for both addresses, no other candidate is closer in time or in counter value.
The method needs no rotation period, so it also tracks phones that change address on every frame, and it works in
crowds with diverse fingerprints, where timing alone does not. When many devices share a fingerprint, unrelated
counters match by chance, so most addresses remain ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.addresses import is_private_mac, standard_mac
from dwellflow.functions.clock import HOUR, MINUTE, bucket_index
from dwellflow.models.rotation import AMBIGUOUS, LINKED, NO_CANDIDATE
from dwellflow.operators.components import connected_components
from dwellflow.operators.joins import join_back
from dwellflow.sources.scratch import ScratchFolder, materialize

COUNTER_MODULUS = 4096


@dataclass(frozen=True)
class HandoverConfig:
    """Thresholds for the gap between one address's last frame and the next address's first frame.

    Pauses are measured in seconds and steps in frame counter increments.
    """

    usual_pause: int = 2 * MINUTE
    longest_pause: int = 15 * MINUTE
    usual_step: int = 16
    longest_step: int = 128
    min_confidence: float = 0.8

    def __post_init__(self) -> None:
        if (
            not 0 < self.usual_pause <= self.longest_pause
            or not 0 < self.min_confidence < 1
        ):
            raise ValueError(
                f"the pauses must be positive and in order, and the confidence within (0, 1): {self}"
            )
        if not 0 < self.usual_step <= self.longest_step or COUNTER_MODULUS % (
            2 * self.longest_step
        ):
            raise ValueError(
                f"the steps must be positive and in order, and the longest must divide 2048: {self}"
            )

    def confidence(self, pause: Column | int, step: Column | int) -> Column:
        """Return the probability that a handover with this pause and step comes from a single phone.

        Reads the ``crowd`` column: the number of addresses with the same fingerprint that first appear in that hour.
        """
        pause_density = self.usual_pause / (self.usual_pause + pause) ** 2
        density = pause_density * self.usual_step / (self.usual_step + step) ** 2
        return density / (density + F.col("crowd") / (HOUR * COUNTER_MODULUS))


def link_by_frame_counter(
    frames: DataFrame, config: HandoverConfig = HandoverConfig()
) -> DataFrame:
    """Link the private addresses in ``frames`` (mac, time, seq, fingerprint), returning one row per normalised MAC.

    ``device_mac`` is the first address in the chain, ``next_mac`` is the successor, and ``confidence`` scores that
    link. ``status`` is "linked", "no_candidate" or "ambiguous". An address is ambiguous if it has candidate handovers
    but none is uniquely closest, or if it or a potential successor first appeared in a block so large that a typical
    handover would fall below the confidence threshold. Duplicate rows count once, and rows with a null time are
    ignored. An address never seen with a counter, or never with a fingerprint, has no candidate.
    """
    with ScratchFolder(frames.sparkSession, "frame-counter") as scratch:
        addresses = materialize(
            _with_block_size(materialize(_summarize_addresses(frames), scratch)),
            scratch,
        )
        candidates = materialize(_find_candidate_handovers(addresses, config), scratch)
        accepted = materialize(
            _select_closest_handovers(candidates, "old", "new").intersect(
                _select_closest_handovers(candidates, "new", "old")
            ),
            scratch,
        )
        chains = connected_components(accepted.select("old", "new"), scratch)
        is_crowded = (
            config.confidence(config.usual_pause, config.usual_step)
            < config.min_confidence
        )
        candidate_macs = (
            candidates.select(F.explode(F.array("old.mac", "new.mac")).alias("mac"))
            .union(
                _find_candidate_predecessors(
                    addresses, addresses.filter(is_crowded), config
                )
            )
            .distinct()
        )
        status = F.when(F.isnotnull("device_mac"), LINKED).when(
            F.col("contends") | is_crowded, AMBIGUOUS
        )
        return materialize(
            addresses.join(
                chains.select("node.mac", F.col("root.mac").alias("device_mac")),
                "mac",
                "left",
            )
            .join(
                accepted.select(
                    "old.mac", F.col("new.mac").alias("next_mac"), "confidence"
                ),
                "mac",
                "left",
            )
            .join(candidate_macs.withColumn("contends", F.lit(True)), "mac", "left")
            .withColumns(
                {
                    "status": status.otherwise(NO_CANDIDATE),
                    "device_mac": F.coalesce("device_mac", "mac"),
                }
            )
            .select(
                "mac",
                "fingerprint",
                "first_time",
                "last_time",
                "device_mac",
                "next_mac",
                "confidence",
                "status",
            )
        )


def _summarize_addresses(frames: DataFrame) -> DataFrame:
    """Return each private address's fingerprint, time range, and ``first`` and ``last`` frames that have a counter."""
    seq = F.pmod("seq", F.lit(COUNTER_MODULUS)).alias("seq")

    def select_frame(agg_func: Callable[[Column], Column]) -> Column:
        # Order frames within a second by counter. Near the wraparound, shift the counter by half the modulus first.
        unshifted, shifted = (
            agg_func(
                F.when(
                    seq.isNotNull(),
                    F.struct(
                        "time", ((seq + offset) % COUNTER_MODULUS).alias("order"), seq
                    ),
                )
            )
            for offset in (0, COUNTER_MODULUS // 2)
        )
        return F.when(
            unshifted["seq"].between(COUNTER_MODULUS // 4, 3 * COUNTER_MODULUS // 4),
            unshifted,
        ).otherwise(shifted)

    return (
        frames.filter(F.isnotnull("time") & is_private_mac("mac"))
        .groupBy(standard_mac("mac").alias("mac"))
        .agg(
            F.min("fingerprint").alias("fingerprint"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            select_frame(F.min).alias("first"),
            select_frame(F.max).alias("last"),
        )
    )


def _with_block_size(addresses: DataFrame) -> DataFrame:
    """Add the blocking key ``kind`` (fingerprint and first-seen hour) and its address count, ``crowd``."""
    is_usable = F.isnotnull("fingerprint") & F.isnotnull("first")
    keyed = addresses.withColumn(
        "kind", F.when(is_usable, _blocking_key(bucket_index("first.time", HOUR)))
    )
    return join_back(
        keyed, keyed.groupBy("kind").agg(F.count("*").alias("crowd")), "kind", "left"
    )


def _blocking_key(hour: Column) -> Column:
    return F.struct("fingerprint", hour.alias("hour"))


def _find_candidate_predecessors(
    addresses: DataFrame, targets: DataFrame, config: HandoverConfig
) -> DataFrame:
    """Return the ``mac`` of the ``addresses`` whose successor could share a blocking key with any of ``targets``."""
    hour = bucket_index("last.time", HOUR)
    lookahead_hours = bucket_index(
        F.pmod("last.time", F.lit(HOUR)) + config.longest_pause, HOUR
    )
    exploded = addresses.withColumn(
        "hour", F.explode(F.sequence(hour, hour + lookahead_hours))
    )
    keyed = exploded.select("mac", _blocking_key(F.col("hour")).alias("kind"))
    return join_back(keyed, targets.select("kind").distinct(), "kind").select("mac")


def _find_candidate_handovers(
    addresses: DataFrame, config: HandoverConfig
) -> DataFrame:
    """Return (old, new, pause, step, confidence) from a self-join blocked by fingerprint, time and counter.

    New addresses are pruned before the join if even the closest possible handover would fall below the confidence
    threshold. This loses no matches, and it bounds the new addresses per fingerprint and hour, and therefore the
    pairs per old address, regardless of crowd size.
    """

    def build_join_side(df: DataFrame, frame_col: str, alias: str) -> DataFrame:
        return df.filter(F.isnotnull(frame_col)).select(
            F.struct("first_time", F.col("first.seq"), "mac").alias(alias),
            "fingerprint",
            "crowd",
            frame_col,
            bucket_index(f"{frame_col}.time", config.longest_pause).alias("block"),
            bucket_index(f"{frame_col}.seq", config.longest_step).alias("band"),
        )

    block, band = F.col("block"), F.col("band")
    predecessors = (
        build_join_side(addresses, "last", "old")
        .drop("crowd")
        .withColumn("block", F.explode(F.array(block, F.try_add(block, F.lit(1)))))
        .withColumn(
            "band",
            F.explode(
                F.array(band, (band + 1) % (COUNTER_MODULUS // config.longest_step))
            ),
        )
    )
    successors = build_join_side(
        addresses.filter(config.confidence(0, 1) >= config.min_confidence),
        "first",
        "new",
    )
    pause = F.try_subtract("first.time", "last.time")
    step = F.pmod(F.col("first.seq") - F.col("last.seq"), F.lit(COUNTER_MODULUS))
    is_in_range = pause.between(0, config.longest_pause) & step.between(
        1, config.longest_step
    )
    confidence = F.when(
        is_in_range & (F.col("old") != F.col("new")), config.confidence(pause, step)
    )
    pairs = predecessors.join(successors, ["fingerprint", "block", "band"]).select(
        "old", "new", pause, step, confidence
    )
    return pairs.toDF("old", "new", "pause", "step", "confidence").filter(
        F.col("confidence") >= config.min_confidence
    )


def _select_closest_handovers(
    handovers: DataFrame, key_col: str, match_col: str
) -> DataFrame:
    """Return (old, new, confidence) for each ``key_col`` where exactly one handover minimises both pause and step."""
    pause, step = F.col("pause"), F.col("step")
    ranked = handovers.groupBy(key_col).agg(
        F.min(F.struct(step, pause, match_col, "confidence")).alias("best"),
        F.max(F.struct(-step, -pause, match_col))[match_col].alias("last_of_tied"),
        F.min(pause).alias("least_pause"),
    )
    is_unique_best = (F.col("best.pause") == F.col("least_pause")) & (
        F.col(f"best.{match_col}") == F.col("last_of_tied")
    )
    return (
        ranked.filter(is_unique_best)
        .select(key_col, "best.*")
        .select("old", "new", "confidence")
    )
