"""Point-in-time matching of captured URLs against a blocklist.

The blocklist is a timestamped changelog. Each change is valid until the next one for the same rule, and an
as-of join finds the rules in effect at fetch time. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.llm.corpus import null_safe_left_join
from dwellflow.operators.joins import broadcast_if_small, join_back
from dwellflow.operators.running import RunningAggregate, with_running_aggregates
from dwellflow.sources.scratch import ScratchFolder, materialize_with_metrics

# Blocklist actions in ascending precedence, which breaks ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")
# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"
_CHANGES_PER_PERIOD = 8


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build (rule, action, valid_from, valid_to) from blocklist ``entries`` (pattern, action, effective_at).

    A pattern is a domain with an optional path, and ``rule`` is its normalised form. Times are epoch
    seconds. ``valid_to`` is exclusive, and null while the entry is still in effect. A ``remove`` only closes
    the previous interval. Entries without a host, a timestamp or a known action are ignored, and duplicates
    count once. For equal timestamps, ``block`` takes precedence over ``allow``, and ``allow`` over ``remove``.
    """
    labels, segments = _split_url(F.col("pattern"))
    actions = F.lit(list(ACTIONS))
    changes = (
        entries.filter(F.size(labels) > 0)
        .select(
            _join_url_parts(labels, segments).alias("rule"),
            F.col("effective_at").cast("long").alias("valid_from"),
            F.array_position(actions, F.lower("action"))
            .cast("int")
            .alias("precedence"),
        )
        .filter(F.col("valid_from").isNotNull() & (F.col("precedence") > 0))
        .groupBy("rule", "valid_from")
        .agg(F.element_at(actions, F.max("precedence")).alias("action"))
    )
    intervals = with_running_aggregates(
        changes,
        ["rule"],
        "valid_from",
        descending=True,
        valid_to=RunningAggregate.min("valid_from"),
    )
    return intervals.filter(F.col("action") != "remove").select(
        "rule", "action", "valid_from", "valid_to"
    )


def mark_blocked_captures(
    captures: DataFrame, entries: DataFrame, block_unlisted: bool = False
) -> DataFrame:
    """Add ``blocked`` and the matching ``build_validity_intervals`` row to ``captures`` (url, fetched_at).

    A rule matches its domain and all subdomains, and its path and all subpaths. Among the rules in effect
    at fetch time, the most specific applies: longest domain first, then longest path. Hosts are matched
    case-insensitively and paths exactly; scheme, user, port, query and fragment are ignored.

    All rows are preserved, including duplicates. A capture is unlisted, with null interval columns, if no rule
    was in effect, the blocklist is empty, or its URL or fetch time is missing. Other columns pass through,
    unless a new column of the same name overwrites them. Empty input returns no rows.
    """
    with ScratchFolder(captures.sparkSession, "url-filter") as scratch:
        intervals, max_sizes = materialize_with_metrics(
            build_validity_intervals(entries),
            scratch,
            **{name: F.max(size) for name, size in _rule_sizes().items()},
        )
        labels, segments = _split_url(F.col("url"))
        # Truncate addresses to the longest rule's size, since further labels and segments cannot affect matching.
        address = _join_url_parts(
            _array_tail(labels, F.lit(max_sizes["labels"] or 1)),
            F.slice(segments, 1, max_sizes["segments"] or 0),
        )
        join_keys = {"address": address, "time": F.col("fetched_at").cast("long")}
        lookups = (
            captures.select(*join_keys.values())
            .toDF(*join_keys)
            .withColumn("rule", F.explode(_candidate_rules()))
        )
        best_matches = (
            _as_of_join(lookups, intervals, scratch)
            .groupBy(*join_keys)
            .agg(
                F.max_by(
                    F.struct(*intervals.columns), F.struct(*_rule_sizes().values())
                ).alias("interval")
            )
        )
        matched_rules = broadcast_if_small(
            best_matches.select(*join_keys, "interval.*")
        )
    is_blocked = F.coalesce(F.col("action") == "block", F.lit(block_unlisted))
    return null_safe_left_join(captures, matched_rules, join_keys).withColumn(
        "blocked", is_blocked
    )


def _as_of_join(
    lookups: DataFrame, intervals: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Join each (rule, time) to the rule's validity interval that contains that time.

    The history of a frequently changing rule is binned into periods, which are part of the join key. This
    limits join fan-out: each capture of a high-traffic host is compared with a few intervals rather than all.
    """
    rule_stats = intervals.groupBy("rule").agg(
        F.min("valid_from").cast("double").alias("first_change"),
        F.max("valid_from").cast("double").alias("last_change"),
        F.ceil(F.count("*") / _CHANGES_PER_PERIOD).alias("periods"),
    )

    def to_period(time: Column) -> Column:
        return F.zeroifnull(
            F.width_bucket(time, "first_change", "last_change", F.col("periods"))
        )

    periods = F.sequence(
        to_period(F.col("valid_from")), to_period(F.coalesce("valid_to", "last_change"))
    )
    binned_intervals = join_back(intervals, rule_stats, "rule").select(
        *intervals.columns, F.explode(periods).alias("period")
    )
    time = F.col("time")
    return (
        lookups.join(broadcast_if_small(rule_stats, scratch), "rule")
        .withColumn("period", to_period(time))
        .join(broadcast_if_small(binned_intervals, scratch), ["rule", "period"])
        .filter(
            (time >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
        )
    )


def _candidate_rules() -> Column:
    """Return every rule that could match ``address``: each host suffix combined with each path prefix."""
    labels, segments = _split_url(F.col("address"))
    hosts = F.transform(labels, lambda _, idx: F.slice(labels, idx + 1, F.size(labels)))
    paths = F.transform(
        F.sequence(F.lit(0), F.size(segments)),
        lambda depth: F.slice(segments, 1, depth),
    )
    return F.flatten(
        F.transform(
            hosts,
            lambda host: F.transform(paths, lambda path: _join_url_parts(host, path)),
        )
    )


def _rule_sizes() -> dict[str, Column]:
    labels, segments = _split_url(F.col("rule"))
    return {"labels": F.size(labels), "segments": F.size(segments)}


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _join_url_parts(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _array_tail(values: Column, count: Column) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count, F.lit(0)) + 1, count)
