"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY
from dwellflow.operators.joins import broadcast_if_small, join_back
from dwellflow.queries import files, footfall, health, sightings
from dwellflow.reports.devices import remaining_detections
from dwellflow.session import session_settings
from dwellflow.sources.archive import read_table
from dwellflow.sources.lines import SIGHTING_LINES, is_ok
from tests.support import get_query_plan, rows


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle, in reverse execution order."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_extraction_prunes_columns_and_preaggregates_before_device_shuffle(
    spark, small_archive
):
    plan = get_query_plan(sightings.finished_visits(spark, small_archive))
    assert get_shuffle_keys(plan) == ["mac", "mac, _groupingexpression"]
    assert (
        "PushedFilters: [IsNotNull(mac), IsNotNull(time)], ReadSchema: struct<mac:string,time:bigint>"
        in plan
    )


def test_time_bucketed_report_uses_one_shuffle_and_no_join(spark, small_archive):
    plan = get_query_plan(footfall.archived_bounce_rate(spark, small_archive))
    assert get_shuffle_keys(plan) == ["time"] and "Join" not in plan
    assert "ReadSchema: struct<in_time:bigint,stay_time:bigint>" in plan


def test_history_is_preaggregated_by_second_then_partitioned_by_day(
    spark, small_archive
):
    plan = get_query_plan(sightings.remaining_detections(spark, small_archive))
    assert (
        get_shuffle_keys(plan)[:2] == ["mac, block", "mac, time"]
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize("repeats, is_thinned", [(DAY, False), (DAY + 1, True)])
def test_only_skewed_device_days_are_shuffled_by_second(
    spark, frames, repeats, is_thinned
):
    beacon = spark.range(repeats).select(
        F.lit("beacon").alias("mac"), (F.col("id") % 2).alias("time")
    )
    edge_cases = [
        ("beacon", DAY),
        ("", -DAY),
        ("", 5),
        ("", 5),
        ("", 2**62),
        (None, 5),
        ("", None),
    ]
    remaining = remaining_detections(beacon.union(frames.detections(edge_cases)))
    assert rows(remaining) == [
        ("", -DAY, 1, 3),
        ("", 5, 2, 1),
        ("", 2**62, 1, 0),
        ("beacon", 0, repeats - DAY // 2, DAY // 2 + 1),
        ("beacon", 1, DAY // 2, 1),
        ("beacon", DAY, 1, 0),
    ]
    final_plan = get_query_plan(remaining).partition("\n+- == Initial Plan ==")[0]
    assert ("mac, time" in get_shuffle_keys(final_plan)) == is_thinned


def test_delivery_quality_scans_detections_twice(spark, small_archive, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_query_plan(writer._df, "formatted"))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    plans.append(
        get_query_plan(health.delivery_quality(spark, small_archive), "formatted")
    )
    assert "".join(plans).count("detections.parquet") == 2


def test_filters_on_parsed_lines_do_not_reparse_json(spark, small_archive):
    parsed = SIGHTING_LINES.parse(read_table(spark, small_archive, "detection_lines"))
    assert (
        get_query_plan(parsed.filter(is_ok()).filter("time > 0")).count("from_json(")
        == 1
    )


def test_schema_profile_parses_json_only_after_grouping_by_shape(spark, small_archive):
    plan = get_query_plan(files.log_schema_profile(spark, small_archive), "formatted")
    before_shuffle, _, after_shuffle = plan.partition("hashpartitioning")
    assert (before_shuffle.count("from_json("), after_shuffle.count("from_json(")) == (
        0,
        1,
    )


@pytest.mark.parametrize(
    "query",
    [
        footfall.daily_kpis_all_days,
        footfall.trailing_period_kpis,
        footfall.daily_peak_occupancy,
    ],
)
def test_time_range_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, small_archive, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|MapInArrow",
        get_query_plan(query(spark, small_archive)),
    )


@pytest.mark.parametrize(
    "limit, strategy", [(2000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(frames, limit, strategy):
    detections = frames.detections([("x" * 1000, 1)])
    joined = detections.join(broadcast_if_small(detections, limit_bytes=limit), "mac")
    assert strategy in get_query_plan(joined) and joined.count() == 1


def test_join_back_splits_skewed_partitions(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    id_col = F.col("id")
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.when(id_col % 10 == 0, id_col).otherwise(-1)
    )
    with session_settings(spark, skew_join_conf):
        joined = join_back(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined.toArrow().num_rows == 100_000
        assert "skew=true" in get_query_plan(joined)
