"""After each run, the stored table must match a full recompute of all batches so far, even after an interruption."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from dwellflow import VisitRule
from dwellflow.plans import incremental
from dwellflow.queries import replays_sql
from dwellflow.sources import schemas
from dwellflow.sources.store import Store
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    reference_closed_visits,
    rows,
    stopped_at,
    write_archive,
)

DAY = 86400


@pytest.mark.parametrize(
    "rule", [VisitRule(), VisitRule(700, 0)], ids=["usual_slot", "slot_off_the_clock"]
)
def test_extraction_matches_reference_after_each_run(frames, tmp_path, rule):
    records = odd_data.detections(Random(rule.slot))
    for max_batch_no in (-1, 0, 1, 2, 99):
        cumulative_records = [row for row in records if row[2] <= max_batch_no]
        batches = frames.of(cumulative_records, schemas.DELIVERED_SIGHTING)
        stored = incremental.incremental_visit_extraction(
            batches, str(tmp_path), rule
        ).rows
        assert rows(stored) == reference_closed_visits(
            cumulative_records, rule.slot, rule.back_off
        )


def test_extraction_matches_reference_after_each_archive_batch(
    spark, small_archive, tmp_path
):
    detections = spark.read.parquet(f"{small_archive}/detections.parquet")
    records = rows(detections.select("mac", "time", "batch_no"))
    for batch_no in sorted({row[2] for row in records}):
        batch = detections.filter(F.col("batch_no") == batch_no)
        stored = incremental.incremental_visit_extraction(batch, str(tmp_path)).rows
        assert rows(stored) == reference_closed_visits(
            [row for row in records if row[2] <= batch_no]
        )


def test_daily_kpis_match_sql_after_each_archive_batch(
    spark, small_archive, tmp_path_factory
):
    visits = spark.read.parquet(f"{small_archive}/visits.parquet")
    store_path = str(tmp_path_factory.mktemp("store"))
    records = rows(visits.select("mac", "in_time", "out_time", "stay_time", "batch_no"))
    for batch_no in sorted({row[-1] for row in records}):
        report = incremental.incremental_daily_kpis(
            visits.filter(F.col("batch_no") == batch_no), store_path
        ).rows
        cumulative_tables = {"visits": [row for row in records if row[-1] <= batch_no]}
        archive = write_archive(tmp_path_factory.mktemp("archive"), cumulative_tables)
        assert_matches_sql(
            report.columns, rows(report), archive, replays_sql.INCREMENTAL_DAILY_KPIS
        )


def test_late_detections_shift_merge_and_reopen_visits_across_days(frames, tmp_path):
    batches = [
        [("shifted", time) for time in range(DAY - 900, 3 * DAY, 170)]
        + [("joined", DAY - 100), ("joined", DAY + 140)],
        [("later", 9 * DAY), ("other", 9 * DAY)],
        [("shifted", DAY - 950), ("joined", DAY + 20), ("later", 6 * DAY)],
        [("joined", 20 * DAY), ("later", 7 * DAY)],
    ]
    cumulative_records = []
    for batch_no, batch in enumerate(batches):
        cumulative_records += batch
        batch_df = frames.of(
            [(*row, batch_no) for row in batch], schemas.DELIVERED_SIGHTING
        )
        assert rows(
            incremental.incremental_visit_extraction(batch_df, str(tmp_path)).rows
        ) == reference_closed_visits(cumulative_records)


def test_late_row_in_processed_batch_recomputes_only_its_device(
    frames, tmp_path, monkeypatch
):
    records = [(mac, day * DAY + 7, 1) for mac in "abc" for day in range(4)]
    late_record = ("b", 2 * DAY + 100, 1)
    incremental.incremental_visit_extraction(
        frames.of(records, schemas.DELIVERED_SIGHTING), str(tmp_path)
    )
    recomputed_spans = []
    original_visits_from_spans = incremental.visits_from_spans

    def spy_visits_from_spans(spans, *args, **kwargs):
        recomputed_spans.extend(rows(spans.select("mac", "first_time")))
        return original_visits_from_spans(spans, *args, **kwargs)

    monkeypatch.setattr(incremental, "visits_from_spans", spy_visits_from_spans)
    for _ in range(2):
        stored = incremental.incremental_visit_extraction(
            frames.of([late_record], schemas.DELIVERED_SIGHTING), str(tmp_path)
        )
    assert recomputed_spans == [
        ("b", 2 * DAY + 7),
        ("b", 2 * DAY + 100),
        ("b", 3 * DAY + 7),
    ]
    assert rows(stored.rows) == reference_closed_visits([*records, late_record])
    assert (
        Store(frames.spark, str(tmp_path)).read(incremental.UNFINISHED_VISITS).count()
        == 3
    )


@pytest.mark.parametrize(
    "job, table, definition",
    [
        (incremental.upsert_visits, "visits", replays_sql.UPSERT_VISITS),
        (
            incremental.incremental_daily_kpis,
            "visits",
            replays_sql.INCREMENTAL_DAILY_KPIS,
        ),
        (
            incremental.incremental_visit_extraction,
            "detections",
            replays_sql.INCREMENTAL_VISIT_EXTRACTION,
        ),
    ],
    ids=["upsert", "daily_kpis", "extraction"],
)
def test_runs_are_atomic_and_idempotent(
    spark, odd_archive, tmp_path, job, table, definition
):
    all_batches = spark.read.parquet(f"{odd_archive}/{table}.parquet")
    store_path = str(tmp_path / "store")
    early_batches = all_batches.filter(F.col("batch_no") <= 1)
    null_key_rows = [row for row in rows(early_batches) if None in row[:2]]
    assert null_key_rows and job(early_batches, store_path).rejected == {
        "deliveries": len(null_key_rows)
    }

    with stopped_at(Store, "commit"):
        job(all_batches, store_path)
    rerun = job(early_batches, store_path)
    assert rerun.rejected == {"deliveries": 0}
    early_archive = write_archive(tmp_path, {table: rows(early_batches)})
    assert_matches_sql(rerun.rows.columns, rows(rerun.rows), early_archive, definition)

    final_df = job(all_batches, store_path).rows
    assert_matches_sql(final_df.columns, rows(final_df), odd_archive, definition)


def test_late_and_corrected_visits_update_first_visit_day(frames, tmp_path):
    def ingest_and_get_counts(in_time: int, stay: int, batch_no: int) -> list[tuple]:
        batch = frames.of(
            [("a", in_time, in_time + stay, stay, batch_no)], schemas.DELIVERED_VISIT
        )
        report = incremental.incremental_daily_kpis(batch, str(tmp_path)).rows
        return rows(report.select("time", "new_num", "old_num"))

    assert ingest_and_get_counts(30 * DAY, 60, batch_no=1) == [(30 * DAY, 1, 0)]
    assert ingest_and_get_counts(DAY, 60, batch_no=2) == [(DAY, 1, 0), (30 * DAY, 0, 1)]
    assert ingest_and_get_counts(DAY, 0, batch_no=3) == [(DAY, 0, 0), (30 * DAY, 1, 0)]
