"""Tests for the table store and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dwellflow.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchFolder,
    materialize_with_metrics,
    get_checkpoint_dir,
)
from dwellflow.sources.store import Store, Table
from tests.support import rows

TABLE = Table("counts", "time long, num long", time="time", period=10)


def test_writes_are_visible_only_after_commit_and_overwrite_only_specified_partitions(
    spark, frames, tmp_path
):
    store = Store(spark, str(tmp_path))
    assert store.write(
        TABLE, frames.of([(-50, 1), (5, 1), (15, 1), (25, 1)], TABLE.schema)
    ) == {0, 1, 2}
    store.commit(step=1)
    store.write(TABLE, frames.of([(16, 2)], TABLE.schema), replacing={1, 2})
    assert rows(Store(spark, str(tmp_path)).read(TABLE, {1, 2})) == [(15, 1), (25, 1)]

    store.commit(step=2)
    reopened = Store(spark, str(tmp_path))
    assert (rows(reopened.read(TABLE)), reopened.progress) == (
        [(-50, 1), (5, 1), (16, 2)],
        {"step": 2},
    )
    assert [Path(path).name for path in reopened.unused_paths()] == [
        "part=1",
        "part=2",
        "000000000001.json",
    ]


def test_appends_are_compacted_before_partition_exceeds_folder_limit(
    spark, frames, tmp_path, monkeypatch
):
    monkeypatch.setattr("dwellflow.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
    store = Store(spark, str(tmp_path))
    for time in (1, 2, 15, 3):
        store.write(TABLE, frames.of([(time, 1)], TABLE.schema))
    assert len(store.read(TABLE).inputFiles()) == 2
    assert rows(store.read(TABLE)) == [(1, 1), (2, 1), (3, 1), (15, 1)]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_store_rejects_mismatched_settings(spark, tmp_path):
    Store(spark, str(tmp_path), {"slot": 120}).commit()
    with pytest.raises(ValueError, match="was built with"):
        Store(spark, str(tmp_path), {"slot": 60})


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    source_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id % 20 AS time", "id AS num"
    )
    flaky_df = source_df.mapInArrow(fail_first_attempt, TABLE.schema)
    materialized_df, metrics = materialize_with_metrics(flaky_df, count=F.count("*"))
    store = Store(spark, str(tmp_path))
    store.write(TABLE, flaky_df)
    assert (
        materialized_df.count()
        == metrics["count"]
        == store.read(TABLE).count()
        == 100_000
    )


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleanup_preserves_parent(
    spark,
):
    with ScratchFolder(spark, "test") as scratch:
        scratch_dir = Path(scratch.uri)
        assert scratch_dir.is_dir() and scratch_dir.parent == Path(
            spark.conf.get(CHECKPOINT_DIR_KEY)
        )
    assert not scratch_dir.exists() and scratch_dir.parent.is_dir()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)
