"""Tests for job state and scratch storage: commit visibility and cleanup of old versions."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from flowscope.sources.job_store import JobStore, AppendOnlyTable, Table
from flowscope.sources.scratch import IterationTable, get_checkpoint_folder
from tests.checks import assert_rows

EVENTS = AppendOnlyTable("events", "id BIGINT")
LATEST = Table("latest", "id BIGINT")
DAILY = Table("daily", "id BIGINT", period="int(id div 10)")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    store = JobStore(spark, str(tmp_path), {})

    def write_step(value: int, fail: bool = False) -> None:
        with store.next_step() as step:
            step.append(EVENTS, spark.range(value, value + 1))
            step.replace(LATEST, spark.range(value, value + 1))
            step.counters["last"] = value
            if fail:
                raise InterruptedError

    def read_committed_state() -> tuple:
        commit = store.latest()
        return (
            ids(commit.read(EVENTS)),
            ids(commit.read(LATEST)),
            commit.counters.get("last"),
        )

    assert read_committed_state() == ([], [], None)
    write_step(1)
    with pytest.raises(InterruptedError):
        write_step(2, fail=True)
    assert read_committed_state() == ([1], [1], 1)
    write_step(2)
    assert read_committed_state() == ([1, 2], [2], 2)


def test_replace_periods_overwrites_only_specified_partitions(spark, tmp_path):
    store = JobStore(spark, str(tmp_path), {})
    with store.next_step() as step:
        step.replace_periods(DAILY, [], spark.range(0, 30, 10))
    with store.next_step() as step:
        step.replace_periods(DAILY, [1, 2], spark.range(25, 40, 10))
    assert ids(store.latest().read(DAILY)) == [0, 25, 35]
    assert ids(store.latest().read(DAILY, periods=[0, 1, 3])) == [0, 35]


def test_cleanup_deletes_only_versions_from_current_run(spark, tmp_path):
    for step_count in (1, 11):
        store = JobStore(spark, str(tmp_path), {})
        for _ in range(step_count):
            with store.next_step() as step:
                step.replace(LATEST, spark.range(1))
    retained_versions = {path.name for path in (tmp_path / "latest").iterdir()}
    assert retained_versions == {"step=0", "step=10", "step=11"}


def test_resume_with_different_settings_raises(spark, tmp_path):
    with JobStore(spark, str(tmp_path), {"sizes": (1, 2)}).next_step():
        pass
    JobStore(spark, str(tmp_path), {"sizes": (1, 2)})
    with pytest.raises(ValueError, match="cannot resume"):
        JobStore(spark, str(tmp_path), {"sizes": (1, 3)})


def test_iteration_table_keeps_only_latest_version_in_checkpoint_dir(spark):
    table = IterationTable(spark, "test")
    df = spark.range(1)
    for _ in range(3):
        df = table.replace(df.selectExpr("id + 1 AS id"))
    assert_rows(df, [(3,)])
    version_dir = Path(urlparse(df.inputFiles()[0]).path).parent
    assert list(version_dir.parent.iterdir()) == [version_dir]
    assert version_dir.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
