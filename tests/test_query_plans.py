"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from flowscope.queries.catalog import ANALYSES
from flowscope.sources.archive import scan_flows_csv
from tests.checks import final_plan


@pytest.fixture
def plan_of(spark, small_tables):
    return lambda name: final_plan(ANALYSES[name](spark, small_tables))


@pytest.fixture
def all_plans_of(spark, plan_of, monkeypatch):
    """Return a function that concatenates an analysis's final plan and its checkpoint plans."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(final_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    return lambda name: "\n".join([plan_of(name), *plans])


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"[+:]- (\*\(\d+\) )?{node_pattern}", plan))


def test_totals_use_one_pruned_scan_and_one_shuffle_with_partial_aggregation(plan_of):
    plan = plan_of("device_totals")
    assert (
        "ReadSchema: struct<src_device:string,src_packets:int,dst_packets:int>" in plan
    )
    assert "PushedFilters: [IsNotNull(src_device)]" in plan
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "destination_report",
        "with_population_stats",
        "threshold_sweep",
        "time_window_monitor",
        "heavy_changers",
        "external_bandwidth_hitters",
    ],
)
def test_statistics_and_selection_share_one_scan_of_the_flows(all_plans_of, name):
    plan = all_plans_of(name)
    assert count_plan_nodes(plan, r"FileScan parquet \[[^\]]*(src|dst)_device") == 1
    assert not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name", ["sliding_totals", "sliding_top_k", "sliding_outliers"]
)
def test_sliding_windows_shuffle_the_numbered_flows_once(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "service_top_devices",
        "time_window_monitor",
        "heavy_hitter_drilldown",
        "per_device_reservoir",
    ],
)
def test_per_group_top_k_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["top_k_devices", "top_conversations", "reservoir_sample"]
)
def test_global_top_k_avoids_full_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "Exchange SinglePartition" not in plan


def test_message_is_split_once(plan_of):
    assert plan_of("filter_counter_range").count("split(") == 1


def test_file_name_filter_prunes_other_archive_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,1,A,Z,6,p,q,1,1,1,1")
    # Deliberately invalid gzip data: the read fails unless this file is pruned.
    (tmp_path / "b.csv.gz").write_text("not compressed")
    assert (
        len(
            scan_flows_csv(spark, str(tmp_path)).filter("file_name = 'a.csv'").collect()
        )
        == 1
    )
