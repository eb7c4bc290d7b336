"""Compare each built-in analysis with its reference SQL."""

import pytest

from flowscope.queries.catalog import ANALYSES, get_reference_sql
from tests.checks import assert_matches_sql, run_sql

ANALYSES_WITH_SQL = [name for name in ANALYSES if get_reference_sql(name)]
END_TO_END_JOBS = (
    "static_report",
    "monitor_report",
    "live_monitor",
    "stream_systematic_monitor",
    "stream_reservoir_monitor",
    "archive_replay_audit",
    "site_link_capacity",
    "flow_retention",
)


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_large_table_code_paths_match_sql_on_edge_cases(
    spark, odd_tables, as_on_a_cluster, name
):
    assert run_sql(
        odd_tables, get_reference_sql(name)
    ), "an empty result would prove nothing"
    assert_matches_sql(
        ANALYSES[name](spark, odd_tables), odd_tables, get_reference_sql(name)
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_matches_sql_on_one_week_of_traffic(spark, medium_tables, name):
    assert_matches_sql(
        ANALYSES[name](spark, medium_tables), medium_tables, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", ["static_report", "write_report", "daily_report"])
def test_edge_case_tables_contain_twenty_sigma_outlier(odd_tables, name):
    outliers_sql = (
        f"SELECT src_device FROM ({get_reference_sql(name)}) WHERE monitor = 'outlier'"
    )
    assert run_sql(odd_tables, outliers_sql) == [("giant",)]


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=() if name in END_TO_END_JOBS else pytest.mark.slow)
        for name in ANALYSES
    ],
)
def test_empty_tables(spark, empty_tables, name):
    result = ANALYSES[name](spark, empty_tables)
    if name in ANALYSES_WITH_SQL:
        assert_matches_sql(result, empty_tables, get_reference_sql(name))
    else:
        assert result.collect() == []
