"""Tests that streaming job results are independent of micro-batch boundaries and restarts."""

import math
import os
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowscope.queries import plain_sql, streams
from flowscope.queries.feed import REJECT_COUNTS_SQL
from flowscope.sources import job_store
from flowscope.sources.tables import read_table, table_path
from flowscope.streaming.activity import DeviceSessions, HourlyTotals
from flowscope.streaming.adaptive_shedding import AdaptiveShedding
from flowscope.streaming.ingest import FlowDeduplicator, FeedHealth, FlowIngest
from flowscope.streaming.leaders import ApproxHeavyHitters, DecayedTopK
from flowscope.streaming.live_monitor import LiveMonitor
from flowscope.streaming.one_time_alerts import ClosedHourAlerts, QuotaAlerts
from flowscope.streaming.replay import replay
from flowscope.streaming.retention import FlowRetention
from flowscope.streaming.shedding import (
    BudgetShedding,
    ReservoirMonitor,
    SystematicMonitor,
)
from flowscope.streaming.time_windows import TimeWindowMonitor
from tests import brute_force
from tests.builders import make_flow, make_dataframe, make_message, make_payload
from tests.checks import assert_matches_sql, assert_rows, run_sql

# Four batches: smaller than a window, unevenly sized, smaller than a slide, and the remaining rows.
BATCH_BOUNDARIES = (0, 61, 329, 333, None)


@pytest.fixture
def run_with_stops(spark, odd_tables, tmp_path, monkeypatch):
    """Run a job over four batches, injecting failures just before one commit and after the next."""
    original_create_text = job_store.create_text
    pending_failures = {"1.json": "before", "2.json": "after"}

    def flaky_create_text(session, path, text):
        failure_point = pending_failures.pop(os.path.basename(path), None)
        if failure_point != "before":
            original_create_text(session, path, text)
        if failure_point:
            raise InterruptedError("planned stop")

    def run_job(job_type, **settings):
        input_dir = tmp_path / "input"
        input_dir.mkdir()
        table_name = (
            "flows" if job_type.feed.id_column == "flow_id" else "flow_messages"
        )
        table = pq.read_table(table_path(odd_tables, table_name)).sort_by(
            job_type.feed.id_column
        )
        for batch_number, (start, end) in enumerate(
            pairwise(BATCH_BOUNDARIES), start=1
        ):
            pq.write_table(table[start:end], input_dir / f"{batch_number}.parquet")
            os.utime(
                input_dir / f"{batch_number}.parquet", (batch_number, batch_number)
            )

        def create_job():
            return job_type(spark, str(input_dir), str(tmp_path / "output"), **settings)

        monkeypatch.setattr(job_store, "create_text", flaky_create_text)
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="planned stop"):
                create_job().catch_up(files_per_batch=1)
        job = create_job()
        job.catch_up(files_per_batch=1)
        return job

    return run_job


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (FlowRetention, streams.FLOW_RETENTION_SQL),
        (FeedHealth, streams.STREAM_FEED_HEALTH_SQL),
        (FlowDeduplicator, streams.STREAM_DROP_REPEATS_SQL),
        (HourlyTotals, streams.STREAM_HOURLY_TOTALS_SQL),
        (DeviceSessions, streams.STREAM_DEVICE_SESSIONS_SQL),
        (QuotaAlerts, streams.STREAM_QUOTA_ALERTS_SQL),
        (DecayedTopK, streams.STREAM_DECAYED_TOP_K_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_matches_sql_across_restarts(
    run_with_stops, odd_tables, job_type, statement
):
    assert_matches_sql(run_with_stops(job_type).result(), odd_tables, statement)


def test_live_monitor_reports_windows_and_rejects_exactly_once(
    run_with_stops, odd_tables
):
    job = run_with_stops(LiveMonitor)
    assert_matches_sql(job.result(), odd_tables, streams.LIVE_MONITOR_SQL)
    assert_matches_sql(job.rejects(), odd_tables, REJECT_COUNTS_SQL)
    assert job.read(job.RECENT).count() < 100


def test_live_monitor_records_threshold_history_by_window(spark, tmp_path):
    paths = (str(tmp_path / "input"), str(tmp_path / "output"))
    for first_id, k in [(0, 1), (2, 1), (4, 2)]:
        messages = [
            make_message(n, make_payload(make_flow(n, "ab"[n % 2])))
            for n in (first_id, first_id + 1)
        ]
        make_dataframe(spark, "flow_messages", messages).write.mode("append").parquet(
            paths[0]
        )
        job = LiveMonitor(
            spark, *paths, window_size=2, slide=2, k=k, scopes=["sliding"]
        )
        job.catch_up()
    assert_rows(job.thresholds(), [(0, 0.1, 1, 2.0), (2, 0.1, 2, 2.0)])
    top_k_counts_df = (
        job.result().filter("monitor = 'top_k'").groupBy("window_id").count()
    )
    assert_rows(top_k_counts_df, [(0, 1), (1, 1), (2, 2)])


def test_systematic_monitor_counts_each_message_exactly_once(
    run_with_stops, odd_tables
):
    job = run_with_stops(SystematicMonitor)
    assert_matches_sql(job.result(), odd_tables, streams.STREAM_SYSTEMATIC_MONITOR_SQL)
    assert_matches_sql(
        job.outcomes(), odd_tables, streams.STREAM_SYSTEMATIC_REJECTS_SQL
    )


@pytest.mark.parametrize(
    "job_type",
    [
        FlowIngest,
        LiveMonitor,
        SystematicMonitor,
        AdaptiveShedding,
        ClosedHourAlerts,
        TimeWindowMonitor,
        QuotaAlerts,
        FlowDeduplicator,
    ],
)
def test_out_of_order_file_is_rejected_before_any_write(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path / "input"), str(tmp_path / "output"))

    def ingest_batch(*ids: int) -> None:
        rows = [
            make_flow(n, "a") | make_message(n, make_payload(make_flow(n, "a")))
            for n in ids
        ]
        table_name = "flows" if job.feed.id_column == "flow_id" else "flow_messages"
        make_dataframe(spark, table_name, rows).write.mode("append").parquet(
            job.input_path
        )
        job.catch_up()

    ingest_batch(1, 5)
    with pytest.raises(StreamingQueryException, match="out of order"):
        ingest_batch(4, 9)
    assert job.store.latest().step == 0
    assert not list(tmp_path.glob("output/**/step=1"))


def test_every_message_is_ingested_or_quarantined(run_with_stops, odd_tables):
    job = run_with_stops(FlowIngest)
    assert_matches_sql(job.result(), odd_tables, streams.READ_FLOW_STREAM_SQL)
    rejects_df = job.read(job.REJECTS)
    assert_rows(
        rejects_df.groupBy("reason").count(), run_sql(odd_tables, REJECT_COUNTS_SQL)
    )
    invalid_sql = f"SELECT msg_id, payload FROM flow_messages ANTI JOIN {plain_sql.VALID_MESSAGES}"
    assert_matches_sql(
        rejects_df.drop("reason"), odd_tables, f"{invalid_sql} USING (msg_id)"
    )


def test_closed_hour_alerts_quarantine_late_flows_and_evict_state(
    run_with_stops, odd_tables
):
    job = run_with_stops(ClosedHourAlerts)
    assert_matches_sql(job.result(), odd_tables, streams.STREAM_CLOSED_HOUR_ALERTS_SQL)
    late_flows_sql = """FROM flows
              QUALIFY max(flow_time) OVER (ORDER BY flow_id)
                      >= floor(flow_time / 3600) * 3600 + 7200"""
    assert_matches_sql(job.read(job.LATE), odd_tables, late_flows_sql)
    [(max_flow_time,)] = run_sql(odd_tables, "SELECT max(flow_time) FROM flows")
    assert (
        min(row.hour_start for row in job.read(job.OPEN_HOURS).collect()) + 7_200
        > max_flow_time
    )


def test_reservoir_is_bounded_deterministic_and_flags_devices(
    spark, run_with_stops, odd_tables
):
    job = run_with_stops(ReservoirMonitor, sample_size=80)
    report = job.result().collect()
    messages_df = read_table(spark, odd_tables, "flow_messages")
    assert_rows(
        replay(messages_df, ReservoirMonitor, deliveries=1, sample_size=80).result(),
        report,
    )
    assert (
        job.read(job.SAMPLE).count()
        == len({i for row in report for i in row.msg_ids})
        == 80
    )

    packets_sql = f"SELECT msg_id, src_packets::BIGINT + dst_packets FROM {plain_sql.VALID_MESSAGES}"
    packets = dict(run_sql(odd_tables, packets_sql))
    totals = {
        row.src_device: sum(packets[msg_id] for msg_id in row.msg_ids) for row in report
    }
    flagged = {
        (monitor, row.src_device, row.total_packets)
        for row in report
        for monitor in ("heavy_hitter", "top_k", "outlier")
        if row[f"is_{monitor}"]
    }
    assert flagged == set(brute_force.report(totals, 0.01, 5, 1, inclusive=False))


def test_reservoir_samples_uniformly_across_devices_and_arrival_order(spark):
    payload_expr = "concat('#1,1,pc', least(id % 10, 5), ',b,6,p,q,1,1,1,1') AS payload"
    messages_df = spark.range(60_000).selectExpr("id AS msg_id", payload_expr)
    report = replay(messages_df, ReservoirMonitor, deliveries=3).result().collect()
    shares = {row.src_device: len(row.msg_ids) / 10_000 for row in report}
    assert shares == pytest.approx(
        {f"pc{n}": 0.1 for n in range(5)} | {"pc5": 0.5}, abs=0.025
    )
    decile_counts = Counter(msg_id // 6_000 for row in report for msg_id in row.msg_ids)
    assert [decile_counts[n] / 10_000 for n in range(10)] == pytest.approx(
        [0.1] * 10, abs=0.025
    )


def test_budget_shedding_samples_uniformly_within_each_hour(spark):
    received_at = "timestamp_ntz'2025-01-01' + make_dt_interval(0, int(id div 1000)) AS received_at"
    messages_df = spark.range(40_000).selectExpr(
        "id AS msg_id", received_at, "'' AS payload"
    )
    sample_df = replay(messages_df, BudgetShedding, deliveries=3).result()
    count, mean_rank = sample_df.selectExpr(
        "count(*)", "avg((msg_id % 1000 + 0.5D) / 1000)"
    ).first()
    assert count == 4_000 and abs(mean_rank - 0.5) <= 1.5 / math.sqrt(count)


def test_budget_is_enforced_and_weights_sum_to_hourly_counts(
    spark, run_with_stops, odd_tables
):
    sample_df = run_with_stops(BudgetShedding, budget=14).result()
    messages_df = read_table(spark, odd_tables, "flow_messages")
    single_batch_df = replay(
        messages_df, BudgetShedding, deliveries=1, budget=14
    ).result()
    assert_rows(sample_df, single_batch_df.collect())
    expected_sql = """SELECT floor(epoch(received_at) / 3600)::BIGINT * 3600, least(count(*), 14),
                      count(*) / least(count(*), 14) FROM flow_messages GROUP BY 1"""
    counts_df = (
        sample_df.groupBy("hour_start", "weight")
        .count()
        .select("hour_start", "count", "weight")
    )
    assert_rows(counts_df, run_sql(odd_tables, expected_sql))


def test_adaptive_shedding_counts_each_message_exactly_once(run_with_stops, odd_tables):
    job = run_with_stops(AdaptiveShedding, first_allowance=100)
    agg_exprs = ("sum(message_count)", "max(backlog)", "min(keep_rate) < 1")
    metrics_df = job.read(job.RATES).selectExpr(*agg_exprs)
    assert_rows(
        metrics_df,
        run_sql(odd_tables, "SELECT count(*), count(*), true FROM flow_messages"),
    )


def test_approx_heavy_hitters_are_exact_when_summary_fits_all_devices(
    run_with_stops, odd_tables
):
    exact_sql = f"""SELECT src_device, sum({plain_sql.PACKETS}) AS estimated_packets FROM flows
                WHERE {plain_sql.PACKETS} > 0 AND src_device IS NOT NULL GROUP BY src_device
                QUALIFY 100 * estimated_packets >= sum(estimated_packets) OVER ()"""
    assert_matches_sql(
        run_with_stops(ApproxHeavyHitters).result(), odd_tables, exact_sql
    )


def test_approx_heavy_hitters_stay_within_error_bounds_with_small_summary(spark):
    devices = (
        ["early"] * 700
        + [f"pc{n % 900}" for n in range(5_000)]
        + ["late", "near"] * 500
    )
    flows = [
        make_flow(n, device, 3 if device == "late" else 2)
        for n, device in enumerate(devices)
    ]
    flows += [make_flow(-1, "late", -(10**6)), make_flow(-2, None, 10**6)]
    job = replay(
        make_dataframe(spark, "flows", flows),
        ApproxHeavyHitters,
        4,
        share=0.1,
        error=0.02,
    )

    exact_totals = Counter()
    for flow in flows[:-2]:
        exact_totals[flow["src_device"]] += brute_force.packets(flow)
    estimates = dict(job.result().collect())
    assert set(estimates) == {"early", "late"}
    assert all(
        abs(estimates[device] - exact_totals[device]) <= 0.02 * exact_totals.total()
        for device in estimates
    )
    assert job.read(job.SUMMARY).count() <= 50


def assert_time_windows_and_late_flows(job: TimeWindowMonitor, data_dir: str) -> None:
    assert_matches_sql(job.result(), data_dir, streams.STREAM_TIME_WINDOW_MONITOR_SQL)
    late_flows_sql = """FROM flows
              QUALIFY max(flow_time) OVER (ORDER BY flow_id)
                      >= floor(flow_time / 600) * 600 + 4200"""
    assert_matches_sql(job.read(job.LATE), data_dir, late_flows_sql)


def test_restarts_do_not_change_time_windows(run_with_stops, odd_tables):
    assert_time_windows_and_late_flows(run_with_stops(TimeWindowMonitor), odd_tables)


@pytest.mark.parametrize("deliveries", [1, 2, 12])
def test_batching_does_not_change_time_windows(spark, odd_tables, deliveries):
    job = replay(read_table(spark, odd_tables, "flows"), TimeWindowMonitor, deliveries)
    assert_time_windows_and_late_flows(job, odd_tables)


def test_time_window_accepts_late_flows_until_watermark_closes_it(spark):
    event_times = [1_000, 1_199, 1_010, 1_200, 1_020, 1_300]
    flows_df = make_dataframe(
        spark,
        "flows",
        [make_flow(n, "a", 10**n, flow_time=t) for n, t in enumerate(event_times)],
    )
    job = replay(
        flows_df, TimeWindowMonitor, deliveries=1, length=100, slide=100, wait=100
    )
    top_k_df = (
        job.result().filter("monitor = 'top_k'").select("window_start", "total_packets")
    )
    assert_rows(top_k_df, [(1_000, 101), (1_100, 10)])
    assert_rows(job.read(job.LATE).select("flow_time"), [(1_020,)])


def test_late_flow_merges_two_sessions_across_midnight(spark):
    event_times = [84_000, 87_600, 200_000, 85_800]
    flows_df = make_dataframe(
        spark,
        "flows",
        [make_flow(n, "a", flow_time=t) for n, t in enumerate(event_times)],
    )
    job = replay(flows_df, DeviceSessions, deliveries=4)
    assert job.store.latest().step == 3
    assert_rows(
        job.result(), [("a", 84_000, 87_600, 3, 3), ("a", 200_000, 200_000, 1, 1)]
    )


@pytest.mark.parametrize(
    ("job_type", "changed"),
    [
        (LiveMonitor, {"window_size": 300}),
        (LiveMonitor, {"slide": 5}),
        (SystematicMonitor, {"interval": 3}),
        (ReservoirMonitor, {"sample_size": 5}),
        (ReservoirMonitor, {"seed": 1}),
    ],
)
def test_resume_with_incompatible_settings_raises(spark, tmp_path, job_type, changed):
    paths = (str(tmp_path / "input"), str(tmp_path / "output"))
    with job_type(spark, *paths).store.next_step():
        pass
    job_type(spark, *paths, k=1)
    with pytest.raises(ValueError, match="cannot resume"):
        job_type(spark, *paths, **changed)


def test_job_fails_when_output_is_ahead_of_checkpoint(spark, tmp_path):
    job = HourlyTotals(spark, str(tmp_path / "input"), str(tmp_path / "output"))
    for _ in range(2):
        with job.store.next_step():
            pass
    make_dataframe(spark, "flows", [make_flow(1, "a")]).write.parquet(job.input_path)
    with pytest.raises(StreamingQueryException, match="its checkpoint is at 0"):
        job.catch_up()


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    job = QuotaAlerts(
        spark, str(tmp_path / "input"), str(tmp_path / "output"), quota=10
    )
    (tmp_path / "input").mkdir()
    query = job.start(every_seconds=0)
    try:
        for flow_id, packets in enumerate([6, 6, -9, 20]):
            batch_df = make_dataframe(
                spark, "flows", [make_flow(flow_id, "a", packets)]
            )
            batch_df.coalesce(1).write.mode("append").parquet(job.input_path)
            query.processAllAvailable()
            assert_rows(
                job.result().select("flow_id", "packets"), [(1, 12)] if flow_id else []
            )
    finally:
        query.stop()
