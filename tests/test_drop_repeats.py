"""Tests that deduplication scans each batch at most twice, regardless of its contents."""

from flowscope.functions.clock import HOUR
from flowscope.streaming.ingest import FlowDeduplicator
from tests.builders import INT_MAX, INT_MIN, make_flow, make_dataframe
from tests.checks import assert_rows


def count_scanned_rows(job: FlowDeduplicator, flows: list[dict]) -> int:
    """Process one batch and return the number of input rows read, summed over all scans."""
    make_dataframe(job.spark, "flows", flows).write.mode("append").parquet(
        job.input_path
    )
    query = job.start(every_seconds=0)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_deduplicates_old_and_new_hours_in_at_most_two_scans(spark, tmp_path):
    job = FlowDeduplicator(spark, str(tmp_path / "input"), str(tmp_path / "output"))
    times = [None, INT_MIN, -1, 5 * HOUR, 6 * HOUR - 1, INT_MAX]
    initial = [make_flow(n, None, None, flow_time=time) for n, time in enumerate(times)]
    unseen = [
        make_flow(10, "", None, flow_time=None),
        make_flow(11, "a", flow_time=6 * HOUR),
    ]
    duplicates = [
        {**record, "flow_id": 20 + record["flow_id"]} for record in initial + unseen
    ]
    new_hour_flows = [make_flow(50, "a", flow_time=9 * HOUR)]
    for batch in ([], initial + initial, [], unseen + duplicates, new_hour_flows):
        assert len(batch) <= count_scanned_rows(job, batch) <= 2 * len(batch)
    assert_rows(
        job.result(), [record.values() for record in initial + unseen + new_hour_flows]
    )
