"""Load shedding adapts to monitor throughput, and sample weights correct for dropped messages."""

import pytest
from pyspark.errors import StreamingQueryException

from flowscope.streaming import adaptive_shedding
from flowscope.streaming.adaptive_shedding import AdaptiveShedding


class FakeClockMonitor(AdaptiveShedding):
    """The real job with a fake clock that advances ``cost`` seconds per sampled message."""

    cost = 0.0
    clock = 0.0
    fails = False

    def _monitor(self, batch, step, keep_rate):
        super()._monitor(batch, step, keep_rate)
        self.clock += 1 + self.cost * keep_rate * batch.count()
        if self.fails:
            raise InterruptedError("planned stop")

    def receive(self, ids: range) -> None:
        payload = (
            "concat('#1,1,pc', id % 3, ',b,6,p,q,', 1 + id % 7, ',0,1,1') AS payload"
        )
        messages = self.spark.range(ids.start, ids.stop).selectExpr(
            "id AS msg_id", payload
        )
        messages.coalesce(1).write.mode("append").parquet(self.input_path)

    def logged(self, column: str) -> list:
        return [
            row[column] for row in self.read(self.RATES).orderBy("batch_id").collect()
        ]


@pytest.fixture
def job(spark, tmp_path, monkeypatch) -> FakeClockMonitor:
    paths = (str(tmp_path / "input"), str(tmp_path / "output"))
    monitor = FakeClockMonitor(spark, *paths, max_delay=10, first_allowance=3_000)
    monkeypatch.setattr(adaptive_shedding, "monotonic", lambda: monitor.clock)
    return monitor


def test_keep_rate_drops_during_slowdown_then_recovers(job):
    for batch_id, cost in enumerate([0.001, 0.03, 0.03, 0.03, 0.0001, 0.0001, 0.0001]):
        job.cost = cost
        job.receive(range(3_000 * batch_id, 3_000 * (batch_id + 1)))
        job.catch_up()
    rates = job.logged("keep_rate")
    assert rates[:2] == [1, 1] and rates[2:5] == pytest.approx([0.1] * 3, abs=0.015)
    assert rates[5] > 0.9 and rates[6] == 1
    assert job.logged("seconds")[3] == pytest.approx(10, rel=0.02)

    totals = job.result().collect()
    assert sorted(row.src_device for row in totals) == ["pc0", "pc1", "pc2"]
    for row in totals:
        assert (
            abs(row.estimated_packets - 28_000) < 3 * row.standard_error < 0.1 * 28_000
        )


def test_keep_rate_drops_for_bursts_but_not_small_batches(job):
    for ids in (range(5), range(5, 10), range(10, 3_000), range(3_000, 603_000)):
        job.cost = 0.003
        job.receive(ids)
        job.catch_up()
    assert job.logged("keep_rate") == [1, 1, 1, 0.01]


def test_retried_batch_reuses_keep_rate_despite_larger_backlog(job):
    job.fails = True
    job.receive(range(6_000))
    with pytest.raises(StreamingQueryException, match="planned stop"):
        job.catch_up()
    job.fails = False
    job.receive(range(6_000, 30_000))
    job.catch_up()
    assert job.logged("backlog") == [6_000, 24_000]
    assert job.logged("keep_rate")[0] == 0.5
