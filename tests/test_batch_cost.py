"""Streaming jobs handle a very late flow by reprocessing only its hour, not the full history."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowscope.functions.clock import DAY, HOUR
from flowscope.streaming.activity import DeviceSessions, HourlyTotals
from flowscope.streaming.ingest import FlowDeduplicator
from flowscope.streaming.retention import FlowRetention
from tests.builders import make_flow, make_dataframe
from tests.checks import assert_rows

DEVICE_COUNT = 20
WEEK_OF_FLOWS = [
    make_flow(DEVICE_COUNT * hour + n, f"pc{n}", flow_time=HOUR * hour + n)
    for hour in range(0, 7 * 24, 4)
    for n in range(DEVICE_COUNT)
]


def ingest_flows(job, flows: list[dict]) -> None:
    make_dataframe(job.spark, "flows", flows).write.mode("append").parquet(
        job.input_path
    )
    job.catch_up()


def corrupt_parquet_data(file: Path) -> bytes:
    """Zero out a Parquet file's data, leaving the footer intact, and return the original bytes."""
    content = file.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    file.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    file.with_name(f".{file.name}.crc").unlink()
    return content


@pytest.mark.parametrize(
    ("job_type", "rows_written", "rows_added"),
    [
        (HourlyTotals, DEVICE_COUNT, 0),
        (DeviceSessions, DEVICE_COUNT, 0),
        (FlowDeduplicator, 1, 1),
    ],
)
def test_late_flow_touches_only_its_partition(
    spark, tmp_path, job_type, rows_written, rows_added
):
    job = job_type(spark, str(tmp_path / "input"), str(tmp_path / "output"))
    ingest_flows(job, WEEK_OF_FLOWS)
    files = list(tmp_path.glob("output/**/*.parquet"))
    originals = {
        file: corrupt_parquet_data(file) for file in files if "hour=0" not in file.parts
    }
    assert len(originals) >= 41

    ingest_flows(job, [make_flow(10**6, "pc3", flow_time=100)])
    written = tmp_path.glob("output/**/step=1/**/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written) == rows_written
    for file, content in originals.items():
        file.write_bytes(content)
    assert job.result().count() == len(WEEK_OF_FLOWS) + rows_added


def test_retention_rolls_up_history_without_rereading_input(spark, tmp_path):
    paths = (str(tmp_path / "input"), str(tmp_path / "output"))
    batches = [
        [
            make_flow(0, "a", 1, None, flow_time=10),
            make_flow(1, "a", 2, None, flow_time=HOUR),
            make_flow(2, None),
        ],
        [
            make_flow(3, "a", 4, 1, flow_time=DAY + 5),
            make_flow(4, "a", 8, 1, flow_time=DAY + 6),
        ],
        [
            make_flow(5, "a", 16, 1, flow_time=2 * DAY + 7),
            make_flow(6, "a", 32, None, flow_time=20),
        ],
    ]
    for flows in batches:
        job = FlowRetention(spark, *paths, hourly_age=1, daily_age=2)
        ingest_flows(job, flows)
        for file in tmp_path.glob("input/*.parquet"):
            file.unlink()
    job.catch_up()
    expected = [
        ("day", 0, "a", None, 3, 35, None),
        ("flow", 0, None, 2, 1, 1, 0),
        ("hour", DAY, "a", None, 2, 12, 2),
        ("flow", 2 * DAY + 7, "a", 5, 1, 16, 1),
    ]
    assert_rows(job.result(), expected)
    assert_rows(job.read(job.RECENT), [tuple(batches[2][0].values())])
