"""Test batch job reruns, partial runs and interruptions on files with synthetic malformed lines."""

from datetime import date

import pytest

from flowscope.functions.clock import DAY
from flowscope.plans.archive_jobs import (
    load_archive,
    merge_archive_totals,
    publish_archive_as_feed,
    read_merged_totals,
)
from flowscope.plans.reports import (
    publish_daily_report,
    publish_monitor_report,
    publish_static_report,
)
from flowscope.session import settings
from flowscope.sources import job_store
from flowscope.sources.tables import table_path
from tests.builders import make_flow, write_tables
from tests.checks import assert_rows

MONDAY_CSV = """\
1,1,A,Z,6,p,q,10,5,1,1
2,1,A,Z,6,p,q,,7,1,1,extra

3,1,B,Z,6,p,q,2147483648,4,1,1
4,1,,Z,6,p,q,100,100,1,1
5,1,"C, spare",Z,6,p,q,"+2",003
"""
TUESDAY_CSV = "6,1,B,Z,6,p,q,1, 9 ,1,1\r\n"


@pytest.fixture
def archive(tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    (archive_dir / "day 1+%.csv").write_text(MONDAY_CSV)
    return archive_dir


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_rerun_overwrites_only_the_report(spark, archive, output):
    publish_static_report(spark, str(archive), str(output))
    (output / "notes.txt").write_text("kept")
    publish_static_report(
        spark, str(archive), str(output), share=0.5, k=1, deviations=0
    )
    expected = [(monitor, "A", 22) for monitor in ("heavy_hitter", "top_k", "outlier")]
    assert_rows(spark.read.parquet(str(output / "report")), expected)
    assert (output / "notes.txt").exists()


def test_reloading_file_overwrites_only_its_rows(spark, archive, output, tmp_path):
    load_archive(spark, str(archive), str(output))
    tuesday_file = tmp_path / "day 2.csv"
    tuesday_file.write_text(TUESDAY_CSV)
    load_archive(spark, str(tuesday_file), str(output))
    table = load_archive(spark, str(archive), str(output))
    monday = [
        ("A", 10, 5),
        ("A", None, 7),
        ("B", None, 4),
        (None, 100, 100),
        ("C, spare", 2, 3),
    ]
    assert_rows(
        table.select("file_name", "src_device", "src_packets", "dst_packets"),
        [*(("day 1+%.csv", *row) for row in monday), ("day 2.csv", "B", 1, None)],
    )


def test_load_tolerates_line_with_many_extra_fields(spark, archive, output):
    (archive / "day 1+%.csv").write_text("1,1,A" + ",x" * 50_000)
    assert_rows(
        load_archive(spark, str(archive), str(output)).select("src_device"), [("A",)]
    )


def test_feed_preserves_line_order_across_files_and_splits(spark, archive, output):
    day2_lines = [f"line {number}" for number in range(500)]
    (archive / "day 2.csv").write_text("\n".join(day2_lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        feed = publish_archive_as_feed(spark, str(archive), str(output))
    assert_rows(
        feed,
        enumerate(
            (f"#{line}" for line in MONDAY_CSV.splitlines() + day2_lines), start=1
        ),
    )


def test_merge_is_incremental_and_recovers_from_interruption(
    spark, archive, output, monkeypatch
):
    initial_totals = merge_archive_totals(spark, str(archive), str(output)).collect()
    (archive / "day 1+%.csv").write_text("1,1,not read again,Z,6,p,q,1,1,1,1")
    (archive / "day 0.csv").write_text(TUESDAY_CSV)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job_store, "create_text", raise_interrupted)
        merge_archive_totals(spark, str(archive), str(output))
    assert_rows(read_merged_totals(spark, str(output)), initial_totals)

    for _ in range(2):
        assert_rows(
            merge_archive_totals(spark, str(archive), str(output)),
            [
                ("A", 2, 10, 12, 22, "day 1+%.csv"),
                ("B", 2, 1, 4, 5, "day 1+%.csv"),
                ("C, spare", 1, 2, 3, 5, "day 1+%.csv"),
            ],
        )


def test_monitor_report_validates_slide_and_overwrites_output(spark, tmp_path, output):
    path = table_path(
        write_tables(tmp_path, flows=[make_flow(n, "a") for n in range(3)]), "flows"
    )
    with pytest.raises(ValueError):
        publish_monitor_report(spark, path, str(output), window_size=2, slide=3)
    assert (
        publish_monitor_report(spark, path, str(output), window_size=2, slide=1).count()
        == 12
    )
    assert publish_monitor_report(spark, path, str(output)).count() == 0


def test_rerun_overwrites_only_requested_date_partitions(spark, tmp_path, output):
    def publish(flows, **options):
        path = table_path(write_tables(tmp_path, flows=flows), "flows")
        report = publish_daily_report(spark, path, str(output), **options)
        return report.filter("monitor = 'top_k'").select("flow_date", "src_device")

    days = [date(1970, 1, day) for day in (1, 2, 3)]
    publish([make_flow(n, "old", flow_time=n * DAY) for n in range(3)])
    rerun = publish(
        [make_flow(n, "new", flow_time=n * DAY) for n in range(2)], dates=days[1:]
    )
    assert_rows(rerun, [(days[0], "old"), (days[1], "new")])
    assert (output / "report" / "flow_date=1970-01-02").is_dir()
