"""Tests that the CLI forwards its options to the jobs."""

from datetime import date

from flowscope.cli import build_parser, main
from flowscope.queries.catalog import ANALYSES
from tests import brute_force
from tests.builders import make_flow, make_dataframe, text_fields
from tests.checks import assert_rows


def run_command(spark, *argv) -> None:
    args = build_parser().parse_args([str(arg) for arg in argv])
    args.action(spark, args)


def test_list_prints_every_analysis_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(ANALYSES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_options_are_parsed_to_setting_types():
    argv = "daily-report in out --dates 2025-03-07 2025-03-08 --deviations 2.5".split()
    args = build_parser().parse_args(argv)
    assert args.dates == [date(2025, 3, 7), date(2025, 3, 8)]
    assert (args.deviations, args.k) == (2.5, 3)


def test_batch_job_writes_report(spark, tmp_path):
    (tmp_path / "day.csv").write_text("1,1,A,Z,6,p,q,8,1,1,1\n1,1,B,Z,6,p,q,2,1,1,1\n")
    run_command(
        spark, "static-report", tmp_path / "day.csv", tmp_path, "--share", 1, "--k", 1
    )
    assert_rows(spark.read.parquet(str(tmp_path / "report")), [("top_k", "A", 9)])


def test_streaming_job_resumes_and_state_folders_are_listed(spark, tmp_path, capsys):
    for flows in (
        [make_flow(0, "a", 4), make_flow(1, "a", 4, flow_time=-1)],
        [make_flow(2, "a", 4)],
    ):
        make_dataframe(spark, "flows", flows).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        run_command(spark, "quota-alerts", tmp_path / "in", tmp_path, "--quota", 5)
    assert_rows(
        spark.read.parquet(str(tmp_path / "alerts")).select("flow_id", "packets"),
        [(2, 8)],
    )

    run_command(spark, "folders", tmp_path)
    assert capsys.readouterr().out.splitlines() == [
        f"current {tmp_path}/usage/step=0/day=-1",
        f"current {tmp_path}/usage/step=1/day=0",
        f"superseded {tmp_path}/usage/step=0/day=0",
    ]


def test_multipart_archive_feed_is_monitored_in_line_order(
    spark, tmp_path, as_on_a_cluster
):
    flows = [make_flow(n, f"pc{n * n % 17}", n % 23, n % 5) for n in range(160)]
    (tmp_path / "day [1].csv").write_text(
        "\n".join(",".join(text_fields(flow)) for flow in flows)
    )
    for _ in range(2):
        run_command(spark, "archive-to-feed", tmp_path / "day [1].csv", tmp_path)
    assert len(list(tmp_path.glob("messages/part-*"))) == 4
    run_command(
        spark, "live-monitor", tmp_path / "messages", tmp_path, "--files-per-batch", 1
    )
    report = spark.read.parquet(str(tmp_path / "report")).drop("step")
    assert_rows(report, brute_force.dashboard(flows, 100, 10, 0.1, 3, 2))


def test_analyse_writes_result(spark, small_tables, tmp_path):
    run_command(spark, "analyse", "top_k_devices", small_tables, tmp_path)
    assert spark.read.parquet(str(tmp_path / "top_k_devices")).count() == 3
