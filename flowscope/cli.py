"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from flowscope.plans.archive_jobs import (
    load_archive,
    merge_archive_totals,
    publish_archive_as_feed,
)
from flowscope.plans.link_capacity import publish_link_capacity
from flowscope.plans.packet_summaries import store_packet_summaries
from flowscope.plans.replay_audit import audit_archive_replay
from flowscope.plans.reports import (
    publish_daily_report,
    publish_monitor_report,
    publish_static_report,
)
from flowscope.queries.catalog import ANALYSES
from flowscope.session import build_session
from flowscope.sources.job_store import Commit
from flowscope.sources.tables import replace_table
from flowscope.streaming.activity import DeviceSessions, HourlyTotals
from flowscope.streaming.adaptive_shedding import AdaptiveShedding
from flowscope.streaming.ingest import FlowDeduplicator, FeedHealth, FlowIngest
from flowscope.streaming.job import StreamJob
from flowscope.streaming.leaders import ApproxHeavyHitters, DecayedTopK
from flowscope.streaming.live_monitor import LiveMonitor
from flowscope.streaming.one_time_alerts import ClosedHourAlerts, QuotaAlerts
from flowscope.streaming.retention import FlowRetention
from flowscope.streaming.shedding import (
    BudgetShedding,
    ReservoirMonitor,
    SystematicMonitor,
)
from flowscope.streaming.time_windows import TimeWindowMonitor

BATCH_JOBS = {
    "static-report": publish_static_report,
    "monitor-report": publish_monitor_report,
    "daily-report": publish_daily_report,
    "load-archive": load_archive,
    "archive-to-feed": publish_archive_as_feed,
    "replay-audit": audit_archive_replay,
    "link-capacity": publish_link_capacity,
    "merge-totals": merge_archive_totals,
    "packet-summaries": store_packet_summaries,
}

STREAM_JOBS = {
    "live-monitor": LiveMonitor,
    "time-window-monitor": TimeWindowMonitor,
    "systematic-monitor": SystematicMonitor,
    "reservoir-monitor": ReservoirMonitor,
    "budget-shedding": BudgetShedding,
    "adaptive-shedding": AdaptiveShedding,
    "ingest": FlowIngest,
    "feed-health": FeedHealth,
    "drop-repeats": FlowDeduplicator,
    "hourly-totals": HourlyTotals,
    "retention": FlowRetention,
    "sessions": DeviceSessions,
    "closed-hour-alerts": ClosedHourAlerts,
    "quota-alerts": QuotaAlerts,
    "decayed-top-k": DecayedTopK,
    "approx-heavy-hitters": ApproxHeavyHitters,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "flowscope", description="Network-flow analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made analyses.")

    analyse_parser = subparsers.add_parser("analyse", help="Run a ready-made analysis.")
    analyse_parser.add_argument("name", choices=ANALYSES, metavar="NAME")
    analyse_parser.add_argument(
        "input_path", help="folder that holds flows.parquet and the other tables"
    )
    analyse_parser.add_argument(
        "output_path", nargs="?", help="folder to write to; else print a preview"
    )
    analyse_parser.set_defaults(action=_run_analysis)

    folders_parser = subparsers.add_parser(
        "folders", help="List a job's current and superseded folders."
    )
    folders_parser.add_argument("output_path")
    folders_parser.set_defaults(action=_list_folders)

    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        job_parser = add_job_subcommand(subparsers, name, job)
        if name in STREAM_JOBS:
            job_parser.add_argument(
                "--files-per-batch", type=int, help="default: all that wait"
            )
            job_parser.add_argument(
                "--follow", type=int, metavar="SECONDS", help="keep polling"
            )
    return parser


def add_job_subcommand(
    subparsers: argparse.Action, name: str, job: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand that calls ``job`` with a session, input and output paths, and options."""
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    job_parser.add_argument("input_path")
    job_parser.add_argument("output_path")
    for parameter in _get_job_options(job):
        _add_option(job_parser, parameter)
    job_parser.set_defaults(action=_run_job, job=job)
    return job_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, analysis in ANALYSES.items():
            print(f"{name:28} {inspect.getdoc(analysis)}")
        return
    run_command(parser, arguments)


def run_command(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    """Run a subcommand in a new session, exiting with a message on invalid options or input."""
    spark = build_session(f"flowscope {arguments.command}")
    try:
        arguments.action(spark, arguments)
    except (AnalysisException, ValueError) as error:
        parser.exit(2, f"flowscope: {error}\n")
    finally:
        spark.stop()


def _run_analysis(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = ANALYSES[arguments.name](spark, arguments.input_path)
    if arguments.output_path:
        replace_table(result, arguments.output_path, arguments.name)
    else:
        result.show(truncate=False)


def _list_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    commit = Commit(spark, arguments.output_path)
    for path in commit.current_paths():
        print("current", path)
    for path in commit.superseded_paths():
        print("superseded", path)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    result = arguments.job(
        spark, arguments.input_path, arguments.output_path, **options
    )
    if not isinstance(result, StreamJob):
        return
    if arguments.follow is None:
        result.catch_up(arguments.files_per_batch)
    else:
        result.start(arguments.follow, arguments.files_per_batch).awaitTermination()


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_sequence = get_origin(parameter.annotation) is Sequence
    value_type = (
        get_args(parameter.annotation)[0] if is_sequence else parameter.annotation
    )
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if is_sequence else None,
        required=required,
        default=parameter.default,
        help="required" if required else f"default: {parameter.default}",
    )
