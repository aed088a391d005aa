"""Command-line interface. Each job and query is a subcommand whose arguments come from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime, time
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postwright.operators.content import Tailoring
from postwright.plans import (
    campaigns,
    contacts,
    daily_run,
    exports,
    imports,
    ledger,
    models,
    recovery,
    run_state,
    setup,
)
from postwright.queries import get_all_queries
from postwright.session import build_session
from postwright.sources.filesystem import Location
from postwright.sources.folders import Folder
from postwright.sources.store import StaleStoreError, Store
from postwright.sources.templates import UnknownTemplateError
from postwright.streaming import jobs as live
from postwright.streaming.feeds import Feed
from postwright.streaming.rollover import roll_over
from postwright.streaming.send_logs import follow_send_logs

JOBS = (
    setup.init_store,
    setup.import_history,
    setup.attach_companies,
    setup.describe_store,
    setup.analyze_store,
    setup.read_table,
    setup.apply_retention,
    setup.compact_store,
    imports.import_accounts,
    imports.import_templates,
    imports.import_send_logs,
    imports.import_audit_logs,
    imports.import_run_state,
    contacts.check_workbooks,
    contacts.check_sheets,
    contacts.load_workbooks,
    contacts.refresh_companies,
    contacts.merge_contacts,
    contacts.migrate_companies,
    daily_run.check_attachments,
    daily_run.write_outbox,
    daily_run.record_attempts,
    daily_run.record_outcomes,
    daily_run.plan_calendar,
    run_state.adopt_run,
    run_state.abandon_run,
    run_state.update_exhausted,
    run_state.account_status,
    ledger.check_companies,
    ledger.apply_outcomes,
    ledger.upsert_ledger,
    ledger.append_send_log,
    ledger.backfill_ledger,
    ledger.mark_sent_through,
    ledger.mark_sent_by_name,
    ledger.sync_companies,
    ledger.repair_store,
    recovery.rebuild_from_send_log,
    campaigns.register_campaigns,
    campaigns.schedule_campaigns,
    campaigns.run_campaign,
    campaigns.record_external_campaign,
    campaigns.complete_campaign,
    campaigns.complete_campaigns,
    campaigns.fill_daily_metrics,
    exports.campaign_report,
    exports.export_analytics,
    exports.export_campaign_report,
    exports.export_summary_report,
    models.train_failure_model,
    models.score_failure_risk,
    models.train_industry_model,
    models.score_industry,
    live.stream_daily_counts,
    live.stream_sender_states,
    live.stream_contacts,
    live.stream_campaign_windows,
    live.stream_outcomes,
    live.stream_attempts,
    live.stream_run_status,
    follow_send_logs,
    roll_over,
)

# The library never reads the system clock. In the CLI, these parameters default to the current time.
# The run time is excluded because it identifies the run, so a retried command must use the same value.
CLOCK_PARAMETERS = ("as_of", "report_time", "today", "start")

_PARSERS = {int: int, float: float} | {
    cls: cls.fromisoformat for cls in (datetime, date, time)
}
_HELP = {
    Store: "the root folder of the store",
    Folder: "a folder of input files",
    Feed: "the folder in which files arrive",
    DataFrame: "a Parquet file or folder",
    Tailoring: "a JSON file with the sender's profile and wording by industry",
    datetime: "a time such as 2024-01-31T09:00, in UTC unless it has an offset",
    date: "a day such as 2024-01-31",
    time: "a time of day such as 14:30",
}

# Errors caused by bad input, reported as a message instead of a traceback.
_INPUT_ERRORS = (
    FileNotFoundError,
    StaleStoreError,
    UnknownTemplateError,
    run_state.UnrecordedRunError,
    ValueError,
)


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, or the first member if it is a union."""
    return next(iter(get_args(parameter.annotation)), parameter.annotation)


def _get_parameter_default(parameter: inspect.Parameter) -> object:
    if parameter.name in CLOCK_PARAMETERS:
        now = datetime.now(UTC).replace(microsecond=0)
        return now if _get_parameter_type(parameter) is datetime else now.date()
    return None if type(None) in get_args(parameter.annotation) else parameter.default


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = _get_parameter_type(parameter)
    default = _get_parameter_default(parameter)
    kwargs = (
        dict(action=argparse.BooleanOptionalAction)
        if param_type is bool
        else dict(type=_PARSERS.get(param_type, str))
    )
    option = f"--{parameter.name.replace('_', '-')}"
    if default is parameter.empty and param_type is datetime:
        parser.add_argument(option, required=True, help=_HELP[param_type], **kwargs)
    elif default is parameter.empty:
        parser.add_argument(parameter.name, help=_HELP.get(param_type), **kwargs)
    else:
        help_text = f"{_HELP.get(param_type, '')} (default: %(default)s)"
        parser.add_argument(option, default=default, help=help_text, **kwargs)
    if param_type is Folder:
        parser.add_argument(
            "--pattern",
            default=Folder.pattern,
            help="read only files whose names match this glob",
        )
    if param_type is Feed:
        parser.add_argument(
            "--file-format", choices=["parquet", "csv"], default=Feed.file_format
        )
        parser.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
        parser.add_argument(
            "--interval",
            help="keep running, with a batch at intervals such as '1 minute'",
        )


def _add_command(subparsers, function: Callable) -> None:
    doc = inspect.getdoc(function).replace("%", "%%")
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=doc.partition("\n")[0],
        description=doc,
    )
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if _get_parameter_type(parameter) is not SparkSession:
            _add_argument(parser, parameter)
    parser.add_argument(
        "--output", help="write result tables in full to this new folder, as Parquet"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postwright", description="Spark jobs for e-mail outreach data."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a report, or try a job out, without changing anything."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for function in get_all_queries().values():
        _add_command(query_subparsers, function)
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    value = getattr(args, parameter.name, None)
    builders = {
        SparkSession: lambda: spark,
        Store: lambda: Store(spark, value),
        Folder: lambda: Folder(value, args.pattern),
        Feed: lambda: Feed(
            value, args.file_format, args.files_per_batch, args.interval
        ),
        DataFrame: lambda: spark.read.parquet(value),
        Tailoring: lambda: value
        and Tailoring.from_json(Location(spark, value).read_text()),
    }
    return builders.get(_get_parameter_type(parameter), lambda: value)()


def _output_result(result: object, output_path: str | None) -> None:
    """Await a streaming query, show or write a DataFrame, or print any other value. Recurse into dicts and dataclasses."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif is_dataclass(result) or isinstance(result, dict):
        for name, value in (
            result if isinstance(result, dict) else vars(result)
        ).items():
            print(f"{name}:", end="\n" if isinstance(value, DataFrame | dict) else " ")
            _output_result(value, output_path and f"{output_path}/{name}")
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command in the given Spark session."""
    parameters = inspect.signature(args.function).parameters
    try:
        result = args.function(
            **{
                name: _resolve_argument(spark, parameter, args)
                for name, parameter in parameters.items()
            }
        )
    except _INPUT_ERRORS as error:
        raise SystemExit(f"postwright: {error}") from error
    _output_result(result, args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postwright").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)
