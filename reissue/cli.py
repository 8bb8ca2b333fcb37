"""Ingest, stage and validate reissued reports."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reissue.jobs import (
    backfill,
    ingest_csv,
    ingest_lake,
    land,
    maintenance,
    refresh,
    replace_year,
    upsert,
)
from reissue.jobs.exports import list_exports_by_arrival
from reissue.jobs.newest_years import load_latest_exports
from reissue.operators.combine import union_all
from reissue.plans.index import PLANS
from reissue.quality import checks, freshness, loads
from reissue.registry import REPORTS, VIDEO_DEVICE, ReferralReport, Report, VideoReport
from reissue.session import build_session, checkpoint_frame
from reissue.sources.drop import DropFolder
from reissue.sources.lake import ParquetLake
from reissue.sources.registry_file import format_registry, read_registry
from reissue.sources.video_list import read_video_list
from reissue.streaming.loads import stream_csv_files, stream_lake_objects
from reissue.streaming.models import live_winners_table, device_totals_state_table
from reissue.streaming.running import StreamRun
from reissue.warehouse import DEV, Warehouse

Option = tuple[str, dict]


def _make_option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


def _required_option(flag: str, help_text: str, **kwargs) -> Option:
    return _make_option(flag, help_text, required=True, **kwargs)


def _flag_option(flag: str, help_text: str) -> Option:
    return _make_option(flag, help_text, action="store_true")


_WAREHOUSE_OPTION = _required_option("--warehouse", "the warehouse's root folder")
_LAKE_OPTION = _required_option("--lake", "the lake's root folder")
_IN_PARTS_OPTION = _flag_option(
    "--in-parts", "also take a folder of numbered part files as one export"
)
_DROP_FOLDER_OPTIONS = (
    _required_option("--drop", "the folder of CSV exports"),
    _IN_PARTS_OPTION,
)
_REFRESH_DATE_OPTION = _required_option(
    "--refresh-date", "the day on which the retailer issued it", type=date.fromisoformat
)
_VIDEO_TABLE_OPTION = _required_option(
    "--table", "a video history, such as daily_video", dest="video_table"
)
_REFERRAL_TABLE_OPTION = _required_option(
    "--table", "a referral table, such as commissions", dest="referral_table"
)
_EXTRACT_OPTIONS = (
    _required_option("--videos", "the video list, as CSV with a header"),
    _make_option("--id-column", "the list's column of video ids", default="video_id"),
    _required_option(
        "--client",
        "module:function that makes the service client",
        type=pkgutil.resolve_name,
    ),
    _make_option(
        "--connections", "how many requests may be in flight at once", type=int
    ),
    _LAKE_OPTION,
)
_STREAM_OPTIONS = (
    _required_option(
        "--checkpoint", "the folder in which the stream keeps its progress"
    ),
    _make_option("--every", "keep running and look this often, such as '1 minute'"),
)


class CommandContext:
    """Parsed command arguments and the resources built from them."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.warehouse, self.args.prefix, self.reports
        )

    @cached_property
    def lake(self) -> ParquetLake:
        return ParquetLake(self.spark, self.args.lake)

    @cached_property
    def drop(self) -> DropFolder:
        return DropFolder(self.spark, self.args.drop, self.args.in_parts)

    @property
    def video_list(self) -> DataFrame:
        return read_video_list(self.spark, self.args.videos, self.args.id_column)

    @property
    def reports(self) -> list[Report]:
        return [*self.video_reports, *self.referral_reports]

    @property
    def video_reports(self) -> list[VideoReport]:
        registered = (
            report for report in self.args.registry if isinstance(report, VideoReport)
        )
        return [
            replace(report, source=self.args.lake_source or report.source)
            for report in registered
        ]

    @property
    def referral_reports(self) -> list[ReferralReport]:
        return [
            report
            for report in self.args.registry
            if isinstance(report, ReferralReport)
        ]

    @property
    def report(self) -> Report:
        if "video_table" in self.args:
            table, choices = self.args.video_table, self.video_reports
        else:
            table, choices = self.args.referral_table, self.referral_reports
        reports_by_table = {report.table: report for report in choices}
        if table not in reports_by_table:
            raise SystemExit(f"--table must be one of: {', '.join(reports_by_table)}")
        return reports_by_table[table]

    @property
    def stream_run(self) -> StreamRun:
        return StreamRun(self.args.checkpoint, self.args.every)

    def show(self, df: DataFrame, failed_if: str | None = None) -> int:
        """Print the DataFrame and return the exit code: 1 if any row matches ``failed_if``, otherwise 0."""
        df = checkpoint_frame(df) if failed_if else df
        df.show(self.args.show, truncate=False)
        return int(failed_if is not None and not df.filter(failed_if).isEmpty())


Command = Callable[[CommandContext], int]
_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command(
    "provision", _WAREHOUSE_OPTION, _flag_option("--reset", "drop every table first")
)
def _provision(ctx: CommandContext) -> int:
    """Create any missing namespaces and raw tables."""
    ctx.warehouse.provision(ctx.args.reset)
    return ctx.show(ctx.warehouse.inventory())


@_register_command(
    "land",
    *_EXTRACT_OPTIONS,
    _make_option(
        "--start-date",
        "the first day to ask for",
        type=date.fromisoformat,
        default=land.FIRST_REPORTED_DAY,
    ),
    _make_option(
        "--responses",
        "a new folder to write the answer to every attempt to, as Parquet",
    ),
)
def _land(ctx: CommandContext) -> int:
    """Extract both video reports and land them in the lake."""
    args = ctx.args
    kwargs = {
        "start_date": args.start_date,
        "reports": ctx.video_reports,
        "connections": args.connections,
    }
    landing = land.land_reports(
        ctx.video_list, args.client(), ctx.lake, args.now, **kwargs
    )
    if args.responses:
        landing.responses.write.parquet(args.responses)
    return 0 if landing.landed else ctx.show(landing.exhausted, failed_if="true")


@_register_command("ingest-lake", _WAREHOUSE_OPTION, _LAKE_OPTION)
def _ingest_lake(ctx: CommandContext) -> int:
    """Append new runs from the lake to the video history tables."""
    return ctx.show(
        ingest_lake.ingest_lake_runs(
            ctx.lake, ctx.warehouse, ctx.args.now, ctx.video_reports
        )
    )


@_register_command("ingest-csv", _WAREHOUSE_OPTION, *_DROP_FOLDER_OPTIONS)
def _ingest_csv(ctx: CommandContext) -> int:
    """Append new exports from the drop folder to the referral history tables."""
    return ctx.show(
        ingest_csv.ingest_csv_reports(
            ctx.drop, ctx.warehouse, ctx.args.now, ctx.referral_reports
        )
    )


@_register_command(
    "watch-lake", _WAREHOUSE_OPTION, _LAKE_OPTION, _VIDEO_TABLE_OPTION, *_STREAM_OPTIONS
)
def _stream_lake(ctx: CommandContext) -> int:
    """Ingest a video report's objects as they land in the lake."""
    arrivals = ctx.lake.arrivals(ctx.report)
    stream_lake_objects(
        arrivals, ctx.lake, ctx.warehouse, ctx.report, ctx.stream_run
    ).awaitTermination()
    return 0


@_register_command(
    "watch-drop",
    _WAREHOUSE_OPTION,
    *_DROP_FOLDER_OPTIONS,
    _REFERRAL_TABLE_OPTION,
    *_STREAM_OPTIONS,
)
def _stream_drop_folder(ctx: CommandContext) -> int:
    """Ingest a referral report's exports as they arrive in the drop folder."""
    query = stream_csv_files(
        ctx.drop.arrivals(), ctx.drop, ctx.warehouse, ctx.report, ctx.stream_run
    )
    query.awaitTermination()
    return 0


@_register_command(
    "replace-year",
    _WAREHOUSE_OPTION,
    _REFERRAL_TABLE_OPTION,
    _required_option("--file", "the export"),
    _required_option("--year", "the year that it restates", type=int),
    _REFRESH_DATE_OPTION,
    _flag_option("--strict", "skip the file if a row is undated or of another year"),
    _IN_PARTS_OPTION,
)
def _replace_year(ctx: CommandContext) -> int:
    """Overwrite one year of data with an export, if it is the latest refresh."""
    args = ctx.args
    result_df = replace_year.replace_year(
        ctx.warehouse,
        ctx.report,
        args.file,
        args.year,
        args.refresh_date,
        args.now,
        args.strict,
        args.in_parts,
    )
    return ctx.show(result_df, failed_if="action = 'skipped'")


@_register_command("keep-newest", _WAREHOUSE_OPTION, *_DROP_FOLDER_OPTIONS)
def _load_latest_exports(ctx: CommandContext) -> int:
    """For each year, load the latest export in the drop folder whose rows all belong to that year."""
    result_dfs = (
        load_latest_exports(ctx.warehouse, report, ctx.drop, exports, ctx.args.now)
        for report, exports in list_exports_by_arrival(
            ctx.drop, ctx.referral_reports
        ).items()
    )
    return ctx.show(union_all(result_dfs))


@_register_command(
    "backfill",
    _WAREHOUSE_OPTION,
    *_DROP_FOLDER_OPTIONS,
    _required_option("--years", "which to load", type=int, nargs="+"),
    _REFRESH_DATE_OPTION,
)
def _backfill(ctx: CommandContext) -> int:
    """Backfill the given years of all referral reports from a single refresh."""
    args, reports = ctx.args, ctx.referral_reports
    result = backfill.backfill_years(
        ctx.drop, ctx.warehouse, args.years, args.refresh_date, args.now, reports
    )
    ctx.show(result.summary)
    return ctx.show(result.files, failed_if="action IN ('missing', 'skipped')")


@_register_command(
    "publish",
    _WAREHOUSE_OPTION,
    _flag_option("--strict", "make malformed rows fail queries"),
)
def _publish(ctx: CommandContext) -> int:
    """Publish the staging models and their quarantined rows as views."""
    refresh.publish_models(ctx.warehouse, ctx.reports, ctx.args.strict)
    return 0


@_register_command(
    "sql",
    _WAREHOUSE_OPTION,
    _make_option("statement", "a query over the raw tables and staged models"),
)
def _sql(ctx: CommandContext) -> int:
    """Query the warehouse, even from a session without a persistent catalog."""
    ctx.warehouse.provision()
    dev = ctx.warehouse.namespace(DEV)
    unpublished = [
        report
        for report in ctx.reports
        if not ctx.spark.catalog.tableExists(f"{dev}.{report.model}")
    ]
    refresh.publish_models(ctx.warehouse, unpublished)
    return ctx.show(ctx.spark.sql(ctx.args.statement))


@_register_command("test", _WAREHOUSE_OPTION)
def _run_data_tests(ctx: CommandContext) -> int:
    """Run the declared data tests."""
    tables = checks.get_tables_to_check(ctx.warehouse.histories(ctx.video_reports))
    return ctx.show(checks.run_checks(tables), failed_if="status = 'fail'")


@_register_command("freshness", _WAREHOUSE_OPTION)
def _check_freshness(ctx: CommandContext) -> int:
    """Check each source's freshness based on the age of its latest version."""
    freshness_df = freshness.check_freshness(
        ctx.warehouse.histories(ctx.reports), ctx.args.now
    )
    return ctx.show(freshness_df, failed_if="status = 'error'")


@_register_command(
    "summary",
    _WAREHOUSE_OPTION,
    _flag_option("--current", "summarise the year-replaced tables"),
)
def _show_summary(ctx: CommandContext) -> int:
    """Show the row count and latest refresh per event year for the referral tables."""
    get_table = ctx.warehouse.current if ctx.args.current else ctx.warehouse.history
    return ctx.show(
        loads.build_load_summary(
            {report: get_table(report).read() for report in ctx.referral_reports}
        )
    )


@_register_command("refresh-video", _WAREHOUSE_OPTION, *_EXTRACT_OPTIONS)
def _refresh_video(ctx: CommandContext) -> int:
    """Extract, land, load, stage and test the video reports."""
    args = ctx.args
    kwargs = {"reports": ctx.video_reports, "connections": args.connections}
    result = refresh.refresh_video(
        ctx.video_list, args.client(), ctx.lake, ctx.warehouse, args.now, **kwargs
    )
    ctx.show(result.outcomes)
    return int(not result.landing.landed)


@_register_command("refresh-referral", _WAREHOUSE_OPTION, *_DROP_FOLDER_OPTIONS)
def _refresh_referral(ctx: CommandContext) -> int:
    """Load, stage and validate the referral reports."""
    return ctx.show(
        refresh.refresh_referral(
            ctx.drop, ctx.warehouse, ctx.args.now, ctx.referral_reports
        ).outcomes
    )


@_register_command("overview", _WAREHOUSE_OPTION)
def _refresh_overview(ctx: CommandContext) -> int:
    """Write a daily overview combining both sources to the marts namespace."""
    return ctx.show(
        refresh.refresh_overview(ctx.warehouse, ctx.warehouse.histories(REPORTS))
    )


@_register_command(
    "merge",
    _WAREHOUSE_OPTION,
    _VIDEO_TABLE_OPTION,
    _flag_option("--from-scratch", "start over, as after withdrawing a run"),
)
def _merge(ctx: CommandContext) -> int:
    """Upsert new loads from a video history table into its latest-records table."""
    history = ctx.warehouse.history(ctx.report)
    target = upsert.winners_table(ctx.warehouse, ctx.report)
    if ctx.args.from_scratch:
        target.clear()
    upsert.publish_latest_view(ctx.warehouse, target, ctx.report)
    return ctx.show(upsert.merge_loads(history.read(), target, ctx.report))


@_register_command("compact-merged", _WAREHOUSE_OPTION)
def _compact_merged(ctx: CommandContext) -> int:
    """Remove superseded rows from the merge and streaming target tables."""
    for report in ctx.video_reports:
        for get_table in (upsert.winners_table, live_winners_table):
            upsert.compact(get_table(ctx.warehouse, report), report)
    upsert.compact(device_totals_state_table(ctx.warehouse), VIDEO_DEVICE)
    return 0


@_register_command("rebuild", _WAREHOUSE_OPTION, _LAKE_OPTION, _VIDEO_TABLE_OPTION)
def _rebuild(ctx: CommandContext) -> int:
    """Rebuild a video history table from the lake, replacing its contents."""
    if not ctx.lake.root.exists():
        raise FileNotFoundError(f"No lake at {ctx.args.lake}")
    return ctx.show(
        refresh.rebuild_from_lake(
            ctx.lake, ctx.warehouse, ctx.report, ctx.args.now
        ).outcomes
    )


@_register_command("repair", _WAREHOUSE_OPTION, _LAKE_OPTION)
def _repair(ctx: CommandContext) -> int:
    """Reload the runs that differ from their copies in the lake."""
    return ctx.show(
        maintenance.repair_runs(
            ctx.lake, ctx.warehouse, ctx.args.now, ctx.video_reports
        )
    )


@_register_command(
    "withdraw",
    _WAREHOUSE_OPTION,
    _VIDEO_TABLE_OPTION,
    _required_option("--run", "the run's time", type=datetime.fromisoformat),
)
def _withdraw(ctx: CommandContext) -> int:
    """Remove a faulty run from a video history table."""
    return ctx.show(maintenance.withdraw_run(ctx.warehouse, ctx.report, ctx.args.run))


@_register_command(
    "compact",
    _WAREHOUSE_OPTION,
    _VIDEO_TABLE_OPTION,
    _required_option("--before", "the cutoff time", type=datetime.fromisoformat),
)
def _compact(ctx: CommandContext) -> int:
    """Archive superseded rows from old runs in a video history table."""
    return ctx.show(
        maintenance.compact_history(ctx.warehouse, ctx.report, ctx.args.before)
    )


@_register_command("unused", _WAREHOUSE_OPTION)
def _list_orphan_folders(ctx: CommandContext) -> int:
    """List orphan folders that no table references. Run only when no other job is running."""
    for folder in ctx.warehouse.unused_folders():
        print(folder)
    return 0


@_register_command("registry")
def _registry(ctx: CommandContext) -> int:
    """Print the report definitions in the JSON format accepted by --registry."""
    print(format_registry(ctx.reports))
    return 0


@_register_command(
    "plan",
    _make_option("name", "one of: %(choices)s", choices=sorted(PLANS), metavar="NAME"),
    _make_option("snapshot", "the snapshot's folder"),
    _make_option("--output", "a new folder to write the result to as Parquet"),
)
def _plan(ctx: CommandContext) -> int:
    """Run a job, model or audit on a snapshot."""
    result_df = PLANS[ctx.args.name](ctx.spark, ctx.args.snapshot)
    if not ctx.args.output:
        return ctx.show(result_df)
    result_df.write.parquet(ctx.args.output)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="reissue", description=__doc__, allow_abbrev=False
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="what goes before the namespaces' names in the catalog",
    )
    parser.add_argument(
        "--registry",
        type=read_registry,
        default=REPORTS,
        help="a JSON file that declares the reports",
    )
    parser.add_argument("--lake-source", help="what the lake calls the video service")
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the job's time",
    )
    parser.add_argument(
        "--show", type=int, default=200, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.command(CommandContext(build_session(args.master), args))
