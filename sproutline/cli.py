"""Command-line interface. Run with ``python -m sproutline COMMAND ...`` or ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sproutline.functions.periods import DAY
from sproutline.functions.times import ARCHIVE_START, last_complete_day
from sproutline.jobs import datasets, ingest, layout, maintenance, register, series
from sproutline.jobs.dashboard import Dashboard
from sproutline.jobs.event_table import EventTable
from sproutline.operators.parsing import parse_events
from sproutline.plans import catalog
from sproutline.scratch import materialize
from sproutline.session import build_session
from sproutline.site import BASE_URL, Site
from sproutline.sources import archive, schemas
from sproutline.sources.database import SETTINGS_PREFIX, Database
from sproutline.sources.dataset import Dataset
from sproutline.sources.tables import VersionedFolder
from sproutline.streaming import arrivals, first_push
from sproutline.streaming import series as series_streams

_LOG = logging.getLogger(__name__)

# Streaming jobs that take parsed landing zone events as input.
_EVENT_STREAM_JOBS = {
    "daily_counts": series_streams.keep_daily_counts,
    "headline": series_streams.keep_headline,
    "hourly_counts": series_streams.keep_distinct_hourly_counts,
    "sliding_activity": series_streams.keep_sliding_activity,
    "push_matches": first_push.match_first_pushes,
}
# Streaming jobs that read their own input from the site.
_SITE_STREAM_JOBS = {
    "archive_events": arrivals.append_new_events,
    "streamed_creations": arrivals.append_new_creations,
    "day_completeness": arrivals.keep_day_completeness,
}
# Readers for tables that are appended to rather than overwritten.
_APPEND_TABLE_READERS = {
    "archive_events": lambda site: Dataset(site.spark, site.dataset_dir).events(),
    "streamed_creations": arrivals.streamed_creations,
    "push_matches": first_push.first_pushes,
    "repositories": register.read_register,
    "events": lambda site: EventTable.of(site).events(),
    "quarantine": lambda site: EventTable.of(site).quarantine(),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit before starting Spark if the arguments are invalid."""
    raw_args = list(sys.argv[1:] if argv is None else argv)
    args = _build_parser().parse_args(
        [arg.lower() for arg in raw_args[:1]] + raw_args[1:]
    )
    args.run(args)


def _cmd_history(args: argparse.Namespace) -> None:
    """Build the daily, weekly and monthly series from the whole landing zone."""
    series.run(_get_site(args), "history")


def _cmd_present(args: argparse.Namespace) -> None:
    """Incrementally update the stored series through the target day, using only recent files."""
    site = _get_site(args)
    daily = site.series(DAY).read()
    if not daily.filter(daily.period > args.target_day).isEmpty():
        _LOG.warning(
            "Later days are stored: run merge-late after recounting %s", args.target_day
        )
    series.run(site, "present", args.target_day)


def _cmd_catch_up(args: argparse.Namespace) -> None:
    """Update the series through the target day, including late-arriving creation events."""
    maintenance.catch_up(_get_site(args), args.target_day)


def _cmd_refresh_dashboard(args: argparse.Namespace) -> None:
    """Update the dashboard's tables through the target day, resuming from its daily table."""
    series.refresh_dashboard(_get_site(args), _get_dashboard(args), args.target_day)


def _cmd_nightly(args: argparse.Namespace) -> None:
    """List and ingest new hourly files, then update the series through yesterday."""
    ingest.nightly(_get_site(args), args.run_time, args.download, args.merge_late)


def _cmd_pending(args: argparse.Namespace) -> None:
    """Write the list of hours pending ingestion."""
    plan_hours = ingest.plan_missing_hours if args.holes else ingest.plan_new_hours
    plan_hours(_get_site(args), args.run_time)


def _cmd_land(args: argparse.Namespace) -> None:
    """Ingest the pending hourly files into the landing zone."""
    ingest.ingest_pending_hours(_get_site(args), args.download).groupBy(
        "status"
    ).count().show()


def _cmd_record(args: argparse.Namespace) -> None:
    """Update the ledger with the hours already in the landing zone."""
    site = _get_site(args)
    ingest.record_landed_hours(site, archive.list_files(site.spark, site.landing_dir))


def _cmd_repair(args: argparse.Namespace) -> None:
    """Deduplicate the daily series and fix stale growth rates."""
    site = _get_site(args)
    _finish_correction(site, maintenance.repair_series(site.series(DAY)), args)


def _cmd_backfill(args: argparse.Namespace) -> None:
    """Backfill gaps in the daily series from a dataset's events."""
    site = _get_site(args)
    events = _get_dataset(args).events()
    _finish_correction(site, maintenance.backfill_gaps(site.series(DAY), events), args)


def _cmd_merge_late(args: argparse.Namespace) -> None:
    """Merge late-arriving creation events into the stored daily counts exactly once."""
    _write_or_show(maintenance.merge_late_files(_get_site(args)), args)


def _cmd_repair_holes(args: argparse.Namespace) -> None:
    """Ingest past hours missing from the ledger and add their creation events to the series."""
    _write_or_show(ingest.repair_holes(_get_site(args), args.download), args)


def _cmd_register(args: argparse.Namespace) -> None:
    """Merge a dataset's events into the repositories table once no file is partially loaded."""
    register.merge_batch(_get_site(args), _get_dataset(args).events())


def _cmd_land_events(args: argparse.Namespace) -> None:
    """Load landed files into the typed event table, replacing earlier loads of the same files."""
    site = _get_site(args)
    lines = archive.read_numbered_lines(site.spark, site.landing_dir, args.pattern)
    EventTable.of(site).land(materialize(lines, "lines"))


def _cmd_compact(args: argparse.Namespace) -> None:
    """Compact a dataset's lines into one file per day and print the output directory."""
    output = VersionedFolder(_get_spark(args), args.folder)
    layout.compact_days(_get_dataset(args).lines(), output)
    print(output.current())


def _cmd_reshard(args: argparse.Namespace) -> None:
    """Split one of a dataset's files into shards and print the output directory."""
    lines = _get_dataset(args).lines()
    output = VersionedFolder(_get_spark(args), args.folder)
    if args.file is None:
        layout.reshard_largest_file(lines, output, args.shards)
    else:
        layout.reshard_file(lines, args.file, output, args.shards)
    print(output.current())


def _cmd_follow(args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table from newly landed files."""
    site = _get_site(args)
    if args.table in _SITE_STREAM_JOBS:
        query = _SITE_STREAM_JOBS[args.table](site, args.every)
    else:
        lines = archive.stream_lines(site.spark, site.landing_dir)
        if args.table == "series":
            query = series_streams.keep_growth_series(site, lines, args.every)
        else:
            query = _EVENT_STREAM_JOBS[args.table](
                site, parse_events(lines, schemas.EVENT_SCHEMA), args.every
            )
    query.awaitTermination()


def _cmd_export(args: argparse.Namespace) -> None:
    """Overwrite the dashboard's database tables with the stored series."""
    _get_dashboard(args).publish(_get_site(args).series(DAY).read())


def _cmd_adopt(args: argparse.Namespace) -> None:
    """Bootstrap the stored series from the daily table of an existing dashboard database."""
    series.adopt(_get_site(args), _get_database(args), args.table)


def _cmd_capture(args: argparse.Namespace) -> None:
    """Snapshot a site as a new dataset for querying."""
    datasets.capture(_get_site(args), _get_dataset(args), args.pattern)


def _cmd_show(args: argparse.Namespace) -> None:
    """Print or save a site table."""
    site = _get_site(args)
    reader = _APPEND_TABLE_READERS.get(args.table)
    _write_or_show(reader(site) if reader else site.table(args.table).read(), args)


def _cmd_obsolete(args: argparse.Namespace) -> None:
    """Print the paths from a table's earlier versions that are safe to delete."""
    site = _get_site(args)
    if args.table == "events":
        paths = (row.path for row in EventTable.of(site).obsolete().toLocalIterator())
    else:
        paths = site.table(args.table).obsolete()
    for path in paths:
        print(path)


def _cmd_fetch(args: argparse.Namespace) -> None:
    """Print or save a database table."""
    _write_or_show(_get_database(args).read(args.table), args)


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a query on a dataset."""
    query = catalog.all_queries()[args.name]
    options = {
        option.name: getattr(args, option.name) for option in catalog.options(query)
    }
    _write_or_show(query(_get_spark(args), args.data, **options), args)


def _cmd_list(_args: argparse.Namespace) -> None:
    """List all queries with a short description of each."""
    for name, query in catalog.all_queries().items():
        print(f"{name}: {_get_doc_summary(query)}")


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc)
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    site, data, files, output, run_time, target, download, dashboard = parent_parsers
    site.add_argument("--root", required=True, help="the site's folder")
    site.add_argument("--source", help="folder of gzip files (default: ROOT/source)")
    site.add_argument(
        "--mirror", action="append", default=[], help="a further such folder"
    )
    site.add_argument(
        "--landing", help="folder of landed files (default: ROOT/landing)"
    )
    site.add_argument(
        "--base-url", default=BASE_URL, help="what urls in the lists start with"
    )
    site.add_argument("--first-day", type=date.fromisoformat, default=ARCHIVE_START)
    data.add_argument("--data", required=True, help="the dataset's folder")
    files.add_argument(
        "--pattern", default="*", help="which landed files, such as '2019-01-*'"
    )
    output.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    run_time.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="UTC"
    )
    target.add_argument(
        "--target-day", type=date.fromisoformat, default=last_complete_day(now)
    )
    dashboard.add_argument(
        "--prefix", help="what the dashboard's table names start with"
    )
    download.add_argument(
        "--download", action="store_true", help="fetch files from the base url"
    )

    parser = argparse.ArgumentParser(prog="sproutline")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=_get_doc_summary(handler), parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("history", _cmd_history, site)
    add_command("present", _cmd_present, site, target)
    add_command("catch-up", _cmd_catch_up, site, target)
    add_command("refresh-dashboard", _cmd_refresh_dashboard, site, target, dashboard)
    add_command("nightly", _cmd_nightly, site, run_time, download).add_argument(
        "--merge-late",
        action="store_true",
        help="also add late arrivals to closed days",
    )
    add_command("pending", _cmd_pending, site, run_time).add_argument(
        "--holes", action="store_true", help="also list the hours missed in the past"
    )
    add_command("land", _cmd_land, site, download)
    add_command("record", _cmd_record, site)
    add_command("repair", _cmd_repair, site, output)
    add_command("backfill", _cmd_backfill, site, data, output)
    add_command("merge-late", _cmd_merge_late, site, output)
    add_command("repair-holes", _cmd_repair_holes, site, download, output)
    add_command("register", _cmd_register, site, data)
    add_command("land-events", _cmd_land_events, site, files)
    add_command("compact", _cmd_compact, data).add_argument("folder")
    reshard = add_command("reshard", _cmd_reshard, data)
    reshard.add_argument("folder")
    reshard.add_argument(
        "--file", help="the name of the file to split; by default the largest"
    )
    reshard.add_argument("--shards", type=int, nargs="+", default=layout.SHARD_COUNTS)
    follow = add_command("follow", _cmd_follow, site)
    follow.add_argument(
        "table", choices=["series", *_EVENT_STREAM_JOBS, *_SITE_STREAM_JOBS]
    )
    follow.add_argument(
        "--every", help="keep running at this interval, such as '60 seconds'"
    )
    add_command("export", _cmd_export, site, dashboard)
    add_command("adopt", _cmd_adopt, site).add_argument("table")
    add_command("capture", _cmd_capture, site, data, files)
    add_command("show", _cmd_show, site, output).add_argument("table")
    add_command("obsolete", _cmd_obsolete, site).add_argument("table")
    add_command("fetch", _cmd_fetch, output).add_argument("table")
    add_command("list", _cmd_list)

    queries = add_command("query", _cmd_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in catalog.all_queries().items():
        subparser = queries.add_parser(
            name, description=query.__doc__, parents=[data, output]
        )
        for option in catalog.options(query):
            converter = getattr(option.annotation, "fromisoformat", option.annotation)
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag, type=converter, default=option.default, help="%(default)s"
            )
    return parser


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"sproutline {args.command}"
    )


def _get_site(args: argparse.Namespace) -> Site:
    folders = args.root, args.source, args.landing
    return Site(_get_spark(args), *folders, args.base_url, args.first_day, args.mirror)


def _get_dataset(args: argparse.Namespace) -> Dataset:
    return Dataset(_get_spark(args), args.data)


def _get_database(args: argparse.Namespace) -> Database:
    database = Database.from_settings(_get_spark(args))
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the address of the database")
    return database


def _get_dashboard(args: argparse.Namespace) -> Dashboard:
    return Dashboard(
        _get_database(args),
        args.prefix or Dashboard.from_settings(_get_spark(args)).prefix,
    )


def _finish_correction(
    site: Site, changed_days: DataFrame, args: argparse.Namespace
) -> None:
    series.rebuild_from_days(site)
    _write_or_show(changed_days, args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
