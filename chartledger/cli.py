"""Command-line interface: ``python -m chartledger <command> --help``."""

from __future__ import annotations

import argparse
import importlib
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.audits.dimensions import find_rule_violations, find_unreconciled_facts
from chartledger.errors import ChartLedgerError
from chartledger.functions.rows import union_by_name
from chartledger.model import CHILD_FEEDS, FEEDS, Feed
from chartledger.plans import copies, daily, fetching, loading, maintenance, restating
from chartledger.plans.staging import stage_responses
from chartledger.runtime.session import build_session
from chartledger.sources.database import Database
from chartledger.sources.dataset import Dataset
from chartledger.sources.landing import Landing
from chartledger.sources.transport import Transport, build_http_transport
from chartledger.sources.warehouse import Warehouse
from chartledger.streaming.loading import load_completed_days
from chartledger.streaming.responses import (
    monitor_fetch_health,
    monitor_overdue_lookups,
)

API_KEY_ENV_VAR = "CHARTLEDGER_API_KEY"
DATABASE_ENV_VARS = {
    "user": "CHARTLEDGER_DB_USER",
    "password": "CHARTLEDGER_DB_PASSWORD",
}

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch a day's charts, and their artists' totals, tracks and albums, into the landing zone."""
    policy = fetching.FetchPolicy(args.concurrency, refetch_failed=args.refetch_failed)
    fetching.fetch_day(
        Landing(spark, args.landing),
        _create_tags_df(spark, args),
        args.date,
        _create_transport(args),
        policy,
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the chart and staging tables for a fully fetched date, without loading dimensions or facts."""
    responses = daily.read_complete_responses(Landing(spark, args.landing), args.date)
    stage_responses(
        _open_warehouse(spark, args), responses, [args.date], strict=args.strict
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a fully fetched date into the chart, staging, dimension and fact tables."""
    responses = daily.read_complete_responses(Landing(spark, args.landing), args.date)
    daily.validate_and_load_day(
        _open_warehouse(spark, args),
        responses,
        args.date,
        args.allow_failures,
        args.strict,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch a day, retry its failed requests, and then load it."""
    landing = Landing(spark, args.landing)
    policy = fetching.FetchPolicy(args.concurrency)
    warehouse = _open_warehouse(spark, args)
    tags = _create_tags_df(spark, args)
    daily.run_day(
        warehouse,
        landing,
        tags,
        args.date,
        _create_transport(args),
        policy,
        args.allow_failures,
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every day that has fully landed since this command last ran, skipping updates for unanswered requests."""
    load_completed_days(
        _open_warehouse(spark, args), Landing(spark, args.landing), hold_unanswered=True
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the fetch_health and overdue_lookups tables with the responses landed since this command last ran."""
    warehouse = _open_warehouse(spark, args)
    landing = Landing(spark, args.landing)
    monitor_fetch_health(warehouse, landing.response_stream())
    monitor_overdue_lookups(warehouse, landing.response_stream())


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every staged date that is not loaded yet."""
    loading.catch_up(_open_warehouse(spark, args), _read_staging(spark, args))


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all dimensions and facts from the staging history."""
    loading.rebuild(_open_warehouse(spark, args), _read_staging(spark, args))


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite staged days with corrections and restate downstream tables. Durable ids are preserved."""
    dataset = Dataset(spark, args.corrections)
    restating.correct_days(
        _open_warehouse(spark, args),
        {feed: dataset.corrections(feed) for feed in FEEDS},
    )


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load quarantined tracks and albums under the artist name returned by the API."""
    landing = Landing(spark, args.landing)
    restating.recover_orphans(
        _open_warehouse(spark, args), landing.answers(landing.responses.days())
    )


def roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all loads after a date. The removed rows are archived, and their dates can be reloaded."""
    restating.roll_back(_open_warehouse(spark, args), args.date)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report facts with no matching valid dimension version, and listed versions with no fact."""
    edition = _open_warehouse(spark, args).latest()
    _write_or_show(
        union_by_name(
            find_unreconciled_facts(f, edition.facts(f), edition.dimension(f))
            for f in CHILD_FEEDS
        ),
        args.output,
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the dimensions, and fail with a count per rule if there are any violations."""
    edition = _open_warehouse(spark, args).latest()
    counts = (
        find_rule_violations({feed: edition.dimension(feed) for feed in FEEDS})
        .groupBy("kind", "rule")
        .count()
        .collect()
    )
    if counts:
        raise ChartLedgerError(
            ", ".join(f"{kind} {rule}: {count}" for kind, rule, count in sorted(counts))
        )


def mend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge duplicate ids in all dimensions and facts, then repair the album histories."""
    warehouse = _open_warehouse(spark, args)
    maintenance.consolidate_ids(warehouse)
    maintenance.repair_albums(warehouse)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge consecutive unchanged versions in the track and album dimensions."""
    for feed in CHILD_FEEDS:
        maintenance.compact_dimension(_open_warehouse(spark, args), feed)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the dimension and fact folders that the latest edition no longer references. Nothing is deleted."""
    for folder in _open_warehouse(spark, args).latest().unused_folders():
        print(folder)


def backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy each date partition of the staging tables to the backup folder."""
    for feed in FEEDS:
        staging_table = _open_warehouse(spark, args).staging(feed)
        copies.back_up_staging(
            Warehouse(spark, args.vault),
            feed,
            staging_table.read(),
            staging_table.days(),
        )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the staging tables from the backup folder and verify that every row was copied."""
    for feed in FEEDS:
        copies.restore_staging(
            Warehouse(spark, args.vault), _open_warehouse(spark, args), feed
        )


def mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replicate new and expired dimension versions and new facts to a SQL database."""
    copies.mirror_to_database(
        _open_warehouse(spark, args).latest(), _open_database(spark, args), args.since
    )


def take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bootstrap a warehouse from the dimensions in a SQL database, preserving their history and ids."""
    copies.take_over_database(
        _open_warehouse(spark, args),
        _open_database(spark, args),
        dict(zip(FEEDS, args.tables)),
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the dimensions and facts, such as dim_tracks or fact_albums."""
    edition = _open_warehouse(spark, args).latest()
    edition.register_views()
    _write_or_show(edition.sql(args.statement), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, such as charts.current_chart, over a folder of input tables."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"chartledger.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as exc:
        raise ChartLedgerError(f"there is no query {args.name}") from exc
    _write_or_show(query_fn(spark, args.data_dir), args.output)


_OPTIONS = {
    "--warehouse": dict(required=True, help="the warehouse folder"),
    "--inherit": dict(
        help="a folder whose prior_dim_* tables a new warehouse carries on from"
    ),
    "--landing": dict(required=True, help="the folder of raw responses"),
    "--staging": dict(
        help="a folder whose staging_* tables are read instead of the warehouse's own"
    ),
    "--vault": dict(required=True, help="the folder of backups"),
    "--date": dict(
        required=True, type=date.fromisoformat, help="the run date, yyyy-MM-dd"
    ),
    "--strict": dict(
        action="store_true", help="fail on unusable input instead of quarantining it"
    ),
    "--allow-failures": dict(
        action="store_true",
        help="load despite failed requests, holding back what they cover",
    ),
    "--refetch-failed": dict(
        action="store_true", help="send the requests that have no usable answer again"
    ),
    "--corrections": dict(
        required=True, help="a folder of corrected_* tables that hold whole days"
    ),
    "--tables": dict(
        nargs=3,
        default=[],
        metavar="TABLE",
        help="the database's artist, track and album dimension",
    ),
    "--endpoint": dict(required=True, help="the base URL of the chart service"),
    "--tags": dict(
        nargs="+",
        default=fetching.DEFAULT_TAGS,
        help="the tags to chart, with + for a space",
    ),
    "--concurrency": dict(
        type=int,
        default=fetching.FetchPolicy.concurrency,
        help="requests in flight at once",
    ),
    "--url": dict(
        required=True,
        help=f"the JDBC URL; credentials go in {', '.join(DATABASE_ENV_VARS.values())}",
    ),
    "--since": dict(
        type=date.fromisoformat,
        default=date.min,
        help="the first run date to send; by default all",
    ),
    "--output": dict(
        help="a new folder for the whole result as Parquet; without it the first rows are shown"
    ),
    "statement": dict(help="the SQL text"),
    "name": dict(help="<topic>.<function> in chartledger.queries"),
    "data_dir": dict(help="the folder of input tables"),
}
_COMMANDS: dict[Command, list[str]] = {
    fetch: [
        "--landing",
        "--date",
        "--endpoint",
        "--tags",
        "--concurrency",
        "--refetch-failed",
    ],
    stage: ["--warehouse", "--landing", "--date", "--strict"],
    load: [
        "--warehouse",
        "--inherit",
        "--landing",
        "--date",
        "--strict",
        "--allow-failures",
    ],
    run: "--warehouse --inherit --landing --date --endpoint --tags --concurrency --allow-failures".split(),
    follow: ["--warehouse", "--inherit", "--landing"],
    watch: ["--warehouse", "--landing"],
    catch_up: ["--warehouse", "--inherit", "--staging"],
    rebuild: ["--warehouse", "--staging"],
    correct: ["--warehouse", "--corrections"],
    recover: ["--warehouse", "--landing"],
    roll_back: ["--warehouse", "--inherit", "--date"],
    reconcile: ["--warehouse", "--output"],
    audit: ["--warehouse", "--inherit"],
    mend: ["--warehouse", "--inherit"],
    compact: ["--warehouse", "--inherit"],
    unused: ["--warehouse"],
    backup: ["--warehouse", "--vault"],
    restore: ["--warehouse", "--vault"],
    mirror: ["--warehouse", "--url", "--since"],
    take_over: ["--warehouse", "--url", "--tables"],
    sql: ["--warehouse", "--inherit", "--output", "statement"],
    query: ["--output", "name", "data_dir"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 on a ``ChartLedgerError``, so that a scheduler can detect the failure."""
    parser = argparse.ArgumentParser(prog="chartledger")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command, inherit=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartledger").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except ChartLedgerError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        Dataset(spark, args.inherit).all_dimensions() if args.inherit else {},
    )


def _create_transport(args: argparse.Namespace) -> Transport:
    if not os.environ.get(API_KEY_ENV_VAR):
        raise ChartLedgerError(f"set {API_KEY_ENV_VAR} to the key of the chart service")
    return build_http_transport(args.endpoint, os.environ[API_KEY_ENV_VAR])


def _create_tags_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.createDataFrame([(tag,) for tag in args.tags], "tag STRING")


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in DATABASE_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, args.url, credentials)


def _read_staging(
    spark: SparkSession, args: argparse.Namespace
) -> dict[Feed, DataFrame]:
    if args.staging:
        return Dataset(spark, args.staging).all_staging()
    return {feed: _open_warehouse(spark, args).staging(feed).read() for feed in FEEDS}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
