"""E-commerce clickstream analytics on Spark.

The exit status is 0 on success, 1 when a failed check or invalid input stops the job, and 2 for invalid arguments.
"""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.propensity import PropensityModel, build_examples
from shoptrail.operators.quality import (
    QualityGateError,
    enforce_quality_gate,
    rank_audit_results,
)
from shoptrail.plans import build, publish, refresh, stored
from shoptrail.plans.report import pages, log_table
from shoptrail.plans.tables import ShopTables
from shoptrail.queries.catalog import discover_queries
from shoptrail.session import build_session
from shoptrail.sources import feed, files, manifest, shards
from shoptrail.sources.deliveries import DeliveryChangedError
from shoptrail.sources.extracts import ExtractError
from shoptrail.sources.inputs import read_table
from shoptrail.sources.warehouse import (
    PRODUCTION_LAYOUTS,
    MissingTableError,
    Warehouse,
    checked_name,
)
from shoptrail.streaming.jobs import LIVE_JOBS
from shoptrail.streaming.runner import StreamTarget, read_event_stream
from shoptrail.window import DEFAULT_WINDOW, DateWindow

logger = logging.getLogger("shoptrail")

# These errors are logged as a single line. Any other exception is a bug and propagates with its traceback.
_EXPECTED_ERRORS = (
    QualityGateError,
    manifest.StaleManifestError,
    refresh.RefreshMismatchError,
    DeliveryChangedError,
    ExtractError,
    MissingTableError,
    FileNotFoundError,
    FileExistsError,
)


def _require_path(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def _read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return read_table(spark, _require_path(spark, path), table_name)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location)


def _print_table(df: DataFrame) -> None:
    for page in pages(df):
        print(page, end="\n\n")


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the twelve warehouse tables, audit them and report the analysis results."""
    tables = ShopTables(_read_input(spark, args.events, "web_events"), args.window)
    warehouse = _open_warehouse(spark, args).with_layouts(
        PRODUCTION_LAYOUTS if args.partitioned else {}
    )
    log_table("tables", build.build_warehouse(tables, warehouse))
    build.report_analysis_results(tables, warehouse)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Audit the existing warehouse tables, and renew or revoke their approval for publishing."""
    warehouse = _open_warehouse(spark, args)
    audit_df = stored.audit_warehouse(
        warehouse, _read_input(spark, args.events, "web_events")
    )
    log_table("audit", rank_audit_results(audit_df))
    enforce_quality_gate(audit_df, see=warehouse.address(build.AUDIT_TABLE))


def _run(spark: SparkSession, args: Namespace) -> None:
    """Rebuild facts and marts, or report analysis results, using only the stored tables."""
    stored.run_from_warehouse(_open_warehouse(spark, args), args.results)


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare a build with a verified baseline row by row, and write the rows that differ."""
    baseline, diff_warehouse = (
        Warehouse(spark, location=path) for path in (args.verified, args.output)
    )
    _print_table(
        stored.compare_builds(
            baseline, _open_warehouse(spark, args), diff_warehouse
        ).orderBy("table_name")
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a built warehouse as CSV extracts with a manifest, if it passes all checks."""
    print(publish.publish(_open_warehouse(spark, args), args.destination))


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Validate the current release against its manifest, and reconcile its snapshots with each other."""
    release_path = publish.get_current_release_path(spark, args.destination)
    verification_df = publish.verify_release(spark, release_path)
    log_table("extracts", verification_df)
    manifest.require_valid_manifest(verification_df, release_path)
    log_table(
        "release checks",
        enforce_quality_gate(
            publish.reconcile_release(spark, release_path), see=release_path
        ),
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard's cards and chart series from the current release."""
    release_path = publish.get_current_release_path(spark, args.destination)
    _print_table(publish.read_published_cards(spark, release_path))
    _print_table(publish.read_published_series(spark, release_path))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load JSON event lines into the daily shards, and quarantine invalid records."""
    store = feed.ingest_feed(
        _read_input(spark, args.feed, "event_feed"), args.shards, args.quarantine
    )
    log_table("lines in quarantine", store.quarantined.groupBy("status").count())


def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Insert late-arriving events that are missing from the daily shards."""
    summary_df = shards.merge_late_events(
        _read_input(spark, args.late, "late_events"), args.shards
    )
    log_table("late events", summary_df.orderBy("event_date"))


def _start_refresh(spark: SparkSession, args: Namespace) -> None:
    """Initialize the warehouse tables for incremental refresh from late-arriving events."""
    tables = ShopTables(_read_input(spark, args.events, "web_events"), args.window)
    table_names = refresh.CORE_TABLES if args.core_only else build.WAREHOUSE_TABLES
    refresh.init_incremental_tables(tables, _open_warehouse(spark, args), table_names)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the stored tables with late-arriving events that have not been applied yet."""
    refresh.apply_deliveries(
        _open_warehouse(spark, args),
        _require_path(spark, args.late),
        args.delivered_before,
    )


def _refresh_and_release(spark: SparkSession, args: Namespace) -> None:
    """Refresh all tables, audit them, and publish new extracts if they pass."""
    raw_df = _read_input(spark, args.events, "web_events")
    late_path = _require_path(spark, args.late)
    print(
        refresh.refresh_and_release(
            _open_warehouse(spark, args),
            raw_df,
            late_path,
            args.destination,
            args.delivered_before,
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a live table as export files arrive."""
    raw_df = read_event_stream(
        spark, _require_path(spark, args.events), args.max_files_per_batch
    )
    LIVE_JOBS[args.table](
        raw_df, StreamTarget(_open_warehouse(spark, args), args.window, args.interval)
    ).awaitTermination()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score sessions with the model saved by the purchase_propensity query."""
    model = PropensityModel.load(spark, args.model)
    examples_df = build_examples(
        ShopTables(
            _read_input(spark, args.events, "web_events"), args.window
        ).stg_events
    )
    model.score(examples_df).select(
        "session_key", "purchase_probability"
    ).write.parquet(args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables, or on a warehouse built from them."""
    query = discover_queries()[args.name]
    all_options = {
        "window": args.window,
        "warehouse": (
            _open_warehouse(spark, args) if args.namespace or args.location else None
        ),
    }
    query_options = {
        name: value
        for name, value in all_options.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(spark, _require_path(spark, args.data), **query_options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _print_table(result_df)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("shoptrail", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    event_args, late_args, shard_args, date_args, warehouse_args, release_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    event_args.add_argument(
        "--events",
        required=True,
        help="the event export: Parquet files or daily shards",
    )
    late_args.add_argument(
        "--late",
        required=True,
        help="late events with their delivery times, as Parquet",
    )
    shard_args.add_argument(
        "--shards", required=True, help="folder of the daily shards"
    )
    date_args.add_argument(
        "--start",
        type=date.fromisoformat,
        default=DEFAULT_WINDOW.start,
        help="default %(default)s",
    )
    date_args.add_argument(
        "--end",
        type=date.fromisoformat,
        default=DEFAULT_WINDOW.end,
        help="default %(default)s",
    )
    warehouse_args.add_argument(
        "--namespace",
        type=checked_name,
        required=True,
        help="catalog namespace of the tables",
    )
    warehouse_args.add_argument(
        "--location", help="folder of the tables, by default that of the namespace"
    )
    release_args.add_argument(
        "--destination", required=True, help="folder that holds the releases"
    )

    build_parser = add_command("build", _build, event_args, warehouse_args, date_args)
    build_parser.add_argument(
        "--partitioned", action="store_true", help="store the six large tables by date"
    )
    add_command("audit", _audit, event_args, warehouse_args)
    add_command("run", _run, warehouse_args).add_argument(
        "results", nargs="+", choices=stored.TABLE_DEPENDENCIES, metavar="result"
    )
    compare_parser = add_command("compare", _compare, warehouse_args)
    compare_parser.add_argument(
        "--verified", required=True, help="folder of the tables to compare with"
    )
    compare_parser.add_argument(
        "--output", required=True, help="folder for the table of differing rows"
    )
    add_command("publish", _publish, warehouse_args, release_args)
    add_command("verify", _verify, release_args)
    add_command("dashboard", _dashboard, release_args)

    ingest_parser = add_command("ingest", _ingest, shard_args)
    ingest_parser.add_argument(
        "--feed", required=True, help="Parquet with line_id, file_name and payload"
    )
    ingest_parser.add_argument(
        "--quarantine", required=True, help="folder for the rejected lines"
    )
    add_command("merge-late", _merge_late, late_args, shard_args)
    start_refresh_parser = add_command(
        "start-refresh", _start_refresh, event_args, warehouse_args, date_args
    )
    start_refresh_parser.add_argument(
        "--core-only",
        action="store_true",
        help="keep just the two facts and the daily mart",
    )
    for refresh_parser in (
        add_command("refresh", _refresh, late_args, warehouse_args),
        add_command(
            "refresh-and-release",
            _refresh_and_release,
            event_args,
            late_args,
            warehouse_args,
            release_args,
        ),
    ):
        refresh_parser.add_argument(
            "--delivered-before",
            type=_parse_timestamp,
            help="ISO time, in UTC unless it has an offset",
        )

    stream_parser = add_command(
        "stream", _stream, event_args, warehouse_args, date_args
    )
    stream_parser.add_argument("table", choices=LIVE_JOBS)
    stream_parser.add_argument(
        "--interval",
        help='such as "1 minute"; without it, read what has arrived and stop',
    )
    stream_parser.add_argument("--max-files-per-batch", type=int)

    score_parser = add_command("score", _score, event_args, date_args)
    score_parser.add_argument(
        "--model",
        required=True,
        help="the propensity_model.json in that query's --location",
    )
    score_parser.add_argument(
        "--output", required=True, help="a new folder for the scores as Parquet"
    )

    queries = discover_queries()
    query_parser = add_command("query", _query, date_args)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:34} {query.__doc__}" for name, query in sorted(queries.items())
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries listed below"
    )
    query_parser.add_argument(
        "--data",
        default=".",
        help="folder with web_events.parquet and the other inputs",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result as Parquet, instead of showing it"
    )
    query_parser.add_argument(
        "--namespace",
        help="a warehouse to read if it is built, and to store results in",
    )
    query_parser.add_argument(
        "--location",
        help="folder of that warehouse; with neither option, it is temporary",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start" in args:
        try:
            args.window = DateWindow(args.start, args.end)
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except _EXPECTED_ERRORS as exc:
        logger.error("%s", exc)
        return 1
    return 0
