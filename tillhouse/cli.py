"""Command-line interface with one subcommand per scheduled job. Data quality failures exit with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalogue import QUERIES, STREAMS
from tillhouse.models.graph import MARTS, Models
from tillhouse.plans.nightly import run_schedule
from tillhouse.plans.queries import customer_state_backfill
from tillhouse.plans.seeding import load_seeds
from tillhouse.plans.snapshot import apply_extracts, take_snapshot
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import audits, declared, suite
from tillhouse.session import build_session
from tillhouse.sources.landing import WRITE_OPTIONS, Landing
from tillhouse.sources.table import find_tables

log = logging.getLogger(__name__)


def seed(spark: SparkSession, args: Namespace) -> None:
    """Load country_codes.csv and tax_rates.csv, unless a code repeats or is missing."""
    load_seeds(Warehouse(spark, args.warehouse), args.files)


def windows(spark: SparkSession, args: Namespace) -> None:
    """Print the next API fetch window for each feed."""
    loader = Warehouse(spark, args.warehouse).event_loader()
    for feed, since, until in sorted(
        loader.next_windows(args.feeds, args.now).collect()
    ):
        print(f"{feed} {since.isoformat()}Z {until.isoformat()}Z")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load newly landed API pages and advance the feed watermarks."""
    loader = Warehouse(spark, args.warehouse).event_loader()
    loader.load(Landing(spark, args.landing).read("raw_event_pages"))
    if args.late_events:
        log.info(
            "%d events lie outside their run's window",
            loader.set_aside_late_events().count(),
        )


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot each customer's current status, city and email into the history table."""
    landing = Landing(spark, args.landing)
    history = Warehouse(spark, args.warehouse).customer_history()
    if args.extracts:
        apply_extracts(history, landing.read("raw_customer_extracts"))
    take_snapshot(history, landing.read("raw_customers"), args.now)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build or refresh the dimensions, the order fact table and the reports."""
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    fact_options = {
        "lookback_days": args.lookback_days,
        "full_refresh": args.full_refresh,
    }
    warehouse.build(landing, args.now, marts=args.marts, **fact_options)
    if args.schema:
        warehouse.register(args.schema, args.with_staging)


def check(spark: SparkSession, args: Namespace) -> None:
    """Run the declared data quality checks against the built warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    models = warehouse.open(_resolve_landing(spark, args), args.now)
    checks = [
        check
        for check in declared.CHECKS
        if not args.models or check.model in args.models
    ]
    failures = suite.count_failures(models, checks)
    log.info("%d of %d checks pass", len(checks) - len(failures), len(checks))
    if args.store_failures:
        for quality_check in checks:
            table = warehouse.table(f"failures/{quality_check}")
            if quality_check in failures:
                table.replace(quality_check.violations(models))
            elif table.exists():
                table.replace(table.read().limit(0))
    for failed in [
        failed
        for failed in failures
        if any(fnmatchcase(str(failed), pattern) for pattern in args.warn)
    ]:
        log.warning("%s: %d", failed, failures.pop(failed))
    if failures:
        raise suite.QualityError(failures)


def freshness(spark: SparkSession, args: Namespace) -> None:
    """Check the freshness of each source based on its latest row."""
    sources = audits.check_freshness(_resolve_landing(spark, args), args.now).collect()
    for source in sources:
        print(
            f"{source.status:5} {source.source_table}: newest row from {source.max_loaded_at}"
        )
    if stale := {
        source.source_table: "stale" for source in sources if source.status == "error"
    }:
        raise suite.QualityError(stale)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, freshness, seed, snapshot, build and check, and report the status of each step."""
    report = run_schedule(
        Warehouse(spark, args.warehouse),
        Landing(spark, args.landing),
        args.now,
        args.lookback_days,
    )
    failures = report.filter(report.status.isin("fail", "error")).collect()
    log.info(
        "%d of %d items have a fault; the table nightly_report lists them all",
        len(failures),
        report.count(),
    )
    if failures:
        raise suite.QualityError(
            {f"{failure.step}.{failure.item}": failure.status for failure in failures}
        )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill each customer's value, segment, tier and churn status as of past run times."""
    customer_state_backfill(
        spark, Models(Landing(spark, args.landing), args.now), args.warehouse, args.runs
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    folder = Warehouse(spark, args.warehouse).path(f"streams/{args.name}")
    STREAMS[args.name](_resolve_landing(spark, args), folder).start(
        args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against the raw tables, or against a warehouse's tables and loaded events."""
    warehouse = args.warehouse and Warehouse(spark, args.warehouse)
    landing = _resolve_landing(spark, args)
    if warehouse and (landing is None or warehouse.is_built()):
        models = warehouse.open(landing, args.now)
    else:
        models = Models(landing, args.now)
    _write_or_show(QUERIES[args.name](spark, models), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the staging views and stored tables of the built warehouse."""
    Warehouse(spark, args.warehouse).open(_resolve_landing(spark, args), args.now)
    _write_or_show(spark.sql(args.statement), args)


def retired(spark: SparkSession, args: Namespace) -> None:
    """List data folders no longer referenced by any table, so a retention job can expire them."""
    for table in find_tables(spark, args.warehouse):
        for folder in table.retired_folders():
            print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query" and not (args.landing or args.warehouse):
        parser.error("query needs --landing or --warehouse")
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name:32} {query_fn.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except suite.QualityError as error:
        log.error("Failed:\n%s", error)
        return 1
    return 0


def _resolve_landing(spark: SparkSession, args: Namespace) -> Landing | None:
    """Return the ``--landing`` zone, if any, including the loaded events of ``--warehouse`` when that is set."""
    landing = Landing(spark, args.landing) if args.landing else None
    return (
        Warehouse(spark, args.warehouse).with_loaded_events(landing)
        if landing and args.warehouse
        else landing
    )


def _build_option_parser(name: str, **kwargs: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, **WRITE_OPTIONS[args.format])
    else:
        df.show(args.show, truncate=40)


def _build_parser() -> ArgumentParser:
    landing = _build_option_parser(
        "--landing", required=True, help="the folder of raw tables"
    )
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    optional_landing = _build_option_parser(
        "--landing",
        help="the folder of raw tables; by default that of the warehouse's last build",
    )
    optional_warehouse = _build_option_parser(
        "--warehouse",
        help="the folder of stored tables, whose loaded events then count too",
    )
    now = datetime.now(timezone.utc)
    run_time = _build_option_parser(
        "--now",
        type=datetime.fromisoformat,
        default=now,
        help="the run's time, in UTC by default",
    )
    lookback = _build_option_parser(
        "--lookback-days",
        type=int,
        default=0,
        help="also redo this many stored days of the fact",
    )
    output = _build_option_parser(
        "--output",
        help="a new folder to write the whole result to, instead of showing some rows",
    )
    output.add_argument(
        "--format",
        choices=WRITE_OPTIONS,
        default="parquet",
        help="the file format for --output",
    )
    output.add_argument("--show", type=int, default=20, help="how many rows to show")

    parser = ArgumentParser(
        prog="tillhouse",
        description="The analytics warehouse of an online shop, as Spark jobs.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        handler: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command(seed, warehouse)
    command.add_argument(
        "--files", required=True, help="the folder with the two CSV files"
    )
    command = add_command(windows, warehouse, run_time)
    command.add_argument(
        "feeds", nargs="+", metavar="FEED", help="the source_name of a feed"
    )
    command = add_command(ingest, landing, warehouse)
    command.add_argument(
        "--late-events",
        action="store_true",
        help="also rebuild the side table of late events",
    )
    command = add_command(snapshot, landing, warehouse, run_time)
    command.add_argument(
        "--extracts",
        action="store_true",
        help="first apply the landed earlier extracts",
    )
    command = add_command(build, landing, warehouse, run_time, lookback)
    command.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact instead of extending it",
    )
    command.add_argument(
        "--marts",
        nargs="+",
        choices=MARTS,
        default=MARTS,
        metavar="MART",
        help="build only these",
    )
    command.add_argument(
        "--schema",
        help="also register the tables as views in this schema of the metastore",
    )
    command.add_argument(
        "--with-staging",
        action="store_true",
        help="for --schema, also store the staging models",
    )
    command = add_command(check, optional_landing, warehouse, run_time)
    model_names = sorted({check.model for check in declared.CHECKS})
    command.add_argument(
        "--models",
        nargs="+",
        choices=model_names,
        metavar="MODEL",
        help="check only these models",
    )
    command.add_argument(
        "--warn",
        nargs="+",
        default=(),
        metavar="CHECK",
        help='only warn of these, like "*.stg_*"',
    )
    command.add_argument(
        "--store-failures",
        action="store_true",
        help="store the rows that break each check",
    )
    add_command(freshness, landing, optional_warehouse, run_time)
    add_command(nightly, landing, warehouse, run_time, lookback)
    command = add_command(backfill, landing, warehouse, run_time)
    command.add_argument(
        "--runs",
        nargs="+",
        type=datetime.fromisoformat,
        help="else the last 24 firsts of a month",
    )
    command = add_command(stream, landing, warehouse)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else stop when caught up',
    )
    command = add_command(query, optional_landing, optional_warehouse, run_time, output)
    command.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="a name that the list command shows",
    )
    command = add_command(sql, optional_landing, warehouse, run_time, output)
    command.add_argument("statement")
    add_command(retired, warehouse)
    return parser
