"""The lake's jobs as commands, for a terminal or a scheduler. The exit status is 1 if the data fails a gate."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.analytics import estimates, segments
from farehouse.months import DEFAULT_MONTH, DEFAULT_YEAR, MONTH_COLUMNS, Month
from farehouse.operators.modeling import BOROUGH_ORDER
from farehouse.plans import bronze, catalog, gold, monthly, quality, silver
from farehouse.plans.lakehouse import Lakehouse
from farehouse.plans.reprocess import apply_rules
from farehouse.reports import dashboard
from farehouse.reports.star import MEASURES, LOCATION_ROLES, Between, Star
from farehouse.session import build_session
from farehouse.sources import schemas
from farehouse.sources.extract import Extract
from farehouse.sources.landing import MissingDelivery
from farehouse.streaming.jobs import JOBS, run_streams
from farehouse.streaming.sinks import StreamSettings
from farehouse.views import VIEWS, Reading

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100


def deliver(lake: Lakehouse, args: Namespace) -> None:
    """Put the raw trips and the lookups of an extract into the landing area."""
    extract = Extract(lake.spark, args.extract)
    lake.landing.deliver_trips(extract.trips(args.trips))
    for name in schemas.LOOKUPS:
        lake.landing.deliver_lookup(name, extract.table(name))


def run(lake: Lakehouse, args: Namespace) -> None:
    """Take one month from its raw files to the tested star schema, and log the run."""
    options = monthly.RunOptions(
        args.scope, retries=args.retries, pause_seconds=args.pause_seconds
    )
    done = monthly.run_month(
        lake,
        args.year,
        args.month,
        run_date=args.run_date,
        run_id=args.run_id,
        options=options,
    )
    _require_success([done])


def backfill(lake: Lakehouse, args: Namespace) -> None:
    """Load the months that a Parquet table of triggers asks for, then bring the star schema up to date."""
    runs = monthly.process_run_requests(
        lake, lake.spark.read.schema(schemas.RUN_REQUESTS).parquet(args.requests)
    )
    gold.refresh_star(lake, sorted({done.month for done in runs if done.succeeded}))
    _require_success(runs)


def land(lake: Lakehouse, args: Namespace) -> None:
    """Land one month's raw files in bronze."""
    bronze.land_month(lake, args.year, args.month)


def clean(lake: Lakehouse, args: Namespace) -> None:
    """Clean one month of bronze into silver and quarantine."""
    silver.clean_month(lake, args.year, args.month)


def build(lake: Lakehouse, args: Namespace) -> None:
    """Build the star schema from silver, reloading the named month or else the missing ones."""
    gold.build_star(lake, args.year, args.month, args.full_refresh)


def reprocess(lake: Lakehouse, _: Namespace) -> None:
    """Clean all months again and rebuild the star schema, after the rules or the zone lookup have changed."""
    movements = apply_rules(lake)
    gold.build_star(lake, full_refresh=True)
    _write_or_show(movements.orderBy(*MONTH_COLUMNS))


def reconcile(lake: Lakehouse, args: Namespace) -> None:
    """Check that no row of a month is lost or doubled between bronze and the fact."""
    quality.require_reconciled(lake, args.year, args.month)


def test(lake: Lakehouse, _: Namespace) -> None:
    """Run the dataset tests on the star schema."""
    quality.require_star_tests_pass(lake)


def delete(lake: Lakehouse, args: Namespace) -> None:
    """Delete one month's rows from bronze, silver, quarantine and the fact. Its raw files stay."""
    monthly.remove_month(lake, args.year, args.month)


def register(lake: Lakehouse, args: Namespace) -> None:
    """Give the lake's tables names in the session's catalog, and refresh those that have one."""
    catalog.register_tables(lake, args.schema)
    catalog.refresh_tables(lake, args.schema)


def segment(lake: Lakehouse, args: Namespace) -> None:
    """Label every trip of the fact with its segment."""
    segments.publish_segments(lake, refit=not args.keep_model)


def summarize(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild the dashboard's summary table, and the distinct-count sketches of one month or of all."""
    dashboard.publish_summary(Star.from_lake(lake), lake.dashboard_summary)
    estimates.refresh_sketches(lake, _months_from_args(args))


def report(lake: Lakehouse, args: Namespace) -> None:
    """Compute measures over the star schema, grouped and filtered by any attributes."""
    rows = Star.from_lake(lake).report(
        args.measures, args.by, dict(args.where), args.role
    )
    _write_or_show(rows.orderBy(*rows.columns), args.output)


def show(lake: Lakehouse, args: Namespace) -> None:
    """Compute one of the standing reports or audits, over the trips of one month or of all."""
    _write_or_show(
        VIEWS[args.view](Reading(lake, _months_from_args(args))), args.output
    )


def stream(lake: Lakehouse, args: Namespace) -> None:
    """Run streaming jobs on the arriving files, until they have caught up or at an interval for good."""
    layout = schemas.concat_schemas(
        schemas.RAW_TRIP, *map(StructType.fromDDL, args.column)
    )
    run_streams(
        lake,
        args.jobs,
        StreamSettings(args.every, args.files_per_batch, args.state_partitions, layout),
    )


def _require_success(runs: Sequence[monthly.Run]) -> None:
    if problems := [
        f"{done.month}: {done.problem}" for done in runs if not done.succeeded
    ]:
        raise quality.QualityFailure(" ".join(problems))


def _months_from_args(args: Namespace) -> list[Month] | None:
    return [Month(args.year, args.month)] if args.year and args.month else None


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _selection(text: str) -> tuple[str, Between | list[str]]:
    attribute, choice = _pair(text)
    low, dots, high = choice.partition("..")
    return attribute, Between(low, high) if dots else choice.split(",")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument("--lake", required=True, help="the lake's root folder or URI")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--borough-order",
        type=lambda text: text.split(","),
        default=BOROUGH_ORDER,
        help="for charts, as A,B,C",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable[[Lakehouse, Namespace], None]) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        return options

    def with_month(options: ArgumentParser, required: bool = False) -> ArgumentParser:
        options.add_argument("--year", type=int, required=required)
        options.add_argument("--month", type=int, required=required)
        return options

    def with_output(options: ArgumentParser) -> ArgumentParser:
        options.add_argument(
            "--output",
            help="a new Parquet folder for all rows, instead of showing the first",
        )
        return options

    options = command(deliver)
    options.add_argument("extract", help="a folder with one Parquet table per source")
    options.add_argument(
        "--trips", default="raw_trips", help="the trip table to deliver"
    )

    options = with_month(command(run))
    options.add_argument(
        "--run-date", type=date.fromisoformat, help="decides the month if none is named"
    )
    options.add_argument("--run-id")
    options.add_argument(
        "--scope",
        type=monthly.Scope,
        choices=monthly.Scope,
        default=monthly.SCHEDULED_RUN.scope,
    )
    options.add_argument("--retries", type=int, default=monthly.SCHEDULED_RUN.retries)
    options.add_argument(
        "--pause-seconds", type=float, default=300, help="the wait before a retry"
    )

    command(backfill).add_argument("requests")
    for job in (land, clean):
        with_month(command(job)).set_defaults(year=DEFAULT_YEAR, month=DEFAULT_MONTH)
    with_month(command(build)).add_argument("--full-refresh", action="store_true")
    command(reprocess)
    with_month(command(reconcile), required=True)
    command(test)
    with_month(command(delete), required=True)
    command(register).add_argument("schema")
    command(segment).add_argument(
        "--keep-model", action="store_true", help="label with the saved model"
    )
    with_month(command(summarize))

    options = with_output(command(report))
    options.add_argument("measures", nargs="+", choices=MEASURES)
    options.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    options.add_argument(
        "--where",
        nargs="+",
        default=[],
        type=_selection,
        metavar="ATTRIBUTE=A,B|LOW..HIGH",
    )
    options.add_argument(
        "--role",
        choices=LOCATION_ROLES,
        default="pickup",
        help="the end of a trip that locations describe",
    )

    with_output(with_month(command(show))).add_argument(
        "view", choices=VIEWS, metavar="view", help=", ".join(VIEWS)
    )

    options = command(stream)
    options.add_argument("jobs", nargs="+", choices=JOBS)
    options.add_argument("--every", help="a trigger interval, such as '1 minute'")
    options.add_argument("--files-per-batch", type=int)
    options.add_argument("--state-partitions", type=int)
    options.add_argument(
        "--column",
        action="append",
        default=[],
        help="one more raw column, such as 'note string'",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(settings=dict(args.conf))
    try:
        args.job(Lakehouse(spark, args.lake, args.borough_order), args)
    except (quality.QualityFailure, MissingDelivery) as failure:
        log.error("%s", failure)
        return 1
    return 0
