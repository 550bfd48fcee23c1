"""Command-line interface: one subcommand per job, plus `query` for everything else."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.selections import ALL, Selection
from skytally.plans.corrections import run_merge
from skytally.plans.csv_reports import CsvInputs, run_csv_reports
from skytally.plans.dedup import run_dedup
from skytally.plans.history import read_flights_as_of, run_history
from skytally.plans.monthly_loads import MonthlyTrafficTable
from skytally.plans.stored_views import VIEWS, serve_view
from skytally.plans.typed_ingest import run_typed_ingest
from skytally.plans.warehouse_reports import run_warehouse_reports
from skytally.queries import Query, discover_queries
from skytally.schemas import FLIGHT_COLUMNS, TABLE_TYPES, to_ddl
from skytally.session import build_session
from skytally.sources.csv_files import read_csv_by_header
from skytally.sources.outputs import publish
from skytally.sources.tables import read_with_schema, read_tables
from skytally.streaming.feeds import read_landing_stream
from skytally.streaming.ingest import FlightUpdates, RawIngest
from skytally.streaming.punctuality import CancellationAlerts, DailyDelayRate
from skytally.streaming.traffic import MonthlyFlights, NewRoutes

# Streaming job name -> (job class, input table, required lookup tables).
STREAMS = {
    "raw-ingest": (RawIngest, "flights_raw", ()),
    "flight-updates": (FlightUpdates, "flight_updates", ()),
    "monthly-flights": (MonthlyFlights, "flights", ("airlines", "airports")),
    "new-routes": (NewRoutes, "flights", ()),
    "daily-delay-rate": (DailyDelayRate, "flights", ()),
    "cancellation-alerts": (CancellationAlerts, "flights", ()),
}

_OUTPUT_HELP = "folder on shared storage for the job's outputs"
_FLIGHTS_HELP = "Parquet file or folder of typed flights"
_UPDATES_HELP = "Parquet file or folder of updates"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skytally", description="Airline operations reporting on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit has set"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        command: str,
        handler: Callable[[argparse.Namespace], None],
        **required_options: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command(
        "query", _run_query, data="folder with the input tables as Parquet"
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="a name that `list` shows",
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="an option that `list` shows",
    )
    _add_output_argument(query_parser)

    csv_parser = add_command(
        "csv-reports",
        _run_csv_reports,
        input="folder in which relative input paths lie",
        output=_OUTPUT_HELP,
    )
    for name, path in CsvInputs()._asdict().items():
        csv_parser.add_argument(
            f"--{name}-csv", default=path, help=f"path of the {name} (default: {path})"
        )
    csv_parser.add_argument(
        "--strict", action="store_true", help="fail on a row that would be rejected"
    )
    _add_filter_arguments(csv_parser)

    view_parser = add_command(
        "view", _run_view, reports="output folder of `csv-reports`"
    )
    view_parser.add_argument("name", choices=VIEWS)
    _add_filter_arguments(view_parser)
    _add_output_argument(view_parser)

    add_command(
        "warehouse-reports",
        _run_warehouse_reports,
        source="namespace of the inputs",
        target="namespace to publish in",
    )
    add_command(
        "ingest", _run_ingest, input="folder or glob of CSV files", output=_OUTPUT_HELP
    )
    add_command("dedup", _run_dedup, flights=_FLIGHTS_HELP, output=_OUTPUT_HELP)
    add_command(
        "merge",
        _run_merge,
        flights=_FLIGHTS_HELP,
        updates=_UPDATES_HELP,
        output=_OUTPUT_HELP,
    )
    add_command(
        "history",
        _run_history,
        flights=_FLIGHTS_HELP,
        updates=_UPDATES_HELP,
        output=_OUTPUT_HELP,
    )
    _add_output_argument(
        add_command(
            "as-of",
            _run_as_of,
            history="output folder of `history`",
            time="such as '2015-07-01 12:00'",
        )
    )
    add_command(
        "add-load",
        _run_add_load,
        flights=_FLIGHTS_HELP,
        name="name by which a repeat is recognized",
        output=_OUTPUT_HELP,
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        landing="folder in which Parquet files arrive",
        output=_OUTPUT_HELP,
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--lookups",
        default=".",
        help="folder with airlines.parquet and airports.parquet",
    )
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of about this size"
    )
    return parser


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="publish the whole result here instead of showing its first rows",
    )


def _add_filter_arguments(parser: argparse.ArgumentParser) -> None:
    for field in fields(Selection):
        parser.add_argument(
            f"--{field.name}", default=ALL, help="filter of the views (default: ALL)"
        )


def _get_filters(args: argparse.Namespace) -> dict[str, str]:
    return {field.name: getattr(args, field.name) for field in fields(Selection)}


def _publish_or_show(args: argparse.Namespace, name: str, result: DataFrame) -> None:
    if args.output:
        publish(result.sparkSession, args.output, {name: result})
    else:
        result.show(truncate=40)


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _get_query_options(query: Query) -> dict[str, object]:
    """Return a query's keyword-only options and their defaults."""
    return query.__kwdefaults__ or {}


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries and their options."""
    for name, query in discover_queries().items():
        options = "".join(
            f" [{option}={default}]"
            for option, default in _get_query_options(query).items()
        )
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}{options}")


def _run_query(args: argparse.Namespace) -> None:
    """Run one query over a directory of Parquet tables."""
    query = discover_queries()[args.name]
    overrides = {}
    for option, _, value in (setting.partition("=") for setting in args.set):
        is_boolean = isinstance(_get_query_options(query).get(option), bool)
        if option not in _get_query_options(query) or (
            is_boolean and value.lower() not in ("true", "false")
        ):
            raise SystemExit(
                f"{args.name} does not take {option}={value}; `list` shows its options"
            )
        overrides[option] = value.lower() == "true" if is_boolean else value
    _publish_or_show(args, args.name, query(_get_session(args), args.data, **overrides))


def _run_csv_reports(args: argparse.Namespace) -> None:
    """Build the six reports and their views from CSV files."""
    options = {
        "strict": args.strict,
        "inputs": CsvInputs(args.flights_csv, args.airlines_csv, args.airports_csv),
    }
    run_csv_reports(
        _get_session(args), args.input, args.output, **_get_filters(args), **options
    ).show(truncate=False)


def _run_view(args: argparse.Namespace) -> None:
    """Serve a view from stored reports without scanning the flight data."""
    _publish_or_show(
        args,
        args.name,
        serve_view(_get_session(args), args.reports, args.name, **_get_filters(args)),
    )


def _run_warehouse_reports(args: argparse.Namespace) -> None:
    """Publish the six reports as catalog tables."""
    run_warehouse_reports(_get_session(args), args.source, args.target).show(
        truncate=False
    )


def _run_ingest(args: argparse.Namespace) -> None:
    """Load CSV files into a typed table, quarantining invalid rows."""
    raw_flights = read_csv_by_header(_get_session(args), args.input, FLIGHT_COLUMNS)
    run_typed_ingest(
        raw_flights.select(*FLIGHT_COLUMNS, F.col("file_name").alias("source_file")),
        args.output,
    )


def _run_dedup(args: argparse.Namespace) -> None:
    """Deduplicate flights and write one row per flight."""
    run_dedup(
        read_with_schema(_get_session(args), args.flights, "flights"), args.output
    )


def _run_merge(args: argparse.Namespace) -> None:
    """Merge updates into a stored flights table, initializing it on the first run."""
    spark = _get_session(args)
    run_merge(
        read_with_schema(spark, args.flights, "flights"),
        read_with_schema(spark, args.updates, "flight_updates"),
        args.output,
    )


def _run_history(args: argparse.Namespace) -> None:
    """Write every version of each flight with its validity period (SCD Type 2)."""
    spark = _get_session(args)
    run_history(
        read_with_schema(spark, args.flights, "flights"),
        read_with_schema(spark, args.updates, "flight_updates"),
        args.output,
    )


def _run_as_of(args: argparse.Namespace) -> None:
    """Read a point-in-time snapshot of flights from the stored history."""
    _publish_or_show(
        args, "flights", read_flights_as_of(_get_session(args), args.history, args.time)
    )


def _run_add_load(args: argparse.Namespace) -> None:
    """Add an incremental load of flights to the stored monthly traffic report."""
    spark = _get_session(args)
    MonthlyTrafficTable(spark, args.output).add_load(
        args.name, read_with_schema(spark, args.flights, "flights")
    )


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    spark = _get_session(args)
    job_class, table, lookups = STREAMS[args.job]
    job = job_class(spark, args.output, *read_tables(spark, args.lookups, *lookups))
    input_stream = read_landing_stream(
        spark, args.landing, to_ddl(TABLE_TYPES[table]), args.batch_bytes
    )
    if args.every:
        job.start(input_stream, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(input_stream)
