"""Build and publish the six reports and their views from CSV input files."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.rejects import (
    check_delay,
    check_cancellation_reason,
    get_rejected_rows,
)
from skytally.operators.selections import ALL, Selection, build_filter_choices
from skytally.plans.stored_views import VIEWS
from skytally.reports import RAW, RAW_STRICT, REPORT_NAMES, Reports
from skytally.reports.totals import compute_raw_control_totals
from skytally.schemas import FLIGHT_COLUMNS
from skytally.session import run_concurrently
from skytally.sources.csv_files import read_csv_by_header, read_lookup_csv
from skytally.sources.outputs import new_version, publish, write_and_read_back_all


class CsvInputs(NamedTuple):
    """Input paths: a directory or glob pattern for the flight files, and the two lookup files."""

    flights: str = "flights"
    airlines: str = "airlines.csv"
    airports: str = "airports.csv"

    def below(self, base_dir: str) -> Self:
        """Return a copy with relative paths resolved against `base_dir`."""
        return self._make(
            path if path.startswith("/") or ":/" in path else f"{base_dir}/{path}"
            for path in self
        )


def store_csv_reports(
    spark: SparkSession, inputs: CsvInputs, output: str, strict: bool = False
) -> DataFrame:
    """Publish the six unfiltered reports by name, along with the `rejected` rows and filter `choices`.

    `stored_views` can serve any view from these outputs. With `strict`, an invalid row fails the
    job and nothing is published. Returns each stored report's `row_count` and control `total`.
    """
    return compute_raw_control_totals(
        publish(spark, output, _build_output_tables(spark, inputs, strict))
    )


def run_csv_reports(
    spark: SparkSession,
    input_dir: str,
    output: str,
    year: str = ALL,
    month: str = ALL,
    airline: str = ALL,
    airport: str = ALL,
    strict: bool = False,
    inputs: CsvInputs = CsvInputs(),
) -> DataFrame:
    """Like `store_csv_reports` for `inputs` in `input_dir`, also writing the nine views for the filters to `views/`."""
    selection = Selection(year, month, airline, airport).as_table(spark)
    with new_version(spark, output) as version_dir:
        stored_tables = write_and_read_back_all(
            spark,
            version_dir,
            _build_output_tables(spark, inputs.below(input_dir), strict),
        )

        def write_view(name: str) -> None:
            VIEWS[name].build(
                stored_tables[VIEWS[name].report], selection
            ).write.parquet(f"{version_dir}/views/{name}")

        run_concurrently(spark, write_view, VIEWS)
    return compute_raw_control_totals(stored_tables)


def _build_output_tables(
    spark: SparkSession, inputs: CsvInputs, strict: bool
) -> dict[str, DataFrame]:
    """Build the output tables. All reports share one scan; rejected rows are written directly from a second scan."""
    raw = read_csv_by_header(spark, inputs.flights, FLIGHT_COLUMNS)
    airlines = read_lookup_csv(spark, inputs.airlines, "airline")
    airports = read_lookup_csv(spark, inputs.airports, "airport")
    reports = Reports.of(
        raw, airlines, airports, RAW_STRICT if strict else RAW
    ).summarized()
    return {
        **{name: reports.report(name) for name in REPORT_NAMES},
        "rejected": get_rejected_rows(
            raw.limit(0) if strict else raw, check_delay(), check_cancellation_reason()
        ),
        "choices": build_filter_choices(reports.tallied, airlines, airports),
    }
