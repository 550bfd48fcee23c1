"""The six standard reports.

Each report aggregates by code before resolving names, so individual flights are never joined and
only partial aggregates are shuffled, even when the data is skewed toward one airline or airport.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from skytally.operators import tallies
from skytally.operators.selections import selection_filter
from skytally.reports.rules import Rules
from skytally.schemas import CAUSES, MONTHLY_KEY
from skytally.sources.shared import checkpoint

REPORT_NAMES = (
    "monthly_flights",
    "delay_rate",
    "delay_counts",
    "cancellation_reasons",
    "delay_causes",
    "unique_routes",
)


@dataclass(frozen=True)
class Reports:
    """The standard reports for one flights dataset and rule set. Row order is not guaranteed."""

    tallied: DataFrame
    airlines: DataFrame
    airports: DataFrame
    rules: Rules

    @classmethod
    def of(
        cls, flights: DataFrame, airlines: DataFrame, airports: DataFrame, rules: Rules
    ) -> Self:
        """Create lazily evaluated reports, each scanning only the `flights` columns it needs."""
        return cls(rules.tally(flights), airlines, airports, rules)

    def summarized(self) -> Self:
        """Return a copy backed by an eagerly checkpointed summary, so flights are scanned only once."""
        return replace(self, tallied=checkpoint(tallies.summarize(self.tallied)))

    def report(self, name: str) -> DataFrame:
        """Return the report called `name`, which must be one of `REPORT_NAMES`."""
        if name not in REPORT_NAMES:
            raise ValueError(
                f"unknown report {name!r}; choose from {', '.join(REPORT_NAMES)}"
            )
        return getattr(self, name)()

    def monthly_flights(self) -> DataFrame:
        """Count flights per airline, origin airport, year and month, including cancelled flights."""
        counts = tallies.sum_measures_by(self.tallied, MONTHLY_KEY, ["flights"])
        with_names = self._name_airports(self._name_airlines(counts))
        return self._headed(
            "monthly_flights",
            with_names.select("airline", "origin_airport", "year", "month", "flights"),
        )

    def delay_rate(self, year: str | int | None = None) -> DataFrame:
        """Compute late flights, total flights and delay rate per airline for `year` (default: `rules.rate_year`)."""
        year_filter = selection_filter(
            {"year": self.rules.rate_year if year is None else str(year)}
        )
        rates = tallies.compute_delay_rates(
            self.tallied.filter(year_filter), ["airline"]
        )
        return self._headed("delay_rate", self._name_airlines(rates))

    def delay_counts(self) -> DataFrame:
        """Count late flights per airline across all years."""
        counts = self._name_airlines(
            tallies.count_late_flights_by(
                self.tallied, ["airline"], self.rules.keep_zeros
            )
        )
        if self.rules.merge_equal_names:
            counts = tallies.sum_measures_by(counts, ["airline"], ["late_flights"])
        return self._headed("delay_counts", counts)

    def cancellation_reasons(self) -> DataFrame:
        """Count cancellations per origin airport, in total and for each of the four reasons."""
        counts = tallies.count_cancellations_by(
            self.tallied, ["origin_airport"], self.rules.keep_zeros
        )
        return self._headed("cancellation_reasons", self._name_airports(counts))

    def delay_causes(self) -> DataFrame:
        """Sum delay minutes by cause per origin airport; null where a cause was never recorded."""
        delay_minutes = tallies.sum_measures_by(
            self.tallied, ["origin_airport"], CAUSES
        )
        return self._headed("delay_causes", self._name_airports(delay_minutes))

    def unique_routes(self) -> DataFrame:
        """Count distinct directed routes per airline."""
        return self._headed(
            "unique_routes",
            self._name_airlines(tallies.count_unique_routes(self.tallied, ["airline"])),
        )

    def _name_airlines(self, df: DataFrame) -> DataFrame:
        return self._replace_code(df, "airline", self.airlines)

    def _name_airports(self, df: DataFrame) -> DataFrame:
        return self._replace_code(df, "origin_airport", self.airports)

    def _replace_code(
        self, df: DataFrame, code_column: str, lookup: DataFrame
    ) -> DataFrame:
        with_names = self.rules.add_name(df, code_column, lookup, "_name")
        return with_names.withColumn(code_column, with_names["_name"]).drop("_name")

    def _headed(self, report_name: str, df: DataFrame) -> DataFrame:
        return df.toDF(*self.rules.headings[report_name])
