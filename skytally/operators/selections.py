"""The four report filters: year, month, airline name and airport name."""

import operator
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Wildcard value that disables a filter.
ALL = "ALL"


@dataclass(frozen=True)
class Selection:
    """The selected value for each of the four report filters."""

    year: str = ALL
    month: str = ALL
    airline: str = ALL
    airport: str = ALL

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this selection as a single-row selections DataFrame."""
        choice_cols = (
            F.lit(choice).cast("string").alias(name)
            for name, choice in asdict(self).items()
        )
        return spark.range(0, 1, 1, 1).select(
            F.col("id").alias("selection_id"), *choice_cols
        )


def selection_filter(choices: Mapping[str, str | int]) -> Column:
    """Build a predicate that each column equals its selected value. `ALL` matches any value, including null."""
    conditions = (
        F.col(column) == choice for column, choice in choices.items() if choice != ALL
    )
    return reduce(operator.and_, conditions, F.lit(True))


def apply_selections(
    report: DataFrame, selections: DataFrame, filter_columns: Mapping[str, str]
) -> DataFrame:
    """Join each selection to its matching report rows, with `selection_id` as the first column.

    `filter_columns` maps each active filter to the report column it applies to. A value matches only
    itself and `ALL`, so each row is exploded to both keys. This allows an equi-join, whose cost does
    not multiply with the number of selections. A null choice matches nothing.
    """
    join_keys = {name: f"_chosen_{name}" for name in filter_columns}
    candidates = report
    for name, column in filter_columns.items():
        value = F.col(column).cast("string")
        matching_choices = F.when(value != ALL, F.array(value, F.lit(ALL))).otherwise(
            F.lit([ALL])
        )
        candidates = candidates.withColumn(join_keys[name], F.explode(matching_choices))
    keyed_selections = selections.select(
        "selection_id", *(F.col(name).alias(key) for name, key in join_keys.items())
    )
    return candidates.join(keyed_selections, list(join_keys.values())).select(
        "selection_id", *report.columns
    )


def build_filter_choices(
    periods: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """List each filter's choices: `ALL` at position 1, then the distinct values in lexicographic order.

    `periods` is any DataFrame with `year` and `month` columns. Values are not cleaned, and nulls are kept.
    """
    distinct_values = (
        periods.select("year", "month")
        .distinct()
        .select(
            F.col("year").cast("string").alias("YEAR"),
            F.col("month").cast("string").alias("MONTH"),
        )
        .unpivot([], ["YEAR", "MONTH"], "filter_name", "choice")
        .union(airlines.select(F.lit("AIRLINE"), "airline"))
        .union(airports.select(F.lit("AIRPORT"), "airport"))
        .distinct()
    )
    position = (
        F.row_number().over(Window.partitionBy("filter_name").orderBy("choice")) + 1
    )
    defaults = periods.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(["YEAR", "MONTH", "AIRLINE", "AIRPORT"])), F.lit(1), F.lit(ALL)
    )
    choices = distinct_values.select(
        "filter_name", position.cast("bigint").alias("position"), "choice"
    )
    return choices.union(defaults).orderBy("filter_name", "position")
