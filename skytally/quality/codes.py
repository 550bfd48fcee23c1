"""Referential integrity checks between flight codes and the lookup tables."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.counts import count_flights, sum_columns
from skytally.functions.flights import all_not_null
from skytally.functions.text import is_non_empty
from skytally.operators.joins import join_null_safe
from skytally.operators.lookups import normalize_lookup
from skytally.schemas import MONTHLY_KEY, ROUTE_KEY


def find_lookup_conflicts(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the latest name, row count (`listings`) and a name conflict flag per lookup and code."""
    null_name_count = F.count_if(F.col("name").isNull())
    has_conflict = (F.min("name") != F.max("name")) | (
        (null_name_count > 0) & (F.count("name") > 0)
    )
    return (
        _union_lookups(airlines, airports)
        .groupBy("lookup", "iata_code")
        .agg(
            F.max_by("name", "line_no").alias("name"),
            F.count("*").alias("listings"),
            F.coalesce(has_conflict, F.lit(False)).alias("conflicting"),
        )
    )


def unmatched_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the codes missing from the lookup tables, with flight counts per column and code.

    `suggested_code` is the trimmed, ASCII-uppercased code, if that value exists in the lookup.
    """
    code_columns = ["airline", *ROUTE_KEY]
    code_counts = (
        flights.groupBy(*code_columns)
        .agg(count_flights())
        .unpivot("flights", code_columns, "column_name", "code")
        .groupBy("column_name", "code")
        .agg(*sum_columns("flights"))
    )
    with_join_keys = code_counts.withColumns(
        {
            "lookup": F.when(F.col("column_name") == "airline", "airlines").otherwise(
                "airports"
            ),
            "tidied": F.translate(
                F.trim("code"), string.ascii_lowercase, string.ascii_uppercase
            ),
        }
    )
    known_codes = _union_lookups(airlines, airports).select(
        "lookup", F.col("iata_code").alias("code")
    )
    suggestions = known_codes.select(
        "lookup", F.col("code").alias("tidied"), F.col("code").alias("suggested_code")
    )
    return (
        join_null_safe(with_join_keys, known_codes, ["lookup", "code"], "anti")
        .join(suggestions.distinct(), ["lookup", "tidied"], "left")
        .select(*code_counts.columns, "suggested_code")
    )


def recover_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Infer the airport for each unmatched `code` from the flight numbers that use it.

    Some deliveries use a different code system, which string normalization cannot fix. Because a
    flight number keeps its route, each affected flight votes for the most frequent known airport
    for its airline, flight number and endpoint (origin or destination). `recovered_code` is the
    candidate with the most `votes`, and `agreement` is its share of all votes. Ties are broken by
    code in ascending order.
    """
    flight_key = ("airline", "flight_number")
    known_codes = airports.select(
        F.col("iata_code").alias("code"), F.lit(True).alias("is_listed")
    ).distinct()
    endpoint_counts = (
        flights.groupBy(*flight_key, *ROUTE_KEY)
        .agg(count_flights())
        .unpivot([*flight_key, "flights"], list(ROUTE_KEY), "end", "code")
        .filter(is_non_empty(F.col("code")))
        .groupBy(*flight_key, "end", "code")
        .agg(*sum_columns("flights"))
        .join(known_codes, "code", "left")
    )

    def most_frequent(code_column: str, condition: Column) -> Column:
        return F.min(
            F.when(
                condition,
                F.struct(
                    -F.col("flights"), F.col(code_column).alias("code"), "flights"
                ),
            )
        )

    top_airport = most_frequent(
        "code", F.col("is_listed") & all_not_null(flight_key)
    ).over(Window.partitionBy(*flight_key, "end"))
    candidates = endpoint_counts.withColumn("choice", top_airport["code"]).filter(
        F.col("is_listed").isNull()
    )
    has_candidate = F.col("choice").isNotNull()
    best_match = most_frequent("choice", has_candidate)
    return (
        candidates.groupBy("code", "choice")
        .agg(*sum_columns("flights"))
        .groupBy("code")
        .agg(
            *sum_columns("flights"),
            best_match["code"].alias("recovered_code"),
            F.coalesce(best_match["flights"], F.lit(0)).alias("votes"),
            (
                best_match["flights"] / F.sum(F.when(has_candidate, F.col("flights")))
            ).alias("agreement"),
        )
    )


def reconcile_traffic(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Reconcile each month's `flights` count with the warehouse's `published` total.

    Inner joins drop flights with an unmatched airline or origin airport; flights with both count
    under the airline. Duplicate lookup keys cause join fan-out, which is reported as `surplus`.
    """

    def count_rows_per_code(lookup: DataFrame, join_key: str) -> DataFrame:
        return lookup.groupBy(F.col("iata_code").alias(join_key)).agg(
            F.count("*").alias(f"{join_key}_listings")
        )

    monthly_counts = (
        flights.groupBy(*MONTHLY_KEY)
        .agg(count_flights())
        .join(count_rows_per_code(airlines, "airline"), "airline", "left")
        .join(count_rows_per_code(airports, "origin_airport"), "origin_airport", "left")
    )
    flight_count = F.col("flights")
    airline_matches = F.col("airline_listings")
    airport_matches = F.col("origin_airport_listings")
    fan_out = F.coalesce(airline_matches * airport_matches, F.lit(0))
    return monthly_counts.groupBy("year", "month").agg(
        F.sum(flight_count).alias("flights"),
        F.sum(F.when(airline_matches.isNull(), flight_count).otherwise(0)).alias(
            "lost_by_airline"
        ),
        F.sum(
            F.when(
                airline_matches.isNotNull() & airport_matches.isNull(), flight_count
            ).otherwise(0)
        ).alias("lost_by_airport"),
        F.sum(flight_count * F.greatest(fan_out - 1, F.lit(0))).alias("surplus"),
        F.sum(flight_count * fan_out).alias("published"),
    )


def _union_lookups(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    airline_lookup = normalize_lookup(airlines).withColumn("lookup", F.lit("airlines"))
    return airline_lookup.union(
        normalize_lookup(airports).withColumn("lookup", F.lit("airports"))
    )
