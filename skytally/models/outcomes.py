"""Per-flight outcome prediction using the `additive` models.

Features are derived from the schedule only, which prevents target leakage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import all_not_null, is_cancelled, is_late
from skytally.functions.times import timestamp_literal
from skytally.models.additive import fit_linear, fit_logistic, with_score
from skytally.schemas import FLIGHT_KEY


def split_by_date(flights: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split flights into those scheduled before `cutoff` and those on or after it, dropping null dates."""
    is_before_cutoff = F.col("scheduled_departure") < timestamp_literal(
        cutoff.isoformat()
    )
    return flights.filter(is_before_cutoff), flights.filter(~is_before_cutoff)


def train_lateness(flights: DataFrame) -> DataFrame:
    """Fit a logistic model of lateness on airline, origin, month and hour."""
    return fit_logistic(flights, _lateness_features(), is_late())


def score_lateness(model: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each flight's predicted `probability` of being late, with the actual label."""
    return _select_probabilities(
        with_score(model, flights, _lateness_features()), is_late().alias("late")
    )


def train_cancellation(flights: DataFrame) -> DataFrame:
    """Fit a logistic model of cancellation on airline, origin and month.

    The minority class is not reweighted, so the probabilities stay calibrated.
    """
    return fit_logistic(flights, _cancellation_features(), is_cancelled())


def score_cancellation(model: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each flight's predicted `probability` of being cancelled, with the actual label."""
    return _select_probabilities(
        with_score(model, flights, _cancellation_features()),
        is_cancelled().alias("cancelled"),
    )


def train_arrival_delay(flights: DataFrame) -> DataFrame:
    """Fit a linear model of en-route delay (arrival minus departure delay) on airline and scheduled duration."""
    en_route_delay = F.col("arrival_delay").cast("double") - F.col("departure_delay")
    return fit_linear(
        _filter_departed(flights).filter(all_not_null(["arrival_delay"])),
        _en_route_features(),
        en_route_delay,
    )


def score_arrival_delay(model: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the `predicted_delay` at arrival for each departed flight."""
    scored = with_score(model, _filter_departed(flights), _en_route_features())
    predicted = F.col("departure_delay") + F.col("score")
    return scored.select(
        *FLIGHT_KEY,
        "departure_delay",
        "arrival_delay",
        predicted.alias("predicted_delay")
    )


def _cancellation_features() -> dict[str, Column]:
    return {
        "airline": F.col("airline"),
        "origin": F.col("origin_airport"),
        "season": F.month("scheduled_departure"),
    }


def _lateness_features() -> dict[str, Column]:
    return _cancellation_features() | {"hour": F.hour("scheduled_departure")}


def _en_route_features() -> dict[str, Column]:
    return {
        "airline": F.col("airline"),
        "half_hours_planned": F.floor(F.col("scheduled_time") / 30),
    }


def _filter_departed(flights: DataFrame) -> DataFrame:
    return flights.filter(all_not_null(["departure_delay"]) & ~is_cancelled())


def _select_probabilities(scored: DataFrame, label: Column) -> DataFrame:
    probability = 1 / (1 + F.exp(-F.col("score")))
    return scored.select(
        *FLIGHT_KEY, "origin_airport", label, probability.alias("probability")
    )
