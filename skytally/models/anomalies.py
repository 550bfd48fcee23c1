"""Detect days on which an airport deviates from its own baseline."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.analytics.trends import aggregate_by_airport_day
from skytally.functions.counts import count_cancelled, count_late
from skytally.schemas import CAUSES
from skytally.sources.shared import checkpoint

# Monitored daily counts: all flights, late flights, cancelled flights and flights affected by each delay cause.
MEASURES = (
    "flights",
    "late_flights",
    "cancelled_flights",
    *(f"{cause}_flights" for cause in CAUSES),
)

# Smoothing prior: an airport's own data outweighs the network baseline beyond this many expected events.
PRIOR_EVENTS = 5.0

# The residual scale is this quantile of the absolute residuals, divided by its value under a standard normal.
_SCATTER_QUANTILE, _NORMAL_QUANTILE = 0.75, 1.15

# Days whose absolute score reaches this threshold in the first fit are excluded from the second.
_OUTLIER_THRESHOLD = 2.5


def unusual_airport_days(flights: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each origin airport's days against its baseline and flag those whose absolute score reaches `threshold`.

    The expected count is the network-wide rate for the month, scaled by the airport's yearly level and its
    month and weekday seasonality. The score is the deviance residual divided by the airport's residual
    scale, which makes large and small airports comparable. That scale is a quantile of the residuals, and
    the baseline is refitted without the first fit's outliers, so that even frequent anomalies at one
    airport, such as storms, cannot mask each other.

    Returns one row for each day with flights, and for each anomalous day without flights. Each row holds the
    `measure` with the largest deviation, its `observed` and `expected` counts, and its signed `score`.
    """
    daily_df = _with_network_expectation(_build_daily_measures(flights)).repartition(
        "origin_airport"
    )
    daily_df = _score_days(daily_df.withColumn("ordinary", F.lit(True)))
    daily_df = _score_days(
        daily_df.withColumn(
            "ordinary",
            F.greatest(*(F.abs(f"{name}_score") for name in MEASURES))
            < _OUTLIER_THRESHOLD,
        )
    )

    top_anomaly = F.greatest(*map(_anomaly_struct, MEASURES))
    scores_df = daily_df.select(
        "origin_airport", "flight_date", "flights", F.inline(F.array(top_anomaly))
    )
    flagged_df = scores_df.withColumn("unusual", F.col("strength") >= threshold).drop(
        "strength"
    )
    return flagged_df.filter((F.col("flights") > 0) | F.col("unusual"))


def _expected(measure: str) -> Column:
    return F.col(f"{measure}_expected")


def _build_daily_measures(flights: DataFrame) -> DataFrame:
    """Aggregate the measures per airport and day, zero-filling gaps between active days in the same year.

    `bunch` is the day's mean number of departures per aircraft.
    """
    cause_counts = (
        F.count_if(F.col(cause) > 0).alias(f"{cause}_flights") for cause in CAUSES
    )
    flight_date = F.col("flight_date")
    next_active_date = F.lead(flight_date).over(
        Window.partitionBy("origin_airport", F.year(flight_date)).orderBy(flight_date)
    )
    flights_per_aircraft = F.try_divide(
        F.count("tail_number"), F.count_distinct("tail_number")
    ).alias("bunch")
    active_days_df = aggregate_by_airport_day(
        flights, count_late(), count_cancelled(), *cause_counts, flights_per_aircraft
    )
    gaps_df = checkpoint(
        active_days_df.withColumn(
            "idle_days",
            F.coalesce(F.datediff(next_active_date, flight_date) - 1, F.lit(0)),
        )
    )
    return gaps_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "idle_days"))
    ).select(
        "origin_airport",
        F.date_add(flight_date, "offset").alias("flight_date"),
        F.coalesce(F.when(F.col("offset") == 0, F.col("bunch")), F.lit(1.0)).alias(
            "bunch"
        ),
        *(
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in MEASURES
        ),
    )


def _with_network_expectation(daily_df: DataFrame) -> DataFrame:
    """Add expected counts from the network's leave-one-out flights per day and events per flight for the calendar month."""
    with_month_df = daily_df.withColumns(
        {"month": F.month("flight_date"), "days": F.lit(1)}
    )
    totals_df = with_month_df.groupBy("month").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("days", *MEASURES))
    )

    def leave_one_out_total(name: str) -> Column:
        return F.col(f"all_{name}") - F.col(name)

    def expected_count(name: str) -> Column:
        exposure = "days" if name == "flights" else "flights"
        # A pseudocount of 0.5 gives unseen events a small but non-zero rate.
        return (
            F.col(exposure)
            * (leave_one_out_total(name) + 0.5)
            / (leave_one_out_total(exposure) + 1)
        )

    # Broadcast the monthly totals, which have at most 12 rows.
    joined_df = with_month_df.join(F.broadcast(totals_df), "month")
    return joined_df.withColumns(
        {f"{name}_in_network": expected_count(name) for name in MEASURES}
    )


def _score_days(daily_df: DataFrame) -> DataFrame:
    """Fit each airport's baseline on its inlier (`ordinary`) days and score all of its days against it."""
    daily_df = daily_df.withColumns(
        {f"{name}_expected": F.col(f"{name}_in_network") for name in MEASURES}
    )
    for period in (F.year, F.month, F.weekday):
        daily_df = _fit_expectation(
            daily_df, Window.partitionBy("origin_airport", period("flight_date"))
        )
    daily_df = daily_df.withColumns(
        {f"{name}_residual": _residual(name) for name in MEASURES}
    )
    return daily_df.withColumns(
        {
            f"{name}_score": F.col(f"{name}_residual") / _residual_scale(name)
            for name in MEASURES
        }
    )


def _sum_over_inliers(value: Column, window: WindowSpec) -> Column:
    return F.sum(F.when(F.col("ordinary"), value).otherwise(0)).over(window)


def _fit_expectation(daily_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Rescale expected counts by the smoothed observed-to-expected ratio of each window partition's inlier days."""

    def rescale_expected(name: str) -> Column:
        observed = _sum_over_inliers(F.col(name), window)
        expected = _sum_over_inliers(_expected(name), window)
        return _expected(name) * (observed + PRIOR_EVENTS) / (expected + PRIOR_EVENTS)

    return daily_df.withColumns(
        {f"{name}_expected": rescale_expected(name) for name in MEASURES}
    )


def _residual(measure: str) -> Column:
    """Return the Poisson deviance residual. For `flights`, repeat departures by one aircraft count as one event."""
    observed = F.col(measure)
    expected = _expected(measure)
    log_term = F.when(
        observed > 0, observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)
    deviance = (
        2
        * (log_term - observed + expected)
        / (F.col("bunch") if measure == "flights" else 1)
    )
    return F.signum(observed - expected) * F.sqrt(F.abs(deviance))


def _residual_scale(measure: str) -> Column:
    """Return a robust estimate of the airport's residual scale, floored at 1 (pure Poisson noise).

    Only days with flights are used. Small airports are idle on most days, which would understate their variability.
    """
    abs_residual = F.when(F.col("flights") > 0, F.abs(f"{measure}_residual"))
    residual_quantile = F.percentile(abs_residual, _SCATTER_QUANTILE).over(
        Window.partitionBy("origin_airport")
    )
    return F.greatest(residual_quantile / _NORMAL_QUANTILE, F.lit(1.0))


def _anomaly_struct(measure: str) -> Column:
    score = F.col(f"{measure}_score")
    return F.struct(
        F.abs(score).alias("strength"),
        F.lit(measure).alias("measure"),
        F.col(measure).alias("observed"),
        _expected(measure).alias("expected"),
        score.alias("score"),
    )
