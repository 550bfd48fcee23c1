"""Tests for model accuracy on held-out flights, target leakage, and recovery of synthetic patterns."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skytally.models import additive, anomalies, clusters, forecast, outcomes, queries
from skytally.sources.tables import read_table
from tests.support.compare import assert_rows_equal, run_sql, to_tuples
from tests.support.tables import at, make_flight, make_df


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def scalar(query, data_dir):
    return to_tuples(run_sql(query, data_dir))[0][0]


def test_late_flight_model_scores_every_holdout_flight(spark, medium_dir):
    scored = queries.late_flight_model(spark, medium_dir).toArrow().to_pandas()
    assert len(scored) == scalar(
        "SELECT count(*) FROM flights WHERE year(scheduled_departure) >= 2016",
        medium_dir,
    )
    assert scored.probability.between(0, 1).all()
    assert area_under_curve(scored.late, scored.probability) >= 0.62
    assert scored.probability.mean() == pytest.approx(scored.late.mean(), abs=0.04)


def test_cancellation_risk_ranks_flights_and_is_calibrated(spark, medium_dir):
    scored = queries.cancellation_risk_model(spark, medium_dir).toArrow().to_pandas()
    assert area_under_curve(scored.cancelled, scored.probability) >= 0.63
    assert 0.7 <= scored.probability.mean() / scored.cancelled.mean() <= 1.4


def test_arrival_delay_model_beats_constant_offset_baseline(spark, medium_dir):
    scored = queries.arrival_delay_model(spark, medium_dir).toArrow().to_pandas()
    mean_delay_change = scalar(
        """SELECT avg(arrival_delay - departure_delay) FROM flights
        WHERE year(scheduled_departure) < 2016 AND coalesce(cancellation_reason, '') = ''""",
        medium_dir,
    )
    assert np.isfinite(scored.predicted_delay).all()
    mse = ((scored.arrival_delay - scored.predicted_delay) ** 2).mean()
    assert (
        mse
        <= 0.99
        * (
            (scored.arrival_delay - scored.departure_delay - mean_delay_change) ** 2
        ).mean()
    )


@pytest.mark.parametrize(
    ("train", "score"),
    [
        (outcomes.train_lateness, outcomes.score_lateness),
        (outcomes.train_cancellation, outcomes.score_cancellation),
        (outcomes.train_arrival_delay, outcomes.score_arrival_delay),
    ],
)
def test_scoring_has_no_target_leakage_and_handles_unseen_and_null_features(
    spark, awkward_dir, train, score
):
    train_df, test_df = outcomes.split_by_date(
        read_table(spark, awkward_dir, "flights"), date(2016, 1, 1)
    )
    edge_case_rows = [
        make_flight(airline="unseen", origin_airport="unseen"),
        {"departure_delay": 1},
    ]
    test_df = test_df.union(make_df(spark, "flights", edge_case_rows))
    perturbed_df = test_df.withColumns(
        {
            "arrival_delay": F.lit(500),
            "weather_delay": F.lit(500.0),
            "tail_number": F.lit("X"),
        }
    )
    model = train(train_df)
    predictions = sorted(row[-1] for row in to_tuples(score(model, test_df)))
    assert np.isfinite(predictions).all()
    assert (
        sorted(row[-1] for row in to_tuples(score(model, perturbed_df))) == predictions
    )


def test_additive_models_recover_known_effects(spark):
    df = spark.range(120_000).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "id DIV 6 % 1000 / 1000 AS chance"
    )
    features = {"a": F.col("a"), "b": F.col("b")}
    true_score = -1 + 1.5 * F.col("a") - 0.5 * F.col("b")
    models = [
        additive.fit_logistic(
            df, features, F.col("chance") < 1 / (1 + F.exp(-true_score))
        ),
        additive.fit_linear(df, features, true_score + F.col("chance") - 0.5),
    ]
    for model in models:
        assert (
            additive.with_score(model, df, features)
            .agg(F.max(F.abs(F.col("score") - true_score)))
            .first()[0]
            < 0.02
        )


def test_model_stays_calibrated_when_one_third_of_rows_are_duplicates(
    spark, medium_dir
):
    flights_df = read_table(spark, medium_dir, "flights")
    single_flight_df = flights_df.where("departure_delay > 0").limit(1)
    duplicates_df = single_flight_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(flights_df.count() // 2)))
    ).drop("copy")
    skewed_df = flights_df.union(duplicates_df)
    scored = (
        outcomes.score_lateness(outcomes.train_lateness(skewed_df), skewed_df)
        .toArrow()
        .to_pandas()
    )
    assert scored.probability.mean() == pytest.approx(scored.late.mean(), abs=0.005)
    assert scored.probability.between(1e-4, 1 - 1e-4).all()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_clusters_are_non_empty_converged_and_compact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.airport_cause_clusters(spark, data_dir).toArrow()
    sum_exprs = ", ".join(
        f"sum(greatest({cause}, 0))" for cause in clusters.SHARE_COLUMNS
    )
    totals = to_tuples(
        run_sql(f"SELECT origin_airport, {sum_exprs} FROM flights GROUP BY 1", data_dir)
    )
    shares = [
        (code, *np.divide(minutes, sum(minutes)))
        for code, *minutes in totals
        if code is not None and sum(minutes)
    ]
    assert_rows_equal(result.drop_columns("cluster"), shares)

    labels = result["cluster"].to_numpy()
    points = result.select(list(clusters.SHARE_COLUMNS.values())).to_pandas().to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == k].mean(axis=0), axis=1)
            for k in range(4)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(points))]
    assert (assigned_distances <= distances.min(axis=0) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("mixes", [1, 2, 4])
def test_each_distinct_cause_distribution_gets_one_cluster(spark, mixes):
    causes = list(clusters.SHARE_COLUMNS)[:mixes]
    flights = [
        make_flight(origin_airport=f"{cause} {n}", **{cause: n + 1.0})
        for cause in causes
        for n in range(20)
    ]
    result = clusters.cluster_airports(make_df(spark, "flights", flights))
    assert (
        result.drop("origin_airport").distinct().count()
        == result.select("cluster").distinct().count()
        == mixes
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    result = queries.monthly_traffic_forecast(spark, medium_dir).toArrow()
    result_pdf = result.to_pandas()
    assert (result_pdf.forecast >= 0).all()
    sse = ((result_pdf.forecast - result_pdf.actual_flights) ** 2).sum()
    assert (
        sse
        <= 0.9 * ((result_pdf.last_year_flights - result_pdf.actual_flights) ** 2).sum()
    )

    history_df = read_table(spark, medium_dir, "flights").where("year IN (2014, 2015)")
    history_only_forecast_df = forecast.forecast_traffic(history_df, 2016)
    assert_rows_equal(
        history_only_forecast_df.drop("actual_flights"),
        to_tuples(result.drop_columns("actual_flights")),
    )


def test_forecast_has_twelve_months_per_known_airline_airport_pair(spark, awkward_dir):
    expected = run_sql(
        """SELECT airline, origin_airport, m, count(*) FILTER (WHERE year = 2015 AND month = m),
                  count(*) FILTER (WHERE year = 2016 AND month = m)
        FROM flights, range(1, 13) months(m) WHERE airline NOTNULL AND origin_airport NOTNULL AND month BETWEEN 1 AND 12
        GROUP BY ALL HAVING bool_or(year IN (2014, 2015))""",
        awkward_dir,
    )
    result = queries.monthly_traffic_forecast(spark, awkward_dir).toArrow()
    assert_rows_equal(result.drop_columns("forecast"), to_tuples(expected))
    assert np.isfinite(result["forecast"].to_numpy()).all()


def test_flags_injected_anomalies_but_not_seasonality(spark):
    storm_date = date(2015, 5, 12)
    closure_date = date(2015, 8, 3)
    breach_date = date(2015, 9, 21)
    rng, flights = np.random.default_rng(3), []
    for airport in ("COAST", "NORTH", "RESORT"):
        for offset in range(365):
            departure = at("2015-01-01 08:00") + timedelta(days=offset)
            airport_day, is_winter = (airport, departure.date()), departure.month in (
                1,
                2,
                12,
            )
            flight_count = (
                0
                if airport_day == ("NORTH", closure_date)
                else 60 if airport == "RESORT" and is_winter else 25
            )
            cancel_prob = (
                0.7
                if airport_day == ("COAST", storm_date)
                else 0.25 if airport == "NORTH" and is_winter else 0.02
            )
            flights += [
                make_flight(
                    origin_airport=airport,
                    scheduled_departure=departure,
                    cancellation_reason="B" if rng.random() < cancel_prob else None,
                    arrival_delay=int(rng.random() < 0.3),
                    security_delay=(
                        30.0 if airport_day == ("RESORT", breach_date) else None
                    ),
                )
                for _ in range(flight_count)
            ]
    flights += [
        make_flight(origin_airport=None),
        make_flight(scheduled_departure=None),
        make_flight(origin_airport="ONCE"),
    ]

    anomalies_df = anomalies.unusual_airport_days(
        make_df(spark, "flights", flights)
    ).where("unusual")
    assert_rows_equal(
        anomalies_df.select(
            "origin_airport", "flight_date", "measure", F.col("score") > 0
        ),
        [
            ("COAST", storm_date, "cancelled_flights", True),
            ("NORTH", closure_date, "flights", False),
            ("RESORT", breach_date, "security_delay_flights", True),
        ],
    )


def test_repeated_anomalies_are_not_masked_and_bursty_traffic_is_not_flagged(spark):
    rng, flights = np.random.default_rng(4), []
    storm_days = set(rng.choice(365, 30, replace=False).tolist())
    for offset in range(365):
        departure = at("2015-01-01 08:00") + timedelta(days=offset)
        cancel_prob = 0.6 if offset in storm_days else 0.02
        reasons = ["B" if rng.random() < cancel_prob else None for _ in range(30)]
        flights += [
            make_flight(
                origin_airport="HUB",
                scheduled_departure=departure,
                cancellation_reason=r,
            )
            for r in reasons
        ]
        if rng.random() < 0.04:
            flights += [
                make_flight(origin_airport="STRIP", scheduled_departure=departure)
            ] * rng.integers(1, 6)

    anomalies_df = anomalies.unusual_airport_days(
        make_df(spark, "flights", flights)
    ).where("unusual")
    expected = [
        ("HUB", date(2015, 1, 1) + timedelta(days=offset), "cancelled_flights")
        for offset in storm_days
    ]
    assert_rows_equal(
        anomalies_df.select("origin_airport", "flight_date", "measure"), expected
    )


@pytest.mark.parametrize("fit", [additive.fit_logistic, additive.fit_linear])
def test_fits_effect_for_every_value_of_high_cardinality_feature(spark, fit):
    df = spark.range(10_000).selectExpr("id % 5000 AS airport")
    model = fit(df, {"airport": F.col("airport")}, F.col("airport") % 2).where(
        "feature = 'airport'"
    )
    sign_counts_df = model.groupBy(
        F.col("value").cast("int") % 2, F.signum("effect")
    ).count()
    assert_rows_equal(sign_counts_df, [(0, -1.0, 2500), (1, 1.0, 2500)])


def test_forecast_applies_full_growth_rate_and_ignores_missing_months(spark):
    flights_2014 = [make_flight(year=2014, month=month) for month in range(7, 13)] * 10
    flights_2015 = [make_flight(year=2015, month=month) for month in range(1, 13)] * 20
    total = (
        forecast.forecast_traffic(
            make_df(spark, "flights", flights_2014 + flights_2015), 2016
        )
        .agg(F.sum("forecast"))
        .first()[0]
    )
    assert total == pytest.approx(12 * 40)


def test_clustering_raises_when_not_converged(spark, medium_dir):
    with pytest.raises(RuntimeError, match="not converged"):
        clusters.cluster_airports(
            read_table(spark, medium_dir, "flights"), max_passes=1
        )
