"""Additive models with one effect per categorical feature value.

Flights with identical features are interchangeable to these models, so training first aggregates them
into weighted groups in one pass. The solver iterates over the groups, whose count does not scale with
the number of flights, and produces the same fit as it would on the raw rows.

A fitted model is a small, human-readable table of (`feature`, `value`, `effect`), and scoring is a join
that stays within whole-stage codegen. Every value seen in training has an effect; null and unseen
values have none.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.shared import checkpoint

INTERCEPT = "intercept"

# Ridge penalty on the summed loss. It shrinks the effects of small airlines and airports towards zero.
L2_PENALTY = 20.0

# The solvers converge well before this limit.
_MAX_ITERATIONS = 10_000


def fit_logistic(
    rows: DataFrame, features: Mapping[str, Column], outcome: Column
) -> DataFrame:
    """Fit a logistic regression whose `score` is the log-odds of the outcome."""
    groups_df = _aggregate_by_features(
        rows, features, outcome.cast("double"), prior=0.5
    )
    n_rows, base_rate = _count_and_mean(groups_df)
    # GeneralizedLinearRegression would accept the rates directly, but it has no line search
    # and diverges when one group's weight dominates.
    training_df = groups_df.selectExpr(
        "terms",
        "stack(2, 1d, weight * label, 0d, weight * (1 - label)) AS (label, weight)",
    )
    return _fit_effects(
        training_df,
        LogisticRegression(**_ridge_params(n_rows)),
        baseline=math.log(base_rate / (1 - base_rate)),
    )


def fit_linear(
    rows: DataFrame, features: Mapping[str, Column], target: Column
) -> DataFrame:
    """Fit a linear regression whose `score` is the least-squares estimate of the target."""
    groups_df = _aggregate_by_features(rows, features, target, prior=0.0)
    n_rows, mean = _count_and_mean(groups_df)
    return _fit_effects(
        groups_df,
        LinearRegression(solver="l-bfgs", **_ridge_params(n_rows)),
        baseline=mean,
    )


def with_score(
    model: DataFrame, rows: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Add `score`: the intercept plus the effects of the row's feature values."""
    scored_df = rows.withColumn(
        "score", F.lit(model.filter(F.col("feature") == INTERCEPT).first().effect)
    )
    for name, value in features.items():
        effects_df = model.filter(F.col("feature") == name).select("value", "effect")
        joined_df = scored_df.join(
            effects_df, value.cast("string") == F.col("value"), "left"
        )
        scored_df = joined_df.select(
            *rows.columns,
            (F.col("score") + F.coalesce("effect", F.lit(0.0))).alias("score"),
        )
    return scored_df


def _aggregate_by_features(
    rows: DataFrame, features: Mapping[str, Column], target: Column, prior: float
) -> DataFrame:
    """Group by feature values and return each group's `terms` (e.g. 'hour=7'), mean `label` and `weight`."""
    group_keys = (value.alias(name) for name, value in features.items())
    groups_df = rows.groupBy(*group_keys).agg(
        F.avg(target).alias("label"), F.count("*").alias("weight")
    )
    terms = F.array_compact(
        F.array(
            *(
                F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                for name in features
            )
        )
    )
    # A featureless prior row keeps the fit well-defined when the input is empty or has only one class.
    prior_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.array(), F.lit(prior), F.lit(1)
    )
    return checkpoint(
        groups_df.select(terms.alias("terms"), "label", "weight").union(prior_df)
    )


def _count_and_mean(groups_df: DataFrame) -> tuple[int, float]:
    n_rows, label_sum = groups_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    return n_rows, label_sum / n_rows


def _ridge_params(n_rows: int) -> dict[str, object]:
    return {
        "regParam": L2_PENALTY / n_rows,
        "weightCol": "weight",
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
    }


def _fit_effects(
    training_df: DataFrame, estimator: Estimator, baseline: float
) -> DataFrame:
    """Fit the estimator and return the effects table. If no row has features, return only `baseline` as the intercept."""
    terms = sorted(
        term for (term,) in training_df.select(F.explode("terms")).distinct().collect()
    )
    effects = {f"{INTERCEPT}=": baseline}
    if terms:
        model = estimator.fit(
            CountVectorizerModel.from_vocabulary(terms, "terms", "features").transform(
                training_df
            )
        )
        effects = {
            f"{INTERCEPT}=": model.intercept,
            **dict(zip(terms, model.coefficients.toArray(), strict=True)),
        }

    names, values = zip(*(term.split("=", 1) for term in effects), strict=True)
    # Round to four decimals so that floating-point summation order across tasks does not change the model on a rerun.
    table = pa.table(
        {
            "feature": names,
            "value": values,
            "effect": [round(effect, 4) for effect in effects.values()],
        }
    )
    return training_df.sparkSession.createDataFrame(table).coalesce(1)
