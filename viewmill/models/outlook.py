"""Churn and watch time predictions per contract.

Both models are trained on earlier cutoff dates whose labels were already known on the prediction date,
which prevents leakage of future data.
"""

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from viewmill.analytics.engagement import filter_events_in_period
from viewmill.functions.clock import Period
from viewmill.functions.segments import AT_RISK_DAYS, LOST_DAYS
from viewmill.sources.workspace import materialize

RIDGE_PENALTY = 1e-3


def predict_churn(
    events: DataFrame, period: Period, silent_days: int = AT_RISK_DAYS
) -> DataFrame:
    """Return the churn probability and actual outcome for contracts that are not already lost.

    A contract counts as churned if it has no events in the period's last `silent_days`.
    """
    snapshots = _build_cutoff_snapshots(events, period, silent_days).filter(
        col("recency_days") < LOST_DAYS
    )
    churned = col("future_rows") == 0
    scored = _fit_and_predict(
        snapshots, _engagement_features(), churned.cast("double"), "binomial"
    )
    probability = F.round("prediction", 6).alias("churn_probability")
    return scored.select(
        "contract", "recency_days", churned.alias("churned"), probability
    )


def predict_watch_time(events: DataFrame, period: Period) -> DataFrame:
    """Return each contract's predicted and actual watch seconds for the period's last week, fitted on a log scale."""
    features = _engagement_features() | {
        "log_last_week": log1p("last_week_sec"),
        "log_usual_day": col("log_seconds") / col("active_days"),
    }
    scored = _fit_and_predict(
        _build_cutoff_snapshots(events, period, 7),
        features,
        log1p("future_sec"),
        "gaussian",
    )
    predicted_sec = F.round(expm1(greatest("prediction", lit(0.0))), 1).alias(
        "predicted_sec"
    )
    return scored.select(
        "contract",
        "last_week_sec",
        col("future_sec").alias("actual_sec"),
        predicted_sec,
    )


def _build_cutoff_snapshots(
    events: DataFrame, period: Period, horizon: int
) -> DataFrame:
    """Aggregate each contract's activity up to each cutoff date and over the following `horizon` days."""
    as_of = period.last - timedelta(days=horizon)
    cutoffs = [
        as_of,
        *(
            as_of - timedelta(days=lag)
            for lag in range(horizon, (as_of - period.first).days + 1, 7)
        ),
    ]
    days_ago = datediff("cutoff", "day")
    row_count = col("rows")
    seconds = col("seconds")
    in_history = days_ago >= 0
    in_horizon = days_ago.between(-horizon, -1)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        filter_events_in_period(events, period)
        .groupBy("contract", "day")
        .agg(count("*").alias("rows"), F.sum("total_duration_sec").alias("seconds"))
        # Repartition by contract before exploding so the per-cutoff copies are not shuffled.
        .repartition("contract")
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("contract", "cutoff")
        .agg(
            count_if(in_history).alias("active_days"),
            F.min(when(in_history, days_ago)).alias("recency_days"),
            F.max(days_ago).alias("age_days"),
            sum_if(row_count, in_history).alias("rows"),
            sum_if(log1p(seconds), in_history).alias("log_seconds"),
            sum_if(F.pow(0.5, days_ago / 3), in_history).alias("days_lately"),
            sum_if(F.pow(0.5, days_ago / 14), in_history).alias("days_this_month"),
            sum_if(seconds, days_ago.between(0, 6)).alias("last_week_sec"),
            sum_if(row_count, in_horizon).alias("future_rows"),
            sum_if(seconds, in_horizon).alias("future_sec"),
        )
        .filter(col("active_days") > 0)
        .withColumn("training", col("cutoff") < as_of)
    )


def _engagement_features() -> dict[str, Column]:
    """Return features for a contract's viewing frequency and how unusual its current inactivity is given that rate."""
    # Daily viewing probability, smoothed so that a history of one or two days doesn't yield 0 or 1.
    daily_rate = (col("active_days") - 0.5) / (
        col("age_days") - col("recency_days") + 3
    )
    surprisal = -col("recency_days") * log1p(-daily_rate)
    return {
        "log_recency": log1p("recency_days"),
        "log_rate": log(daily_rate),
        "idle_week_chance": exp(-7 * daily_rate),
        "log_surprise": log1p(surprisal),
        "silence_chance": exp(-surprisal / 3),
        "log_days_lately": log1p("days_lately"),
        "log_days_this_month": log1p("days_this_month"),
        "log_rows_per_day": log1p("rows") - log1p("active_days"),
    }


def _fit_and_predict(
    snapshots: DataFrame, features: dict[str, Column], label: Column, family: str
) -> DataFrame:
    """Fit a generalised linear model on the training rows and return the remaining rows with a `prediction`."""
    labelled = materialize(snapshots.withColumns({**features, "label": label}))
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    training = assembled.filter("training")
    holdout = assembled.filter(~col("training"))
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return holdout.withColumn("prediction", lit(min_label or 0.0))
    return (
        GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY, tol=1e-4)
        .fit(training)
        .transform(holdout)
    )
