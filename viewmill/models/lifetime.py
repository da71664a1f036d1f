"""Expected remaining lifetime and future watch time per contract.

This is a discrete-time "buy till you die" model with weekly steps (Fader, Hardie and Shang, "Customer-Base Analysis
in a Discrete-Time Noncontractual Setting", 2010). Each week a contract may churn permanently; if it hasn't, it may
watch. Both probabilities vary between contracts, and their joint distribution is estimated over a grid of values.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    median,
    percentile_approx,
    when,
)

from viewmill.functions.clock import Period, utc_date
from viewmill.sources.workspace import materialize

WATCH_PROBABILITIES = np.linspace(0.05, 0.99, 12)
CHURN_PROBABILITIES = np.geomspace(0.005, 0.6, 10)
EM_ITERATIONS = 200

# A contract's sufficient statistics, in weeks after its first: the number of active weeks (frequency), the
# last active week (recency), and the number of weeks observed.
_PATTERN_COLUMNS = ["repeat_weeks", "last_week", "observed_weeks"]


def lifetime_value(
    events: DataFrame, period: Period, horizon_weeks: int = 52
) -> DataFrame:
    """Estimate each contract's probability of still being a customer and its activity over `horizon_weeks`.

    `remaining_weeks`, `active_weeks` and `future_watch_sec` are the expected lifetime, weeks with viewing and watch
    time within the horizon; `lifetime_weeks` is the expected remaining lifetime without a horizon. Watch time uses
    the contract's weekly median, so it is robust to outliers such as a box once left running for years.

    The forecast is made as of the period's end. Events fall back to `ingested_at` if `event_time` is null, before the
    period or after ingestion. Contracts first seen after the period get a new customer's forecast and the population's
    median weekly watch time. The model is fitted to counts per activity pattern, and the number of patterns depends
    only on the length of the history.
    """
    has_valid_time = col("event_time").between(period.start, col("ingested_at"))
    day = utc_date(
        when(has_valid_time, col("event_time")).otherwise(col("ingested_at"))
    )
    weeks_ago = when(day <= period.last, floor(datediff(lit(period.last), day) / 7))
    weekly = events.groupBy("contract", weeks_ago.alias("weeks_ago")).agg(
        F.sum("total_duration_sec").alias("seconds")
    )
    contracts = materialize(
        weekly.groupBy("contract")
        .agg(
            greatest(count("weeks_ago") - 1, lit(0)).alias("repeat_weeks"),
            (F.max("weeks_ago") - F.min("weeks_ago")).alias("last_week"),
            F.max("weeks_ago").alias("observed_weeks"),
            median(when(col("weeks_ago").isNotNull(), col("seconds"))).alias(
                "weekly_sec"
            ),
        )
        .fillna(0, _PATTERN_COLUMNS)
    )
    patterns = (
        contracts.groupBy(_PATTERN_COLUMNS)
        .agg(count("weekly_sec").alias("count"))
        .toArrow()
    )
    forecasts = events.sparkSession.createDataFrame(
        _fit_and_forecast(patterns, horizon_weeks)
    )
    median_weekly_sec = contracts.agg(percentile_approx("weekly_sec", 0.5)).scalar()
    return contracts.join(forecasts, _PATTERN_COLUMNS).select(
        "contract",
        "alive_probability",
        "remaining_weeks",
        "active_weeks",
        (col("active_weeks") * coalesce("weekly_sec", median_weekly_sec, lit(0))).alias(
            "future_watch_sec"
        ),
        "lifetime_weeks",
    )


def _fit_and_forecast(patterns: pa.Table, horizon_weeks: int) -> pa.Table:
    """Fit the grid weights by expectation-maximisation and return the forecast for each activity pattern."""
    frequency, recency, age, counts = (
        patterns[name].to_numpy()[:, None] for name in (*_PATTERN_COLUMNS, "count")
    )
    p_watch, p_churn = (
        grid.ravel() for grid in np.meshgrid(WATCH_PROBABILITIES, CHURN_PROBABILITIES)
    )
    p_survive = 1 - p_churn

    # Likelihood of each pattern at each grid point: the contract is still alive or churned after its last active week.
    prefix_likelihood = (
        p_watch**frequency * (1 - p_watch) ** (recency - frequency) * p_survive**recency
    )
    p_inactive = p_survive * (1 - p_watch)
    alive_likelihood = prefix_likelihood * p_inactive ** (age - recency)
    likelihood = alive_likelihood + (prefix_likelihood - alive_likelihood) * p_churn / (
        1 - p_inactive
    )

    weights = np.full(len(p_watch), 1 / len(p_watch))
    for _ in range(EM_ITERATIONS):
        expected_counts = (
            counts * weights * likelihood / (likelihood @ weights)[:, None]
        ).sum(axis=0)
        weights = (expected_counts + 1 / len(p_watch)) / (expected_counts.sum() + 1)

    alive_posterior = weights * alive_likelihood / (likelihood @ weights)[:, None]
    remaining_weeks = p_survive * (1 - p_survive**horizon_weeks) / p_churn
    return pa.table(
        {
            **{name: patterns[name] for name in _PATTERN_COLUMNS},
            "alive_probability": np.minimum(alive_posterior.sum(axis=1), 1),
            "remaining_weeks": alive_posterior @ remaining_weeks,
            "lifetime_weeks": alive_posterior @ (p_survive / p_churn),
            "active_weeks": alive_posterior @ (remaining_weeks * p_watch),
        }
    )
