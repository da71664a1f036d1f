"""Detect contracts with anomalous usage for a household, such as resold accounts, bots and faulty set-top boxes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from viewmill.functions.clock import DAY, SECOND, utc_date, utc_hour
from viewmill.functions.conditions import has_device
from viewmill.sources.workspace import materialize

# Smooth rates with this pseudo-count of normal viewings, so that small samples don't produce extreme values.
PRIOR_VIEWINGS = 20

ZAP_SECONDS = 30

# Added to every variance so that near-constant features don't amplify tiny differences.
VARIANCE_FLOOR = 0.03**2


def anomaly_scores(events: DataFrame) -> DataFrame:
    """Return each contract's Mahalanobis distance from the mean and the feature with the largest absolute z-score.

    The distance accounts for correlated features: a high device count is less anomalous with many viewings per day.
    """
    contracts = materialize(_aggregate_behaviour(events))
    features = _behaviour_features()
    feature_cols = list(features.values())
    means, covariances = contracts.agg(
        array(*map(avg, feature_cols)),
        array(*(covar_pop(a, b) for a in feature_cols for b in feature_cols)),
    ).first()
    mean = np.nan_to_num(np.array(means, dtype=float))
    covariance = np.nan_to_num(np.array(covariances, dtype=float)).reshape(
        len(feature_cols), -1
    )
    covariance += VARIANCE_FLOOR * np.eye(len(feature_cols))

    centred = contracts.withColumns(
        {
            name: features[name] - float(mean[index])
            for index, name in enumerate(features)
        }
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(weight * col(name) for weight, name in zip(row, features, strict=True))
        for row in whitening
    ]
    stddevs = np.sqrt(covariance.diagonal()).tolist()
    z_scores = (
        struct((F.abs(name) / stddev).alias("deviation"), lit(name).alias("trait"))
        for name, stddev in zip(features, stddevs, strict=True)
    )
    return centred.select(
        "contract",
        "frequency",
        "device_count",
        "region_count",
        F.round(sqrt(sum(component * component for component in whitened)), 4).alias(
            "anomaly_score"
        ),
        greatest(*z_scores)["trait"].alias("main_trait"),
    )


def _aggregate_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate usage counts by device, region and day, then roll them up per contract."""
    seconds = col("total_duration_sec")
    hour_bit = call_function("shiftleft", lit(1), utc_hour("event_time"))
    device = when(has_device(), col("mac")).alias("mac")
    daily = events.groupBy(
        "contract", device, "region", utc_date("event_time").alias("day")
    ).agg(
        count("*").alias("frequency"),
        count_if(seconds < ZAP_SECONDS).alias("zaps"),
        count_if(seconds > DAY // SECOND).alias("overlong"),
        count_if(
            col("event_time").isNull() | (col("event_time") > col("ingested_at"))
        ).alias("untimed"),
        bit_or(hour_bit).alias("hour_bits"),
    )
    return daily.groupBy("contract").agg(
        *(
            F.sum(name).alias(name)
            for name in ("frequency", "zaps", "overlong", "untimed")
        ),
        count_distinct("mac").alias("device_count"),
        count_distinct("region").alias("region_count"),
        count("*").alias("box_days"),
        coalesce(F.sum(bit_count("hour_bits")), lit(0)).alias("box_hours"),
    )


def _behaviour_features() -> dict[str, Column]:
    smoothed_viewings = col("frequency") + PRIOR_VIEWINGS
    return {
        "devices": log1p("device_count"),
        "regions": log1p("region_count"),
        "viewings_per_day": log1p(col("frequency") / col("box_days")),
        "hours_per_day": log1p(col("box_hours") / col("box_days")),
        "short_viewings": col("zaps") / smoothed_viewings,
        "overlong_viewings": col("overlong") / smoothed_viewings,
        "wrong_clock": col("untimed") / smoothed_viewings,
    }
