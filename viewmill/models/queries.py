"""Entry points that run each model on an export's silver table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmill.functions.clock import Period
from viewmill.models import (
    anomalies,
    clusters,
    demand,
    lifetime,
    outlook,
    recommendations,
    tastes,
)
from viewmill.sources.export import LOGGED_PERIOD, Export


def churn_prediction(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return each contract's probability of being inactive for the period's last 14 days, and the actual outcome."""
    return outlook.predict_churn(Export(spark, data_dir).silver_events(), period)


def next_week_watch_time(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return each contract's predicted and actual watch time for the period's last week."""
    return outlook.predict_watch_time(Export(spark, data_dir).silver_events(), period)


def behaviour_clusters(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Group contracts into seven clusters by recency, frequency and watch time."""
    return clusters.behaviour_clusters(Export(spark, data_dir).silver_events(), period)


def region_demand_forecast(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return forecast and actual event counts per region and hour for the period's last week."""
    return demand.forecast_last_week(Export(spark, data_dir).silver_events(), period)


def app_recommendations(
    spark: SparkSession,
    data_dir: str,
    period: Period = LOGGED_PERIOD,
    held_out_days: int = 28,
) -> DataFrame:
    """Recommend three new apps per contract, excluding the period's last `held_out_days` from training."""
    history = Period(period.first, period.last - timedelta(days=held_out_days))
    return recommendations.recommend_apps(
        Export(spark, data_dir).silver_events(), history
    )


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's five approximate nearest neighbours by taste profile."""
    return tastes.lookalikes(Export(spark, data_dir).silver_events())


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, period: Period = LOGGED_PERIOD
) -> DataFrame:
    """Return each contract's expected weeks as a customer and watch time for the year after the period."""
    return lifetime.lifetime_value(Export(spark, data_dir).silver_events(), period)


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's anomaly score over boxes, regions, hours and durations, and its most anomalous feature."""
    return anomalies.anomaly_scores(Export(spark, data_dir).silver_events())
