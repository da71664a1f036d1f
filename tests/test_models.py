"""Evaluate the models against holdout data, simple baselines and brute-force results."""

from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tests.support import (
    assert_same_rows,
    parse_utc,
    run_concurrently,
    event,
    rows,
    run_sql,
    silver,
)
from viewmill.functions.clock import Period
from viewmill.models import (
    anomalies,
    demand,
    lifetime,
    outlook,
    queries,
    recommendations,
    tastes,
)
from viewmill.operators import sql
from viewmill.sources.export import LOGGED_PERIOD, Export

MODELS = (
    queries.lookalike_customers,
    queries.app_recommendations,
    queries.behaviour_clusters,
    queries.churn_prediction,
    queries.next_week_watch_time,
    queries.region_demand_forecast,
    queries.customer_lifetime_value,
    queries.account_anomaly_scores,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, exports):
    return str(exports / request.param)


@pytest.fixture(scope="module")
def fitted(spark):
    """Look up a model's output as an Arrow table. All models are fitted concurrently, once per export."""

    @cache
    def fit_models(data_dir):
        return run_concurrently(lambda model: model(spark, data_dir).toArrow(), MODELS)

    return lambda model, data_dir: fit_models(data_dir)[model].result()


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def get_apps_by_contract(data_dir, start_date, end_date):
    query = f"""SELECT contract, list(DISTINCT app_name) FROM {sql.LOGGED_EVENTS}
                    WHERE app_name IS NOT NULL AND day BETWEEN '{start_date}' AND '{end_date}' GROUP BY ALL"""
    return {contract: set(apps) for contract, apps in rows(run_sql(data_dir, query))}


def test_churn_outperforms_base_rate_and_recency_baselines(fitted, sample):
    result = fitted(queries.churn_prediction, sample).to_pandas()
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() <= 0.9 * result.churned.var(ddof=0)
    model_auc = roc_auc(result.churn_probability, result.churned)
    assert model_auc > roc_auc(result.recency_days, result.churned)


def test_churn_is_predicted_for_every_active_contract(fitted, data_dir):
    result = fitted(queries.churn_prediction, data_dir)
    expected_sql = f"""SELECT contract, (DATE '2025-08-17' - max(day) FILTER (day <= '2025-08-17'))::INT AS recency_days,
                       max(day) <= '2025-08-17' AS churned
                FROM {sql.LOGGED_EVENTS} GROUP BY contract HAVING recency_days <= 30"""
    assert_same_rows(
        result.drop_columns("churn_probability"), run_sql(data_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in result["churn_probability"].to_pylist()
    )


def test_watch_time_outperforms_last_week_and_constant_baselines(fitted, sample):
    log_values = np.log1p(
        fitted(queries.next_week_watch_time, sample)
        .to_pandas()
        .drop(columns="contract")
    )
    mse = ((log_values.predicted_sec - log_values.actual_sec) ** 2).mean()
    assert (
        mse <= 0.85 * ((log_values.last_week_sec - log_values.actual_sec) ** 2).mean()
    )
    assert mse < log_values.actual_sec.var(ddof=0)


def test_watch_time_is_predicted_for_every_known_contract(fitted, data_dir):
    result = fitted(queries.next_week_watch_time, data_dir)
    expected_sql = f"""SELECT contract,
                  sum(if(day BETWEEN '2025-08-18' AND '2025-08-24', total_duration_sec, 0))::BIGINT AS last_week_sec,
                  sum(if(day > '2025-08-24', total_duration_sec, 0))::BIGINT AS actual_sec
                FROM {sql.LOGGED_EVENTS} GROUP BY contract HAVING min(day) <= '2025-08-24'"""
    assert_same_rows(
        result.drop_columns("predicted_sec"), run_sql(data_dir, expected_sql)
    )
    assert all(0 <= seconds < np.inf for seconds in result["predicted_sec"].to_pylist())


def test_demand_forecast_outperforms_seasonal_naive_baseline(fitted, sample):
    query = f"SELECT region, date_trunc('hour', event_time), count(*) FROM {sql.LOGGED_EVENTS} GROUP BY ALL"
    counts = {row[:2]: row[2] for row in rows(run_sql(sample, query))}
    result = rows(fitted(queries.region_demand_forecast, sample))
    naive_error = sum(
        abs(counts.get((region, hour - timedelta(weeks=1)), 0) - actual)
        for region, hour, actual, _ in result
    )
    assert all(
        actual == counts.get((region, hour), 0) for region, hour, actual, _ in result
    )
    assert (
        sum(abs(forecast - actual) for *_, actual, forecast in result)
        < 0.9 * naive_error
    )


def test_demand_forecast_covers_every_hour_of_every_known_region(fitted, data_dir):
    result = fitted(queries.region_demand_forecast, data_dir)
    expected_sql = f"""SELECT region, unnest(range(TIMESTAMP '2025-08-25', '2025-09-01', INTERVAL 1 HOUR)) AS hour_start
               FROM (SELECT DISTINCT region FROM {sql.LOGGED_EVENTS} WHERE day <= '2025-08-24')"""
    assert_same_rows(
        result.select(["region", "hour_start"]), run_sql(data_dir, expected_sql)
    )
    assert all(
        0 <= forecast < np.inf for forecast in result["forecast_events"].to_pylist()
    )


@pytest.mark.parametrize(
    ("model", "first_hidden_day", "outcome"),
    [
        (outlook.predict_churn, "2025-08-18", "churned"),
        (outlook.predict_watch_time, "2025-08-25", "actual_sec"),
        (demand.forecast_last_week, "2025-08-25", "actual_events"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, exports, model, first_hidden_day, outcome
):
    events = Export(spark, str(exports / "sf0.01")).silver_events()
    synthetic_df = silver(
        spark, [event(first_hidden_day, contract="newcomer", region="elsewhere")] * 500
    )
    modified_df = (
        events.where(col("event_time") < parse_utc(first_hidden_day))
        .union(synthetic_df)
        .repartition(3)
    )
    assert_same_rows(
        model(modified_df, LOGGED_PERIOD).drop(outcome),
        model(events, LOGGED_PERIOD).drop(outcome),
    )


def test_clustering_produces_seven_compact_clusters(fitted, sample):
    result = fitted(queries.behaviour_clusters, sample).to_pandas()
    features = pd.concat(
        [result.recency_days, np.log(result[["frequency", "total_duration_sec"]])],
        axis=1,
    )
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(7))
    assert (sq_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(points)), result.cluster_id].sum()
        <= 0.25 * (points**2).to_numpy().sum()
    )


def test_every_contract_in_period_is_assigned_a_cluster(fitted, data_dir):
    expected_sql = f"""SELECT contract, (DATE '2025-08-31' - max(day))::INT AS recency_days, count(*) AS frequency,
                       sum(total_duration_sec)::BIGINT AS total_duration_sec FROM {sql.LOGGED_EVENTS} GROUP BY contract"""
    assert_same_rows(
        fitted(queries.behaviour_clusters, data_dir).drop_columns("cluster_id"),
        run_sql(data_dir, expected_sql),
    )


def test_recommendations_outperform_popularity_baseline(fitted, sample):
    history = get_apps_by_contract(sample, "2025-06-02", "2025-08-03")
    holdout = get_apps_by_contract(sample, "2025-08-04", "2025-08-31")
    audience_sizes = pd.Series(
        [app for apps in history.values() for app in apps]
    ).value_counts()
    popular_apps = sorted(
        audience_sizes.index, key=lambda app: (-audience_sizes[app], app)
    )
    baseline = {
        contract: [app for app in popular_apps if app not in used][:3]
        for contract, used in history.items()
    }
    predicted = (
        fitted(queries.app_recommendations, sample)
        .to_pandas()
        .groupby("contract")
        .app_name.agg(list)
    )

    def count_hits(recommended):
        return sum(
            not holdout.get(contract, set()).isdisjoint(apps)
            for contract, apps in recommended.items()
        )

    assert count_hits(predicted) >= 1.1 * count_hits(baseline)


def test_recommends_up_to_three_unused_apps(fitted, data_dir):
    history = get_apps_by_contract(data_dir, "2025-06-02", "2025-08-03")
    catalogue = set().union(*history.values())
    result = rows(fitted(queries.app_recommendations, data_dir))
    ranks = [
        (contract, rank)
        for contract, used in history.items()
        for rank in (1, 2, 3)[: len(catalogue - used)]
    ]
    assert [row[:2] for row in result] == ranks
    assert len(
        {
            (contract, app)
            for contract, _, app in result
            if app in catalogue - history[contract]
        }
    ) == len(ranks)


def test_recommendations_fall_back_to_popularity_without_cooccurrence(spark):
    app_usage = [("loner", "own"), ("a", "big"), ("b", "big"), ("c", "small")]
    events = silver(
        spark, [event(contract=contract, app_name=app) for contract, app in app_usage]
    )
    result = recommendations.recommend_apps(events, LOGGED_PERIOD).where(
        "contract = 'loner'"
    )
    assert rows(result) == [("loner", 1, "big"), ("loner", 2, "small")]


def check_lookalikes(result, data_dir):
    app_usage = run_sql(
        data_dir,
        "SELECT contract, app_name FROM silver_events WHERE app_name IS NOT NULL",
    ).to_pandas()
    vectors = pd.crosstab(app_usage.contract, app_usage.app_name)
    unit_vectors = vectors.to_numpy(float) / np.linalg.norm(
        vectors.to_numpy(float), axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    contract_idx, lookalike_idx = (
        vectors.index.get_indexer(result[name]) for name in ("contract", "lookalike")
    )
    assert (
        len(result)
        == len(set(zip(contract_idx, lookalike_idx, strict=True)))
        == 5 * len(vectors)
    )
    assert result.similarity.to_numpy() == pytest.approx(
        similarities[contract_idx, lookalike_idx]
    )
    similarity_gap = (
        -np.sort(-similarities, axis=1)[contract_idx, result.rank_no - 1]
        - result.similarity
    )
    assert (similarity_gap > -1e-9).all()
    assert (similarity_gap <= 0.02).sum() >= 0.97 * len(result)


def test_lookalikes_approximate_exact_nearest_neighbours(fitted, sample):
    check_lookalikes(fitted(queries.lookalike_customers, sample).to_pandas(), sample)


def test_lookalikes_with_small_blocks(spark, data_dir):
    events = Export(spark, data_dir).silver_events()
    check_lookalikes(
        to_pandas(
            tastes.lookalikes(
                events, block_contracts=20 if "awkward" in data_dir else 100
            )
        ),
        data_dir,
    )


@pytest.mark.parametrize("contracts", [1, 2, 4])
def test_lookalikes_include_all_other_contracts_for_small_inputs(spark, contracts):
    events = silver(
        spark, [event(contract=f"C{i}", app_name=f"app{i}") for i in range(contracts)]
    )
    assert rows(tastes.lookalikes(events), "similarity") == [(0.0,)] * contracts * (
        contracts - 1
    )


def test_lifetime_value_predicts_holdout_weeks(spark, sample):
    training_period = Period(LOGGED_PERIOD.first, date(2025, 8, 3))
    predicted = to_pandas(
        lifetime.lifetime_value(
            Export(spark, sample).silver_events(), training_period, horizon_weeks=4
        )
    )
    actuals_sql = f"""SELECT contract, count(DISTINCT week(day)) FILTER (day > '2025-08-03') AS later,
                       count(DISTINCT week(day)) FILTER (day BETWEEN '2025-07-07' AND '2025-08-03') AS earlier,
                       sum(if(day > '2025-08-03', least(total_duration_sec, 86400), 0))::BIGINT AS later_sec
                FROM {sql.LOGGED_EVENTS} GROUP BY contract"""
    joined = predicted.merge(run_sql(sample, actuals_sql).to_pandas(), on="contract")
    assert ((joined.active_weeks - joined.later) ** 2).mean() < 0.85 * (
        (joined.earlier - joined.later) ** 2
    ).mean()
    assert joined.active_weeks.sum() == pytest.approx(joined.later.sum(), rel=0.15)
    assert joined.future_watch_sec.sum() == pytest.approx(
        joined.later_sec.sum(), rel=0.2
    )


def test_lifetime_watch_time_uses_uncapped_weekly_median(spark):
    durations = zip(
        ["2025-08-15", "2025-08-22", "2025-08-29"], [100_000, 200_000, 2_000_000_000]
    )
    events = [event(day, total_duration_sec=seconds) for day, seconds in durations] + [
        event(None, contract="untimed")
    ]
    result = lifetime.lifetime_value(silver(spark, events), LOGGED_PERIOD)
    weekly_df = result.selectExpr("contract", "round(future_watch_sec / active_weeks)")
    assert rows(weekly_df) == [("C1", 200_000), ("untimed", 60)]


def test_lifetime_values_are_consistent(fitted, data_dir):
    result = rows(fitted(queries.customer_lifetime_value, data_dir))
    assert [row[:1] for row in result] == rows(
        run_sql(data_dir, "SELECT DISTINCT contract FROM silver_events")
    )
    for _, p_alive, remaining_weeks, active_weeks, seconds, lifetime_weeks in result:
        assert remaining_weeks <= lifetime_weeks
        assert 0 <= active_weeks <= remaining_weeks <= 52 * p_alive <= 52
        assert seconds >= 0


def test_injected_anomalies_get_highest_scores(spark, exports):
    days = [
        LOGGED_PERIOD.start + timedelta(days=offset, hours=20) for offset in range(80)
    ]
    # Three synthetic accounts: one resold to many devices, one with bot-like short viewings, one with a stuck timer.
    anomalous_events = [event(day, contract="resold", mac=f"box {day}") for day in days]
    anomalous_events += [
        event(day, contract="bot", total_duration_sec=2) for day in days
    ]
    anomalous_events += [
        event(day, contract="stuck", total_duration_sec=10**6) for day in days
    ]
    events = (
        Export(spark, str(exports / "sf0.01"))
        .silver_events()
        .union(silver(spark, anomalous_events))
    )
    top_scores = (
        anomalies.anomaly_scores(events).orderBy(desc("anomaly_score")).limit(6)
    )
    expected = {
        ("resold", "devices"),
        ("bot", "short_viewings"),
        ("stuck", "overlong_viewings"),
    }
    assert expected <= set(rows(top_scores, "contract", "main_trait"))


def test_every_contract_gets_an_anomaly_score(fitted, data_dir):
    result = fitted(queries.account_anomaly_scores, data_dir)
    expected_sql = (
        "SELECT contract, count(*) AS frequency FROM silver_events GROUP BY contract"
    )
    assert_same_rows(
        result.select(["contract", "frequency"]), run_sql(data_dir, expected_sql)
    )
    assert all(0 <= score < np.inf for score in result["anomaly_score"].to_pylist())
