"""Tests comparing sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_rows, sorted_column_values, rows, run_sql
from viewmill.analytics import estimates, queries
from viewmill.operators.sql import ALL_HISTORY_GOLD, LOGGED_EVENTS, LOGGED_DAYS
from viewmill.sources import export


def assert_within_tolerance(pairs, mostly, always):
    """Assert that at least 99% of (estimate, exact) pairs are within `mostly` and all are within `always`.

    Each tolerance is a (relative, absolute) tuple, of which the larger bound applies.
    """

    def count_violations(rel_tol, abs_tol):
        return sum(
            abs(estimate - exact) > max(rel_tol * exact, abs_tol)
            for estimate, exact in pairs
        )

    assert count_violations(*mostly) <= len(pairs) / 100
    assert count_violations(*always) == 0


def test_approximate_gold(spark, data_dir):
    approx_table = queries.approx_gold_counts(spark, data_dir).toArrow()
    exact_table = run_sql(data_dir, f"FROM {ALL_HISTORY_GOLD}")
    exact_columns = approx_table.column_names[:6]
    assert_same_rows(
        approx_table.select(exact_columns), exact_table.select(exact_columns)
    )
    for column in ("device_count", "active_days"):
        counts = (
            [row[2] for row in rows(table, "contract", "region", column)]
            for table in (approx_table, exact_table)
        )
        pairs = list(zip(*counts, strict=True))
        assert_within_tolerance(pairs, mostly=(0.1, 1), always=(0.2, 10))
        assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def test_reach_rollup(spark, data_dir):
    exact_table = run_sql(
        data_dir,
        f"""SELECT last_day, window_days, grouping(region) = 1 AS all_regions, region, count(DISTINCT contract)
            FROM (SELECT day AS last_day, unnest([1, 7, 30]) AS window_days FROM {LOGGED_DAYS})
            JOIN {LOGGED_EVENTS} ON day > last_day - window_days AND day <= last_day
            GROUP BY last_day, window_days, ROLLUP (region)""",
    )
    pairs = list(
        zip(
            rows(queries.approx_reach_rollup(spark, data_dir)),
            rows(exact_table),
            strict=True,
        )
    )
    assert all(estimate[:4] == exact[:4] for estimate, exact in pairs)
    assert_within_tolerance(
        [(estimate[4], exact[4]) for estimate, exact in pairs],
        mostly=(0.05, 1),
        always=(0.1, 3),
    )


def test_cut_points(spark, data_dir):
    gold = run_sql(data_dir, f"FROM {ALL_HISTORY_GOLD} WHERE last_seen IS NOT NULL")
    cut_points = rows(queries.approx_rfm_cut_points(spark, data_dir))
    assert len(cut_points) == (18 if gold.num_rows else 0)
    for measure, percentile, population, cut_point in cut_points:
        values = sorted_column_values(gold, measure)
        assert population == len(values)
        assert cut_point in values
        assert 100 * bisect_left(values, cut_point) <= (percentile + 1) * population
        assert 100 * bisect_right(values, cut_point) >= (percentile - 1) * population


def test_heavy_senders(spark, data_dir):
    senders = "(UNPIVOT (SELECT contract, mac FROM silver_events) ON contract, mac)"
    exact = {
        row[:2]: row[2]
        for row in rows(
            run_sql(data_dir, f"SELECT *, count(*) FROM {senders} GROUP BY ALL")
        )
    }
    total = sum(
        count for (sender_type, _), count in exact.items() if sender_type == "contract"
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(queries.approx_heavy_senders(spark, data_dir))
    }
    assert {
        sender for sender, count in exact.items() if count >= total / 500
    } <= heavy_hitters.keys()
    for sender, (estimate, total_rows) in heavy_hitters.items():
        assert total_rows == total
        assert abs(estimate - exact[sender]) <= total / 1000 <= exact[sender]


def test_audience_overlap(spark, data_dir):
    query = "SELECT app_name, list(contract) FROM silver_events WHERE app_name IS NOT NULL GROUP BY ALL"
    audiences = {
        app: set(contracts) for app, contracts in rows(run_sql(data_dir, query))
    }
    overlaps = rows(queries.approx_app_audience_overlap(spark, data_dir))
    assert [row[:2] for row in overlaps] == [
        (a, b) for a in audiences for b in audiences if a < b
    ]
    for a, b, approx_union, approx_intersection in overlaps:
        exact_union = len(audiences[a] | audiences[b])
        assert 0 <= approx_intersection <= approx_union
        assert max(
            abs(approx_union - exact_union),
            abs(approx_intersection - len(audiences[a] & audiences[b])),
        ) <= max(0.06 * exact_union, 2)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 600,000 skewed events on one day: a third from one hot contract, the rest from 400,000 distinct ones."""
    row_id = col("id")
    is_hot_key = col("id") % 3 == 0
    return spark.range(600_000).select(
        when(is_hot_key, "HOT").otherwise(row_id.cast("string")).alias("contract"),
        when(row_id % 500 == 0, "").otherwise(row_id.cast("string")).alias("mac"),
        lit("VRN").alias("region"),
        lit(export.LOGGED_PERIOD.start).alias("event_time"),
        lit(export.LOGGED_PERIOD.first).alias("date_partition"),
        "id",
    )


def test_detects_heavy_senders_when_cardinality_exceeds_sketch_capacity(crowd):
    (_, contract, contract_rows, _), (_, mac, mac_rows, _) = rows(
        estimates.heavy_senders(crowd)
    )
    assert (contract, mac) == ("HOT", "")
    assert (contract_rows, mac_rows) == pytest.approx((200_000, 1200), abs=600)


def test_large_audience_overlap_is_within_sketch_error(crowd):
    app_dfs = [
        crowd.filter(predicate).withColumn("app_name", lit(predicate))
        for predicate in ("id < 450000", "id >= 300000")
    ]
    ((_, _, approx_union, approx_intersection),) = rows(
        estimates.app_audience_overlap(app_dfs[0].union(app_dfs[1]))
    )
    assert (approx_union, approx_intersection) == pytest.approx(
        (400_000, 100_000), abs=12_000
    )


def test_high_cardinality_reach_is_unaffected_by_duplicates_and_row_order(crowd, lake):
    results = []
    for events_df in (crowd.coalesce(1), crowd.union(crowd).repartition(5)):
        estimates.write_reach_sketches(lake.reach, events_df, export.LOGGED_PERIOD)
        results.append(
            sorted_column_values(
                estimates.reach_rollup(lake.reach, export.LOGGED_PERIOD), "customers"
            )
        )
    assert results[0] == results[1] == pytest.approx([400_000] * 76, rel=0.03)
