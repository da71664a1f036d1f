"""Dashboard queries over the full-history gold table of an export."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewmill.dashboard import charts, scorecards, views
from viewmill.functions.clock import Period
from viewmill.operators import rfm
from viewmill.plans.drills import simulate_line_arrivals
from viewmill.plans.gold import publish_gold
from viewmill.plans.refresh import refresh_increment
from viewmill.plans.silver import WINDOW_DAYS
from viewmill.sources.export import FEED_NOW, SILVER_NOW, TODAY, Export, Sandbox
from viewmill.sources.lake import Lake

SEGMENT_REACH_SQL = f"""
SELECT rfm_segment,
       count(*) AS customers,
       count(CASE WHEN device_count > 1 THEN 1 END) AS multi_device_customers,
       CAST(sum(total_duration_sec) AS BIGINT) AS total_duration_sec,
       sum(total_duration_sec) / (SELECT sum(total_duration_sec) FROM {views.TABLE}) AS watch_share
FROM {views.VIEW}
GROUP BY rfm_segment
"""

LIVE_TOTALS_SQL = """
SELECT region, rfm_segment,
       count(*) AS customers,
       sum(frequency) AS events,
       sum(total_duration_sec) AS total_duration_sec,
       max(last_seen) AS last_seen,
       (SELECT count(DISTINCT contract) FROM IDENTIFIER(:view)) AS total_customers
FROM IDENTIFIER(:view)
GROUP BY region, rfm_segment
"""

# A catch-up run, a regular run five minutes later, and a second catch-up run.
REFRESH_TIMES = (
    datetime(2025, 9, 4, 19, 57, tzinfo=UTC),
    datetime(2025, 9, 4, 20, 2, tzinfo=UTC),
    FEED_NOW,
)


def gold_serving_view(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the full contents of `customer_rfm_view`."""
    return views.run_sql(
        _build_lake_with_gold(spark, data_dir, today), f"SELECT * FROM {views.VIEW}"
    )


def gold_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = SEGMENT_REACH_SQL,
    today: date = TODAY,
) -> DataFrame:
    """Run ad hoc SQL on `customer_rfm` and its view. Defaults to each segment's size and share of watch time."""
    return views.run_sql(_build_lake_with_gold(spark, data_dir, today), statement)


def live_dashboard_refresh(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Snapshot totals by region and segment from the catalog view, initially and after each refresh."""
    sandbox = Sandbox(spark, data_dir).with_silver().with_markers()
    lake = sandbox.lake
    publish_gold(lake, lake.silver.read(), TODAY)
    with sandbox.workspace.database() as database:
        views.register_in_catalog(lake, database)

        def snapshot_totals(now: datetime) -> DataFrame:
            totals = spark.sql(LIVE_TOTALS_SQL, {"view": f"{database}.{views.VIEW}"})
            return sandbox.workspace.save(totals.select(lit(now).alias("run_at"), "*"))

        snapshots = [snapshot_totals(SILVER_NOW)]
        for now in simulate_line_arrivals(
            lake, sandbox.export.bronze_lines(), run_times
        ):
            refresh_increment(lake, now)
            snapshots.append(snapshot_totals(now))
    return reduce(DataFrame.unionByName, snapshots)


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct contracts in gold for the headline metric."""
    return charts.total_customers(rfm.summarise_events(_events(spark, data_dir)))


def segment_distribution(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count gold rows per segment for the pie chart."""
    return charts.segment_distribution(
        rfm.segment_customers(_events(spark, data_dir), today)
    )


def watch_time_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum seconds watched per region for the bar chart. The metric is additive, so no customer grouping is needed."""
    return charts.watch_time_by_region(_events(spark, data_dir))


def customer_detail_first_page(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the top 50 customers by frequency."""
    return charts.first_page(rfm.build_gold(_events(spark, data_dir), today))


def customer_detail_all_pages(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Paginate all customers by descending frequency, 50 rows per page."""
    return charts.all_pages(rfm.build_gold(_events(spark, data_dir), today))


def churn_risk_customers(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return at-risk and lost customers, flagging those still active in another region."""
    return charts.churn_risk_customers(
        rfm.segment_customers(_events(spark, data_dir), today)
    )


def segment_region_totals(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate customers and watch time by segment and region, with subtotals and a grand total."""
    return charts.segment_region_totals(
        rfm.segment_customers(_events(spark, data_dir), today)
    )


def top_customers_per_region(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each region's top 10 customers by watch time over the last seven days."""
    in_window = col("date_partition") >= Period.ending(today, WINDOW_DAYS).first
    return charts.top_customers_per_region(
        rfm.summarise_events(_events(spark, data_dir).filter(in_window))
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per contract: activity, home region, primary device, favourite app and peak hour."""
    return scorecards.customer_profile(_events(spark, data_dir))


def rfm_quintile_scores(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and watch time."""
    return scorecards.quintile_scores(_events(spark, data_dir), today)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).silver_events()


def _build_lake_with_gold(spark: SparkSession, data_dir: str, today: date) -> Lake:
    sandbox = Sandbox(spark, data_dir)
    publish_gold(sandbox.lake, sandbox.export.silver_events(), today)
    return sandbox.lake
