"""Queries for dashboard charts and tables. Each takes a gold DataFrame, either stored or computed on demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
)

from viewmill.functions.clock import floor_div
from viewmill.functions.segments import AT_RISK_DAYS, LAPSED_SEGMENTS
from viewmill.operators.joins import join_null_safe
from viewmill.operators.running import with_row_number

PAGE_SIZE = 50

# Columns shown in the customer detail table.
DETAIL_COLUMNS = (
    "contract",
    "region",
    "rfm_segment",
    "frequency",
    "avg_duration_min",
    "device_count",
    "active_days",
    "recency_days",
    "last_seen",
)


def total_customers(gold: DataFrame) -> DataFrame:
    """Count distinct contracts; a contract active in multiple regions counts once."""
    return gold.agg(count_distinct("contract").alias("total_customers"))


def segment_distribution(gold: DataFrame) -> DataFrame:
    """Count gold rows per segment; a contract counts once in each of its regions."""
    return gold.groupBy("rfm_segment").agg(count("contract").alias("customers"))


def watch_time_by_region(gold: DataFrame) -> DataFrame:
    """Return total watch time per region, in seconds."""
    return gold.groupBy("region").agg(
        F.sum("total_duration_sec").alias("total_duration_sec")
    )


def first_page(gold: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the most frequent viewers. Each task keeps only its top `page_size` rows, avoiding a global sort."""
    top_customers = gold.orderBy(*_detail_order()).limit(page_size)
    row_no = row_number().over(Window.orderBy(*_detail_order())).cast("long")
    return top_customers.select(row_no.alias("row_no"), *DETAIL_COLUMNS)


def all_pages(gold: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the full customer detail table with deterministic row and page numbers."""
    numbered = with_row_number(gold.select(*DETAIL_COLUMNS), _detail_order(), "row_no")
    page_no = floor_div(col("row_no") - 1, page_size) + 1
    return numbered.select("row_no", page_no.alias("page_no"), *DETAIL_COLUMNS)


def _detail_order() -> list[Column]:
    return [desc("frequency"), asc("contract"), asc_nulls_first("region")]


def churn_risk_customers(gold: DataFrame) -> DataFrame:
    """Return at-risk and lost customers; `active_elsewhere` flags those still active in another region."""
    min_recency = F.min("recency_days").over(Window.partitionBy("contract"))
    return gold.select(
        "contract",
        "region",
        "rfm_segment",
        "recency_days",
        "frequency",
        "total_duration_sec",
        "last_seen",
        (min_recency < AT_RISK_DAYS).alias("active_elsewhere"),
    ).filter(col("rfm_segment").isin(*LAPSED_SEGMENTS))


def segment_region_totals(gold: DataFrame) -> DataFrame:
    """Aggregate by segment and region, with subtotals. `level` distinguishes a subtotal from a null region."""
    levels = array(*map(lit, ("segment_region", "segment", "region", "total")))
    totals = gold.cube("rfm_segment", "region").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        count("*").alias("gold_rows"),
        count_distinct("contract").alias("customers"),
        F.sum("frequency").alias("events"),
        F.sum("total_duration_sec").alias("total_duration_sec"),
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def top_customers_per_region(gold: DataFrame, top: int = 10) -> DataFrame:
    """Return the top customers by watch time in each region, with their share of the region's total.

    Spark applies the rank limit within each task before the shuffle, so no task sorts an entire region.
    """
    rank_window = Window.partitionBy("region").orderBy(
        desc("total_duration_sec"), "contract"
    )
    ranked = gold.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= top
    )
    region_totals = watch_time_by_region(gold).withColumnRenamed(
        "total_duration_sec", "region_sec"
    )
    share = col("total_duration_sec") / col("region_sec")
    return join_null_safe(ranked, region_totals, ["region"]).select(
        "region",
        "rank_no",
        "contract",
        "frequency",
        "total_duration_sec",
        share.alias("region_share"),
    )
