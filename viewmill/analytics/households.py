"""Household resolution and analytics for contracts linked by shared devices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from viewmill.functions.conditions import has_device
from viewmill.operators import graph, rfm
from viewmill.operators.joins import with_group_totals
from viewmill.sources.workspace import materialize

SUSPICIOUS_DEVICE_THRESHOLD = 10


def resolve_households(events: DataFrame) -> DataFrame:
    """Map each contract to its household, keyed by the smallest contract ID, with contract and device counts."""
    device_mac = when(has_device(), col("mac")).alias("mac")
    contract_devices = materialize(events.select("contract", device_mac).distinct())
    # Assign each device to a single contract to avoid double counting in household totals.
    device_owners = (
        contract_devices.filter(has_device())
        .groupBy("mac")
        .agg(F.min("contract").alias("contract"))
    )
    contracts = (
        contract_devices.select("contract")
        .unionByName(device_owners, allowMissingColumns=True)
        .groupBy("contract")
        .agg(lit(1).alias("contracts"), count("mac").alias("devices"))
    )
    size_aggs = {
        "household_contracts": (F.sum, "contracts"),
        "household_devices": (F.sum, "devices"),
    }
    members = _with_household(contracts, _build_device_edges(contract_devices))
    return with_group_totals(members, "household", "contract", **size_aggs).select(
        "contract", "household", *size_aggs
    )


def household_rfm(events: DataFrame, today: date) -> DataFrame:
    """Compute frequency, watch time, recency and segment per household, across its contracts and regions."""
    activity = materialize(rfm.summarise_events(events, ["contract", "mac"]))
    members = _with_household(
        activity.groupBy("contract").agg(*rfm.activity_aggregates()),
        _build_device_edges(activity),
    )
    households = members.groupBy("household").agg(
        count("*").alias("contracts"), *rfm.activity_aggregates()
    )
    return rfm.with_segment(households, today).drop("first_seen", "last_seen")


def sharing_ring_distance(
    events: DataFrame, min_devices: int = SUSPICIOUS_DEVICE_THRESHOLD
) -> DataFrame:
    """Count shared-device hops from each contract to the nearest contract with at least `min_devices` devices."""
    edges = materialize(_build_device_edges(events).distinct())
    flagged_contracts = (
        edges.groupBy("node").count().filter(col("count") >= min_devices)
    )
    return graph.find_nearest_sources(edges, flagged_contracts).toDF(
        "contract", "hops", "nearest_flagged"
    )


def _build_device_edges(contract_devices: DataFrame) -> DataFrame:
    return contract_devices.filter(has_device()).select(
        col("contract").alias("node"), col("mac").alias("hub")
    )


def _with_household(contracts: DataFrame, edges: DataFrame) -> DataFrame:
    components = graph.connected_components(edges).toDF("contract", "household")
    return contracts.join(components, "contract", "left").withColumn(
        "household", coalesce("household", "contract")
    )
