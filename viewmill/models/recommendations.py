"""App recommendations using item-based collaborative filtering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    size,
)

from viewmill.functions.clock import Period
from viewmill.functions.conditions import is_in_period
from viewmill.models.tastes import build_taste_profiles
from viewmill.operators.joins import lookup
from viewmill.operators.running import with_row_number
from viewmill.sources.workspace import materialize


def recommend_apps(events: DataFrame, history: Period, count: int = 3) -> DataFrame:
    """Return each contract's top `count` unused apps, ranked using the events in `history`.

    A candidate's score is the sum of its affinities to the contract's apps, weighted by their share of the contract's
    events. Apps with no affinity are ranked next by popularity, so a list is short only if no unused apps remain.
    """
    profiles = materialize(build_taste_profiles(events.filter(is_in_period(history))))
    total_rows = aggregate("taste.rows", lit(0).cast("long"), lambda acc, x: acc + x)
    app_usage = (
        profiles.select("contract", "taste", total_rows.alias("all_rows"))
        .select("*", inline("taste"))
        .withColumn("weight", col("rows") / col("all_rows"))
        .withColumnRenamed("app_name", "favourite")
    )

    weights = app_usage.select("contract", "favourite", "weight")
    by_affinity = lookup(
        weights,
        materialize(_compute_app_affinities(app_usage)),
        ["favourite"],
        "contract",
    ).select("contract", "app_name", (col("weight") * col("affinity")).alias("score"))
    # Take the top `size(taste) + count` apps by popularity, so `count` remain after excluding those already used.
    ranks = profiles.select(
        "contract", explode(sequence(lit(1), size("taste") + count)).alias("place")
    )
    by_popularity = lookup(
        ranks, materialize(_rank_apps_by_popularity(profiles)), ["place"], "contract"
    )
    used_apps = profiles.select("contract", explode("taste.app_name").alias("app_name"))
    candidates = (
        by_affinity.unionByName(by_popularity, allowMissingColumns=True)
        .groupBy("contract", "app_name")
        .agg(F.sum("score").cast("float").alias("score"), F.min("place").alias("place"))
        .join(used_apps, ["contract", "app_name"], "left_anti")
    )
    rank_window = Window.partitionBy("contract").orderBy(
        desc("score"), asc_nulls_last("place"), "app_name"
    )
    ranked = candidates.select(
        "contract", row_number().over(rank_window).alias("rank_no"), "app_name"
    )
    return ranked.filter(col("rank_no") <= count)


def _compute_app_affinities(app_usage: DataFrame) -> DataFrame:
    """Return the weighted share of each `favourite` app's users who also use each `app_name`.

    All of them use the favourite itself, so the maximum weight per favourite equals its total.
    """
    app_pairs = app_usage.select(
        "favourite", "weight", explode("taste.app_name").alias("app_name")
    )
    cooccurrences = app_pairs.groupBy("favourite", "app_name").agg(
        F.sum("weight").alias("fans")
    )
    total_weight = F.max("fans").over(Window.partitionBy("favourite"))
    return cooccurrences.select(
        "favourite", "app_name", (col("fans") / total_weight).alias("affinity")
    )


def _rank_apps_by_popularity(profiles: DataFrame) -> DataFrame:
    contracts_per_app = (
        profiles.select(explode("taste.app_name").alias("app_name"))
        .groupBy("app_name")
        .count()
    )
    return with_row_number(
        contracts_per_app, [desc("count"), "app_name"], "place"
    ).drop("count")
