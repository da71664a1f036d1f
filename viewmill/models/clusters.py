"""Unsupervised customer clustering, as an alternative to the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, get, lit, log, stddev_pop, struct

from viewmill.functions.clock import Period
from viewmill.functions.conditions import is_in_period
from viewmill.functions.segments import recency_days
from viewmill.operators import rfm
from viewmill.sources.workspace import materialize


def behaviour_clusters(
    events: DataFrame, period: Period, clusters: int = 7, seed: int = 1
) -> DataFrame:
    """Cluster contracts with k-means on standardised recency, log frequency and log watch time.

    Cluster IDs are ordered from most to least recently active.
    """
    totals = rfm.summarise_events(events.filter(is_in_period(period)), ["contract"])
    recency = recency_days("last_seen", period.last).alias("recency_days")
    contracts = materialize(
        totals.select("contract", recency, "frequency", "total_duration_sec")
    )

    features = [F.col("recency_days"), log("frequency"), log("total_duration_sec")]
    count, *stats = contracts.agg(
        F.count("*"), *(struct(avg(col), stddev_pop(col)) for col in features)
    ).first()
    if not count:
        return contracts.withColumn("cluster_id", lit(0))
    standardised = [
        (col - mean) / (stddev or 1)
        for col, (mean, stddev) in zip(features, stats, strict=True)
    ]
    features_df = contracts.withColumn(
        "features", array_to_vector(array(*standardised))
    )

    model = KMeans(k=clusters, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *contracts.columns, get(cluster_ids, "prediction").alias("cluster_id")
    )
