"""Caching and metrics helpers for computing several results in one pass over the input."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

_ADAPTIVE_CACHE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so executor loss is recoverable.

    AQE is allowed to coalesce the cached partitions to suit the data size. By default even a tiny increment
    would keep all of the cluster's shuffle partitions, and every read of it would run that many tasks.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(_ADAPTIVE_CACHE_CONF)
    conf.set(_ADAPTIVE_CACHE_CONF, True)
    try:
        rows.persist()
    finally:
        conf.set(_ADAPTIVE_CACHE_CONF, original_value)
    try:
        yield rows
    finally:
        rows.unpersist()


class ObservedMetrics:
    """Collects sums and conditional counts with a Spark `Observation` to avoid a second scan.

    Use the `rows` attribute downstream, run an action that consumes every row, then call `counts()`.
    """

    def __init__(self, rows: DataFrame, **metrics: Column | bool) -> None:
        self._counted = rows
        self._aggregates = [
            coalesce(F.sum(lit(metric).cast("long")), lit(0)).alias(name)
            for name, metric in metrics.items()
        ]
        self._observation = Observation()
        is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        tagged = rows.withColumn(
            "_partition", when(is_first_in_partition, spark_partition_id())
        )
        partition_ids = collect_list("_partition").alias("_partitions")
        self.rows = tagged.observe(
            self._observation, partition_ids, *self._aggregates
        ).drop("_partition")

    def counts(self) -> dict[str, int]:
        """Return the exact total for each metric, recomputing if the observation is missing or unreliable."""
        return self._observed() or self._counted.agg(*self._aggregates).first().asDict()

    def _observed(self) -> dict[str, int] | None:
        """Return the observed metrics, or None if they are missing or unreliable."""
        try:
            metrics = dict(self._observation.get)
        except Py4JJavaError:
            # AQE prunes stages that produce no rows from the plan, along with their observed metrics.
            return None
        # A recomputed partition (e.g. after executor loss) is double-counted.
        partition_ids = list(metrics.pop("_partitions", []))
        return metrics if len(partition_ids) == len(set(partition_ids)) else None
