"""Running aggregates and row numbers that avoid processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from viewmill.operators.joins import Reduction
from viewmill.sources.workspace import materialize

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    **aggregations: Reduction
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, or null where there are none.

    `order` must be unique within a group, and `block` must be non-decreasing in `order` (e.g. a timestamp
    truncated to the hour). Each block is processed independently, starting from a seed row that aggregates
    all earlier blocks. The only window over a whole group therefore processes one row per block.
    """
    with_block = df.withColumn("_block", block)
    input_columns = {name: col(column) for name, (_, column) in aggregations.items()}

    def aggregate_preceding(input_df: DataFrame, window: Window) -> DataFrame:
        frame = window.rowsBetween(*_PRECEDING_ROWS_FRAME)
        return input_df.withColumns(
            {
                name: agg_fn(name).over(frame)
                for name, (agg_fn, _) in aggregations.items()
            }
        )

    block_totals = with_block.groupBy(*keys, "_block").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    seeds = aggregate_preceding(
        block_totals, Window.partitionBy(*keys).orderBy("_block")
    ).withColumn("_seed", lit(True))
    seeded = with_block.withColumns(input_columns).unionByName(
        seeds, allowMissingColumns=True
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_first(order), desc("_seed")
    )
    return (
        aggregate_preceding(seeded, block_window)
        .filter(col("_seed").isNull())
        .drop("_block", "_seed")
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. `order` must have no ties.

    A distributed sort assigns each row a range partition and a position in it. The result is materialized, since
    sorting again would sample different boundaries. Each partition is then offset by the number of rows before it.
    """
    sorted_df = df.orderBy(*order).withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    materialized = materialize(sorted_df)
    partition_stats = materialized.groupBy("_range").agg(
        count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_range"))
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets = broadcast(
        partition_stats.select(
            "_range", (cumulative_count - col("_last")).alias("_shift")
        )
    )
    row_number = (col("_position") + col("_shift")).alias(output_column)
    return materialized.join(offsets, "_range").select(row_number, *df.columns)
