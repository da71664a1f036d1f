"""SQL views and catalog registration for the gold table."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from viewmill.operators import rfm
from viewmill.schemas import GOLD
from viewmill.sources.lake import Lake

TABLE = "customer_rfm"
VIEW = "customer_rfm_view"

# Clients expect the view to expose the total as BIGINT, even if the underlying column type changes.
_VIEW_COLUMNS = ", ".join(
    f"CAST({name} AS BIGINT) AS {name}" if name == "total_duration_sec" else name
    for name in GOLD.names
)


def register_views(lake: Lake, today: date | None = None) -> None:
    """Register the latest gold table as the temp view `customer_rfm`, with `customer_rfm_view` on top of it.

    If `today` is given, recency and segments are recomputed as of that date instead of the gold build date.
    """
    gold = lake.gold.read()
    (rfm.to_gold_snapshot(gold, today) if today else gold).createOrReplaceTempView(
        TABLE
    )
    lake.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {VIEW} AS SELECT {_VIEW_COLUMNS} FROM {TABLE}"
    )


def register_in_catalog(lake: Lake, database: str) -> None:
    """Register gold as an external table, along with its view, in an existing database.

    This exposes gold to other sessions and engines that share the metastore. It only needs to run once, because
    each later build updates the table location.
    """
    quoted_database = "`" + database.replace("`", "``") + "`"
    table = f"{quoted_database}.{TABLE}"
    view = f"{quoted_database}.{VIEW}"
    lake.gold.serve_as(table)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {_VIEW_COLUMNS} FROM {table}"
    )


def run_sql(
    lake: Lake,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    today: date | None = None,
) -> DataFrame:
    """Run a Spark SQL statement on the latest gold table, binding `parameters` to its `:name` placeholders."""
    register_views(lake, today)
    return lake.spark.sql(statement, dict(parameters or {}))
