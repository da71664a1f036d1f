"""Customer analytics from viewing logs on Apache Spark.

Raw JSON logs (bronze) are cleaned into one row per viewing (silver) and aggregated into recency,
frequency, watch time and a segment per customer (gold). See the README for the package layout.
"""

from viewmill.session import build_session
from viewmill.sources.lake import Lake

__all__ = ["Lake", "build_session"]
