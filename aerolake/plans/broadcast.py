"""Size-checked broadcast of the small side of a join.

Stored dimension tables (stations, sensors) grow with the number of stations,
not with the number of readings. They are broadcast so the large side never
shuffles, but only after their row count is checked against a bound; a side
over the bound is joined as it is, and Spark plans a shuffle join with
adaptive skew handling instead.

Derived small tables (per-group statistics, per-bucket totals) are not
counted up front, since counting would run their whole lineage twice. Their
joins are left to adaptive execution, which turns a shuffle join into a
broadcast join at run time when the measured side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is still broadcast. A dimension row is well under
# 1 KB, so this keeps every broadcast far below executor memory.
MAX_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
