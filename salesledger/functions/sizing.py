"""Size-checked broadcasts.

A join side is broadcast only when its row count has a proven bound below a
limit. The bound comes from a small input it is derived from (for example
the rate feed, which does not grow with the sales), measured once with an
aggregate; beyond the limit the join is left to a shuffle, where adaptive
execution can still split skewed partitions.

Steps that sort or group report lines are dealt to as many tasks as the lines
need, so the memory of one task doesn't grow with the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.columns import epoch_day

# Broadcast sides up to this many rows (tens of MB for the narrow rows used).
DEFAULT_BROADCAST_ROWS = 2_000_000
# Report lines that one task sorts or groups: some 200 MB once they are typed.
LINES_A_TASK = 250_000


def broadcast_if_small(df: DataFrame, bound: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its proven row bound is within ``limit``."""
    return F.broadcast(df) if bound <= limit else df


def line_tasks(lines: DataFrame) -> int:
    """How many tasks report lines are dealt to; for a Parquet table, its footers tell."""
    return max(1, -(-lines.count() // LINES_A_TASK))


def feed_bounds(rates: DataFrame) -> tuple[int, int]:
    """(rows, currencies x days spanned) of a rate feed, from one aggregate."""
    day = epoch_day("timestamp")
    row = rates.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("currency").alias("c"),
        F.min(day).alias("lo"),
        F.max(day).alias("hi"),
    ).first()
    if row is None or not row["n"]:
        return 0, 0
    span = (row["hi"] - row["lo"]).days + 1
    return int(row["n"]), int(row["c"]) * span
