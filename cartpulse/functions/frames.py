"""Frame-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension or caller table broadcast to a large side; beyond it the
# join shuffles on its key and adaptive execution splits the partitions of hot keys.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so a large input costs no
    full scan before the join falls back to a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
