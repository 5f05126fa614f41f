"""Join helpers that broadcast only inputs whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count hinted for broadcast; well under the driver and executor memory a
# broadcast relation may take even for wide rows.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when its row count is within bounds, else as is, so
    the planner falls back to a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
