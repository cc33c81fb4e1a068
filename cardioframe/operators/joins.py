"""Attaching small statistics tables to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioframe.session import checkpoint_root

# Largest statistics table that is copied to every task.
BROADCAST_MAX_ROWS = 100_000


def attach_stats(rows: DataFrame, stats: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Joins a per-group statistics table onto rows.

    The statistics table is checkpointed and counted first. Only when it holds
    at most ``max_rows`` rows is it broadcast, which avoids shuffling the large
    side; beyond that the join is left to a shuffled plan (and adaptive
    execution, which splits skewed keys).
    """
    checkpoint_root(stats.sparkSession)
    stats = stats.checkpoint()
    if stats.count() <= max_rows:
        stats = F.broadcast(stats)
    return rows.join(stats, on, how)
