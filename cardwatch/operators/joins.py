"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_TASK = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Mark ``side`` for broadcast when it has at most ``max_rows`` rows.

    The count is taken from ``known_rows`` when the caller already has it, else
    counted (cheap for written tables, whose row counts come from file
    footers).  Larger sides are returned unmarked, so the planner uses a
    shuffle join and adaptive execution handles skewed keys.
    """
    rows = side.count() if known_rows is None else known_rows
    return F.broadcast(side) if rows <= max_rows else side


def parts_for(rows: int, df: DataFrame) -> int | None:
    """Into how many parts to deal ``rows`` rows by key before they are sorted or grouped.

    Adaptive execution merges parts by their compressed bytes, so a task over narrow rows may hold
    tens of millions of them. ``None``: the tasks that run at once hold few enough as it is.
    """
    parts = -(-rows // ROWS_PER_TASK)
    return parts if parts > df.sparkSession.sparkContext.defaultParallelism else None


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to ``path`` and return the stored table.

    Cuts the lineage: later stages restart from the files if an executor is
    lost, and the planner sees the real, usually small, size of the table.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
