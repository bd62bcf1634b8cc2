"""Intermediate tables kept in the session's shared folder, so that lineage ends there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrel.session import materialize, new_output_dir

# Largest table of ids that is sent to every executor; a larger one is joined by shuffle.
BROADCAST_ROWS = 2_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as a new table in the shared folder and return that table."""
    return materialize(df, new_output_dir(df.sparkSession, label))


def small_side(df: DataFrame) -> DataFrame:
    """`df` (a table of a few numbers a row) marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
