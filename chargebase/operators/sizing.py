"""Broadcast decisions backed by a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest broadcast side, as text: every executor holds it, and the driver for a moment.
DEFAULT_BROADCAST_MAX_BYTES = 64 << 20


def is_bounded(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> bool:
    """Whether the rows of ``df``, written out as JSON, take ``max_bytes`` at most. They are measured on
    every call, since tables are replaced in place."""
    return (df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= max_bytes


def broadcast_if_bounded(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it ``is_bounded``; a larger one is left to a shuffled join."""
    return F.broadcast(df) if is_bounded(df, max_bytes) else df
