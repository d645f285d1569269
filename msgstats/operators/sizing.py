"""Size checks that guard broadcasts.

A side is broadcast only after counting proves it small; beyond the limit the
plan keeps a shuffle join, which scales with the data instead of the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without further thought: a few million narrow rows
# stay well below the driver and executor memory a broadcast copy needs.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Most text in such a table.
DEFAULT_BROADCAST_BYTES = 64 << 20


def broadcast_if_bounded(
    df: DataFrame, bound: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Mark ``df`` for broadcast when ``bound``, which has at least as many rows, is small.

    Used where ``df`` is derived from ``bound`` and has at most one row per row of it
    (distinct keys of a batch, say): counting the cheap input, which usually reads
    no columns, proves the size without computing ``df`` twice.
    """
    rows = bound.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when it is small, else return it as is.

    Small is at most ``max_rows`` rows whose strings take at most ``max_bytes``: words have
    no length limit. The check stops reading after ``max_rows + 1`` rows, so a large side
    costs one bounded pass and is then joined by shuffle.
    """
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    lengths = [F.coalesce(F.sum(F.octet_length(F.col(f"`{name}`"))), F.lit(0)) for name in strings]
    rows, *sizes = df.limit(max_rows + 1).agg(F.count(F.lit(1)), *lengths).first()
    return F.broadcast(df) if rows <= max_rows and sum(sizes) <= max_bytes else df
