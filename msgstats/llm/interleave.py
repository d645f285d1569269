"""Sharding by proportional stratified interleaving: every shard holds the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgstats.llm.shared import hash_position, ranked, without


def interleave(
    rows: DataFrame, shards: int, identity: list[str], source: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The rows of each source are put in a seeded random order; row r of n gets the
    fraction (r + offset) / n, where the offset between 0 and 1 is the source's own. Sorted
    by that fraction, all sources run through the whole order at an even pace, so cutting it
    into equal pieces gives shards whose row counts differ by one at most. Offsets keep
    small sources apart: single rows of many sources spread over all shards.

    ``identity`` names the columns that tell rows apart; rows equal in all of them are
    interchangeable. A NULL source is a source of its own, an empty table gives an
    empty result, and columns of the input called shard or slot are replaced. Hot
    sources are ranked in buckets, never in one task. Carry only the columns needed:
    each row is shuffled twice.
    """
    rows = without(rows, "shard", "slot", "rank", "rank_of", "_position")
    total = rows.count()
    order = rows.withColumn("_position", hash_position(seed, *identity))
    order = ranked(order, [source], "_position", identity, total)
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), name), 11) / float(1 << 53)
    pace = (F.col("rank") + offset) / F.col("rank_of")
    order = order.withColumn("_position", pace).drop("rank", "rank_of")
    order = ranked(order, [], "_position", [source, *identity], total)
    # The first rank r with floor(r * shards / n) = shard is ceil(shard * n / shards).
    first = F.expr(f"(_shard * rank_of + {shards - 1}) div {shards}")
    return (
        order.withColumn("_shard", F.expr(f"(rank * {shards}) div rank_of"))
        .withColumn("slot", F.col("rank") - first)
        .withColumn("shard", F.col("_shard").cast("int"))
        .drop("_shard", "_position", "rank", "rank_of")
    )
