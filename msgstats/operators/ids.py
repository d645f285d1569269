"""Dense integer ids by binary (code-point) word order, without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgstats.sources.tables import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_word_ids(
    words: DataFrame,
    word_col: str = "word",
    first_id: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id``: ``first_id`` plus the number of words that sort before the word.

    ``words`` must hold each word once. Spark compares strings by UTF-8 bytes, which
    is code-point order, so ids do not depend on partitioning.
    """
    return dense_ids(words, [word_col], first_id, num_partitions)


def dense_ids(
    rows: DataFrame,
    order_by: list[str],
    first_id: int = 1,
    num_partitions: int | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Add ``id_col``: ``first_id`` plus the number of rows that sort before the row by ``order_by``.

    The ``order_by`` values must be distinct across rows.

    Plan: range-partition and sort within partitions, then write a reliable
    checkpoint so both passes see the same partitions even if an executor is lost.
    Each row's rank is its position inside its partition plus the size of all
    earlier partitions; that offset table has one row per partition and is
    broadcast.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint()
    keyed = ranged.withColumn("_key", F.monotonically_increasing_id())
    keyed = keyed.select(
        "*",
        F.shiftright("_key", _LOCAL_BITS).alias("_part"),
        F.col("_key").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    )
    sizes = keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    ided = keyed.join(F.broadcast(offsets), "_part")
    return ided.withColumn(
        id_col, (F.col("_offset") + F.col("_local") + F.lit(first_id)).cast("bigint")
    ).drop("_key", "_part", "_local", "_offset")
