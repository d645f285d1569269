"""Joins in which one key may hold a large share of the rows.

``left_join_spreading_nulls`` is for left keys that may be NULL on many rows. A NULL key never matches, but a shuffle join still hashes every NULL-keyed row to
the same partition. Keying by (key is NULL, key or a salt) spreads those rows:
the salt comes from the row position, not the content, so many identical rows
spread too, and no right row can match them because every right key is present.

``join_hot_keys`` is for keys that some known number of left rows share.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_SALTS = 1024
#: Left rows from which on a key is hot.
HOT_ROWS = 100_000
#: Left rows that one task sorts, so that its memory does not grow with the table.
TASK_ROWS = 1_000_000


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, keeping ``left_key`` and dropping ``right_key``.

    ``right`` must not hold a NULL key.
    """
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(NULL_KEY_SALTS)).cast(left.schema[left_key].dataType)
    keyed = left.withColumn(
        "_join_key",
        F.struct(F.col(left_key).isNull().alias("missing"), F.coalesce(F.col(left_key), salt).alias("value")),
    )
    key_type = left.schema[left_key].dataType
    facts = right.withColumn(
        "_join_key",
        F.struct(F.lit(False).alias("missing"), F.col(right_key).cast(key_type).alias("value")),
    ).drop(right_key)
    return keyed.join(facts, "_join_key", "left").drop("_join_key")


def join_hot_keys(left: DataFrame, right: DataFrame, keys: list[str], rows: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``left`` JOIN ``right`` on ``keys``, where column ``rows`` of ``right`` is the number of left rows of its key.

    Keys are unique in ``right``. Those with ``hot_rows`` left rows or more are broadcast, so
    their left rows stay where they are. There is at most one for each ``hot_rows`` left
    rows. All other keys are joined by shuffle, in as many tasks as their left rows need.
    ``rows`` is dropped. ``right`` is read several times, so it should be stored.
    """
    hot = F.broadcast(right.where(F.col(rows) >= hot_rows).drop(rows))
    rest = right.where(F.col(rows) < hot_rows)
    expected = rest.agg(F.sum(rows)).first()[0] or 0
    tasks = math.ceil(expected / TASK_ROWS)
    others = left.join(hot.select(*keys), keys, "left_anti")
    if tasks > left.sparkSession.sparkContext.defaultParallelism:
        # With fewer partitions than this setting, the join would shuffle again.
        others = others.repartition(max(tasks, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
    return left.join(hot, keys).unionByName(others.join(rest.drop(rows), keys))
