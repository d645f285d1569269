"""Small helpers the operators share: tables in the shared folder, kept columns, distributed ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from msgstats.functions.shipping import ensure_importable
from msgstats.sources.scratch import new_folder as new_folder
from msgstats.sources.scratch import stored as stored

#: Rows one task ranks at a time.
BUCKET_ROWS = 50_000


#: Texts handed to a Python worker at a time. Spark's default of 10,000 suits short rows.
BATCH_TEXTS = 2000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and keep batches of long texts small."""
    ensure_importable(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns (in any case) that an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def extended(df: DataFrame, columns: dict[str, str]) -> StructType:
    """The schema of ``df`` with these columns (name: type) after its own."""
    schema = StructType(list(df.schema.fields))
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return schema


def ranked(rows: DataFrame, groups: list[str], position: str, ties: list[str], total: int) -> DataFrame:
    """Add ``rank`` (from 0, by ``position`` then ``ties``) and ``rank_of`` (rows of the group).

    ``position`` must be spread evenly over [0, 1), as a hash is. Rows are cut by it
    into buckets of about BUCKET_ROWS, so no task sorts a whole group; a row's rank
    is its place in its bucket plus the sizes of the group's earlier buckets. NULL is
    a group of its own. ``total`` is the number of rows, which sets the bucket count.
    """
    buckets = total // BUCKET_ROWS + 1
    keys = [F.struct(F.col(g).isNull(), F.col(g)) for g in groups]
    keyed = rows.select(
        "*",
        F.to_json(F.array([F.to_json(k) for k in keys])).alias("_group"),
        F.least(F.floor(F.col(position) * buckets), F.lit(buckets - 1)).alias("_bucket"),
    )
    sizes = keyed.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy("_group")
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_group",
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(group).alias("rank_of"),
    )
    place = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy(position, *ties))
    return (
        keyed.withColumn("_place", place)
        .join(sizes, ["_group", "_bucket"])
        .withColumn("rank", F.col("_before") + F.col("_place") - 1)
        .drop("_group", "_bucket", "_before", "_place")
    )


def hash_position(seed: int, *columns: str):
    """A number in [0, 1) that depends on the seed and the columns' values only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / float(1 << 53)
