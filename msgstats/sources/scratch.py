"""Intermediate tables in the folder that all of a cluster's machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from msgstats.sources.tables import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which every executor reaches."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it nor see it change."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
