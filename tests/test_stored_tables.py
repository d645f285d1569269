"""Loading into tables that exist: their columns and layout stay, and no row is lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from msgstats.operators.parse import MESSAGE_COLUMNS
from msgstats.operators.stats import word_stats
from msgstats.sources.tables import read_table, write_table

COLUMNS = [name for name, _ in MESSAGE_COLUMNS]


def _lines(spark, *values):
    rows = [("inbox/a/1.tsv", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string").withColumn(
        "file_time", F.timestamp_seconds(F.lit(0))
    )


@pytest.mark.parametrize("kind", ["catalog", "folder"])
def test_failed_replacement_leaves_the_table(spark, scratch, kind):
    target = "catalog:default.kept_rows" if kind == "catalog" else f"{scratch}/kept"
    write_table(spark.range(5), target)
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="broken"):
        write_table(broken, target, mode="overwrite")
    assert read_table(spark, target).count() == 5
    write_table(read_table(spark, target).where("id < 2"), target, mode="overwrite")
    assert read_table(spark, target).count() == 2
