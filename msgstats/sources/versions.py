"""A table published in whole versions, so that no reader ever sees half of one.

Each version is a folder of its own below the table's. It counts as published once Spark
has marked the write as complete; until then, readers get the version before.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from msgstats.sources.tables import store_and_path

#: Earlier versions left for readers that still use them and for repeated steps.
KEPT = 2


def published_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(number, path) of all whole versions, oldest first."""
    store, done = store_and_path(spark, f"{folder.rstrip('/')}/version-*/_SUCCESS")
    paths = [str(status.getPath().getParent()) for status in store.globStatus(done) or []]
    return sorted((int(re.search(r"/version-(\d+)-[0-9a-f]+$", path).group(1)), path) for path in paths)


def published(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """The latest whole version, or the latest one numbered ``upto`` or less."""
    versions = [path for number, path in published_versions(spark, folder) if upto is None or number <= upto]
    if not versions:
        raise FileNotFoundError(f"no version has been published in {folder}")
    return spark.read.parquet(versions[-1])


class Publisher:
    """Writes versions of one table and removes those that it wrote and that are long replaced."""

    def __init__(self, folder: str) -> None:
        self.folder = folder.rstrip("/")
        self.written: list[str] = []

    def publish(self, df: DataFrame, number: int) -> None:
        """Publish ``df`` as version ``number``, unless a whole version has that number."""
        spark = df.sparkSession
        if any(number == other for other, _ in published_versions(spark, self.folder)):
            return
        path = f"{self.folder}/version-{number:012d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self.written.append(path)
        for old in self.written[: -1 - KEPT]:
            store, place = store_and_path(spark, old)
            store.delete(place, True)
        self.written = self.written[-1 - KEPT :]
