"""Loads that take effect once, however often they are repeated.

A load has a name and leaves notes in a journal folder:

1. the outcome of validation, before anything is stored;
2. after the accepted messages are appended and the rejected lines set aside, their counts.

A load that has both is done, and repeating it changes nothing. One that stopped in between
goes on from its noted outcome, so its own messages never count as existing, and adds only
the rows that are still missing.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstats.operators.deliveries import utc_date
from msgstats.operators.parse import message_records, parse_lines, validate_lines
from msgstats.plans.ingest import QUARANTINE_COLUMNS
from msgstats.sources.tables import TableRef, read_table, store_and_path, table_exists, write_table

#: Columns that tell the rejected lines of all loads apart.
REJECT_KEY = ("load_id", "reject_no")


def _noted(spark: SparkSession, journal: str, load_id: str, what: str) -> DataFrame | None:
    """What a load has noted under this heading, if it was written whole."""
    store, done = store_and_path(spark, f"{journal.rstrip('/')}/{load_id}/{what}-*/_SUCCESS")
    found = sorted((s.getModificationTime(), str(s.getPath().getParent())) for s in store.globStatus(done) or [])
    return spark.read.parquet(found[0][1]) if found else None


def _note(df: DataFrame, journal: str, load_id: str, what: str) -> DataFrame:
    df.write.parquet(f"{journal.rstrip('/')}/{load_id}/{what}-{uuid.uuid4().hex[:12]}")
    return _noted(df.sparkSession, journal, load_id, what)


def _append_missing(rows: DataFrame, target: TableRef | str, key: tuple[str, ...], repeated: bool) -> None:
    """Append ``rows``; of a repeated load, only those whose key the table lacks."""
    if repeated and table_exists(rows.sparkSession, target):
        there = read_table(rows.sparkSession, target, min_partitions=1).select(*key)
        rows = rows.join(there, list(key), "left_anti").select(*rows.columns)
    write_table(rows, target, mode="append")


def load_once(
    spark: SparkSession,
    lines: DataFrame,
    messages: TableRef | str,
    quarantine: TableRef | str,
    journal: str,
    load_id: str,
) -> DataFrame:
    """Validate ``lines`` and load them under ``load_id``; returns its counts by outcome.

    Accepted messages are appended to ``messages`` in that table's own columns and layout,
    rejected lines to ``quarantine`` with their reason. Both may be Parquet folders,
    catalog tables or database tables.
    """
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError("load_id may have letters, digits, '_', '-' and '.' only")
    if (counts := _noted(spark, journal, load_id, "counts")) is not None:
        return counts
    if table_exists(spark, quarantine) and not {*REJECT_KEY} <= {*read_table(spark, quarantine, min_partitions=1).columns}:
        raise ValueError(f"the quarantine table needs the columns {', '.join(REJECT_KEY)}")
    checked = _noted(spark, journal, load_id, "outcome")
    repeated = checked is not None
    if checked is None:
        stored = read_table(spark, messages) if table_exists(spark, messages) else None
        checked = validate_lines(parse_lines(lines), stored).withColumn("reject_no", F.monotonically_increasing_id())
        checked = _note(checked, journal, load_id, "outcome")
    accepted = message_records(checked.where(F.col("reject_reason").isNull())).drop("tokens")
    _append_missing(accepted.sortWithinPartitions("id"), messages, ("id",), repeated)
    rejected = checked.where(F.col("reject_reason").isNotNull()).withColumn("load_id", F.lit(load_id))
    _append_missing(rejected.select(*QUARANTINE_COLUMNS, *REJECT_KEY), quarantine, REJECT_KEY, repeated)
    return _note(checked.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines")), journal, load_id, "counts")


def load_by_month(
    spark: SparkSession, lines: DataFrame, messages: TableRef | str, quarantine: TableRef | str, journal: str
) -> None:
    """Load delivered lines in one load for each UTC month of their arrival, in order.

    An id accepted in one month counts as existing in all later ones. Lines without a time
    come last. Months already loaded are left alone, whatever has been added to them since.
    """
    month = F.trunc(utc_date("file_time"), "month")
    for row in lines.select(month.alias("month")).distinct().orderBy(F.col("month").asc_nulls_last()).collect():
        if row["month"] is None:
            name, of_month = "undated", F.col("file_time").isNull()
        else:
            # Plain bounds on the time reach the scan.
            start = datetime(row["month"].year, row["month"].month, 1, tzinfo=timezone.utc)
            end = datetime(start.year + start.month // 12, start.month % 12 + 1, 1, tzinfo=timezone.utc)
            first, after = (F.timestamp_seconds(F.lit(int(t.timestamp()))) for t in (start, end))
            name, of_month = start.strftime("%Y-%m"), (F.col("file_time") >= first) & (F.col("file_time") < after)
        load_once(spark, lines.where(of_month), messages, quarantine, journal, name)
