"""Where tables live: Parquet folders, catalog tables or relational tables over JDBC.

A ``TableRef`` names a table in one of these forms, also accepted as text on the
command line:

* ``parquet:/path/to/folder`` (or a bare path): a Parquet folder or file;
* ``catalog:db.table``: a table in the session catalog;
* ``published:/path/to/folder``: the latest whole version of statistics that a stream
  publishes, for reading only;
* ``jdbc:<url>#<table>``: a table in a relational database reached over JDBC;
  ``jdbc:<url>#<table>@<column>`` is read in parallel, in ranges of that numeric column,
  and ``...@<column>/<n>`` in n ranges.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: Input splits whose line counts are broadcast when raw files are read.
MAX_BROADCAST_SPLITS = 1_000_000
#: Between a table's name and a version of it, before and after the version has been replaced.
NEW, BEFORE = "__new_", "__before_"
#: Set on a catalog table whose partitions have been moved but not yet listed anew.
MOVED = "partitions.moved"


@dataclass(frozen=True)
class TableRef:
    kind: str
    location: str
    url: str | None = None
    options: dict = field(default_factory=dict)
    partition_column: str | None = None
    partitions: int | None = None

    @classmethod
    def parse(cls, text: str) -> TableRef:
        if text.startswith("catalog:"):
            return cls("catalog", text[len("catalog:"):])
        if text.startswith("jdbc:"):
            url, _, table = text.rpartition("#")
            if not table or not url:
                raise ValueError(f"expected jdbc:<url>#<table>, got {text!r}")
            table, _, ranges = table.partition("@")
            column, _, parts = ranges.partition("/")
            return cls("jdbc", table, url=url, partition_column=column or None, partitions=int(parts) if parts else None)
        if text.startswith("published:"):
            return cls("published", text[len("published:"):])
        if text.startswith("parquet:"):
            return cls("parquet", text[len("parquet:"):])
        return cls("parquet", text)

    @classmethod
    def of(cls, ref: TableRef | str) -> TableRef:
        return ref if isinstance(ref, TableRef) else cls.parse(ref)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a scan at least ``min_partitions`` partitions (default: the cluster's parallelism).

    A file written as one row group is read by one task; spreading it lets every
    core tokenize. Inputs that already have enough splits are returned unchanged,
    so large inputs pay no extra shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(
    spark: SparkSession,
    ref: TableRef | str,
    min_partitions: int | None = None,
    jdbc_partition_column: str | None = None,
    jdbc_partitions: int | None = None,
) -> DataFrame:
    """Read a table; filters and column selections applied later reach the scan.

    A JDBC table read with ``jdbc_partition_column`` (by default the column that ``ref``
    names) is split into ``jdbc_partitions`` range queries between the column's least and
    greatest value, which one small aggregate query on the database finds first.
    """
    ref = TableRef.of(ref)
    column = jdbc_partition_column or ref.partition_column
    if ref.kind == "jdbc" and column:
        return _read_jdbc_partitioned(spark, ref, column, jdbc_partitions or ref.partitions)
    finish_replacement(spark, ref)
    if ref.kind == "published":
        from msgstats.sources.versions import published

        df = published(spark, ref.location)
    elif ref.kind == "parquet":
        df = spark.read.parquet(ref.location)
    elif ref.kind == "catalog":
        df = spark.table(ref.location)
    elif ref.kind == "jdbc":
        reader = spark.read.format("jdbc").option("url", ref.url).option("dbtable", ref.location)
        for key, value in ref.options.items():
            reader = reader.option(key, value)
        df = reader.load()
    else:
        raise ValueError(f"unknown table kind {ref.kind!r}")
    if ref.kind == "jdbc":
        return df
    return spread(df, min_partitions)


def _read_jdbc_partitioned(
    spark: SparkSession, ref: TableRef, column: str, partitions: int | None
) -> DataFrame:
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {ref.location}) bounds"
    options = dict(ref.options)
    bounds = spark.read.jdbc(ref.url, bounds_query, properties=options).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(ref.url, ref.location, properties=options)
    return spark.read.jdbc(
        ref.url,
        ref.location,
        column=column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions or spark.sparkContext.defaultParallelism,
        properties=options,
    )


#: How databases say that a table is missing: SQL states, and words for drivers that set none.
_MISSING_STATES = ("42S02", "42P01", "42X05", "42S04")
_MISSING_WORDS = ("doesn't exist", "does not exist", "not found", "no such table", "ora-00942", "invalid object name")


def table_exists(spark: SparkSession, ref: TableRef | str) -> bool:
    """Whether the table exists; a Parquet folder without data files counts as absent.

    Any other failure (no permission, no connection, damaged files) is raised: a table
    that cannot be read must not pass for one that is not there.
    """
    ref = TableRef.of(ref)
    if ref.kind == "catalog":
        finish_replacement(spark, ref)
        return spark.catalog.tableExists(ref.location)
    return existing_table(spark, ref) is not None


def existing_table(spark: SparkSession, ref: TableRef | str) -> DataFrame | None:
    """The table, looked up once, or None if it does not exist (see ``table_exists``)."""
    ref = TableRef.of(ref)
    if ref.kind == "catalog" and not table_exists(spark, ref):
        return None
    try:
        table = read_table(spark, ref, min_partitions=1)
        table.schema
        return table
    except AnalysisException as error:
        if ref.kind == "parquet" and error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        if ref.kind == "jdbc" and _says_missing(error):
            return None
        raise
    except Exception as error:
        if ref.kind == "jdbc" and _says_missing(error):
            return None
        raise


def _says_missing(error: Exception) -> bool:
    cause = getattr(error, "java_exception", None)
    state = cause.getSQLState() if cause is not None and hasattr(cause, "getSQLState") else None
    text = str(error).lower()
    return state in _MISSING_STATES or any(words in text for words in _MISSING_WORDS)


def _catalog_partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def partition_columns(spark: SparkSession, ref: TableRef | str, table: DataFrame | None = None) -> list[str]:
    """The columns an existing table is laid out by, outermost first. ``table`` is the table if it has been read."""
    ref = TableRef.of(ref)
    if ref.kind == "catalog":
        return _catalog_partition_columns(spark, ref.location)
    if ref.kind != "parquet":
        return []
    columns: list[str] = []
    for folder in reversed(next(iter((table or spark.read.parquet(ref.location)).inputFiles()), "").split("/")[:-1]):
        name, equals, _ = folder.partition("=")
        if not equals:
            break
        columns.insert(0, name)
    return columns


def in_columns_of(df: DataFrame, target: DataFrame) -> DataFrame:
    """``df`` in exactly the columns of ``target``: others are left out, missing ones are NULL."""
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )


def write_table(
    df: DataFrame,
    ref: TableRef | str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` with an explicit save mode; JDBC tables get no array columns.

    An existing table keeps its layout. Rows are appended in the table's own columns.
    Overwriting writes the new version beside the old one and then swaps their names, so
    a failed write leaves the table as it was. If the swap itself is interrupted, the next
    read or write through this module finishes it. The old version stays under the table's
    name with ``__before_<id>`` until its owner drops it. A database replaces its tables
    by its own rules.
    """
    ref, spark = TableRef.of(ref), df.sparkSession
    if ref.kind == "published":
        raise ValueError("published statistics are written by their stream only")
    if ref.kind == "jdbc":
        plain = [f.name for f in df.schema.fields if f.dataType.typeName() != "array"]
        writer = df.select(*plain).write.mode(mode).format("jdbc")
        writer = writer.option("url", ref.url).option("dbtable", ref.location)
        writer = writer.option("batchsize", ref.options.get("batchsize", "10000"))
        for key, value in ref.options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    there = existing_table(spark, ref) if mode in ("append", "overwrite") else None
    if there is not None:
        partition_by = partition_columns(spark, ref, there)
        if mode == "append":
            df = in_columns_of(df, there)
        else:
            name, version = ref.location.rstrip("/"), uuid.uuid4().hex[:12]
            _save(df, replace(ref, location=f"{name}{NEW}{version}"), "errorifexists", partition_by)
            _rename(spark, ref, f"{name}{BEFORE}{version}")
            finish_replacement(spark, ref)
            return
    _save(df, ref, mode, partition_by)


def _save(df: DataFrame, ref: TableRef, mode: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if ref.kind == "catalog":
        database = ref.location.rpartition(".")[0]
        if database:
            df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        writer.format("parquet").saveAsTable(ref.location)
    else:
        writer.parquet(ref.location)


def _rename(spark: SparkSession, ref: TableRef, name: str) -> None:
    if ref.kind == "catalog":
        if partition_columns(spark, ref):
            spark.sql(f"ALTER TABLE {ref.location} SET TBLPROPERTIES ('{MOVED}' = 'true')")
        spark.sql(f"ALTER TABLE {ref.location} RENAME TO {name}")
        _find_moved_partitions(spark, name)
        return
    store, path = store_and_path(spark, ref.location)
    if not store.rename(path, spark._jvm.org.apache.hadoop.fs.Path(name)):
        raise OSError(f"could not rename {ref.location} to {name}")
    spark.catalog.refreshByPath(ref.location)


def store_and_path(spark: SparkSession, location: str):
    """The Hadoop file system and path of a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _find_moved_partitions(spark: SparkSession, name: str) -> None:
    """After a renaming the catalog still has the partitions' former folders; list the new ones."""
    if any(row["key"] == MOVED for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ('{MOVED}')")


def finish_replacement(spark: SparkSession, ref: TableRef | str) -> None:
    """Complete the replacement of a table that has been put aside but not yet replaced.

    The old version is only put aside once the new one is whole. So if the table is
    missing and both versions are there, the new one takes its name.
    """
    ref = TableRef.of(ref)
    name = ref.location.rstrip("/")
    if ref.kind == "catalog":
        if spark.catalog.tableExists(name):
            if _catalog_partition_columns(spark, name):
                _find_moved_partitions(spark, name)
            return
        database, _, table = name.rpartition(".")
        if database and not spark.catalog.databaseExists(database):
            return
        where = f" IN {database}" if database else ""
        aside = [row["tableName"] for row in spark.sql(f"SHOW TABLES{where} LIKE '{table}{BEFORE}*'").collect()]
        versions = [version for old in aside if spark.catalog.tableExists(f"{name}{NEW}{(version := old.rpartition('_')[2])}")]
    elif ref.kind == "parquet":
        store, path = store_and_path(spark, name)
        if any(c in name for c in "*?[{") or store.exists(path):
            return
        aside = store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{name}{BEFORE}*")) or []
        versions = [version for old in aside if store.exists(store_and_path(spark, f"{name}{NEW}{(version := old.getPath().getName().rpartition('_')[2])}")[1])]
    else:
        return
    for version in versions[:1]:
        _rename(spark, replace(ref, location=f"{name}{NEW}{version}"), name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage write there, so that a lost executor cannot make a
    recomputed stage disagree with one that already finished.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # In local mode every task runs on this machine, so a private folder is shared.
        configured = tempfile.mkdtemp(prefix="msgstats-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read delivered text files as raw lines: file_name, line_no, file_time, value.

    No quote, header or escape handling: the value is the line as delivered, without
    its terminator. Files may be split across tasks; a line's number is its position
    within the split plus the lines of the file's earlier splits. The per-split table is
    broadcast unless there are more than MAX_BROADCAST_SPLITS of them.
    """
    raw = (
        spark.read.option("lineSep", line_sep)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.monotonically_increasing_id().alias("row_key"),
        )
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.min("row_key").alias("first_key"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "file_name",
        "block_start",
        "first_key",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset"),
    )
    # A file gives one split, and one more for each further partition it is cut into.
    bound = len(raw.inputFiles()) + raw.rdd.getNumPartitions()
    splits = F.broadcast(splits) if bound <= MAX_BROADCAST_SPLITS else splits
    return raw.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_key") - F.col("first_key") + F.col("offset") + 1).alias("line_no"),
        "file_time",
        "value",
    )
