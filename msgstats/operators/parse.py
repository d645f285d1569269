"""Parsing and validating delivered message lines.

A delivered line is meant as ``id<TAB>label<TAB>content``, with no header, quoting
or escaping. Lines are stripped of white space at both ends first, so a line with
empty content loses its last tab and has two fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.functions.text import encode_tokens, parse_integer, strip_space, tokenize
from msgstats.operators.joins import left_join_spreading_nulls
from msgstats.operators.sizing import broadcast_if_bounded

# Rejection reasons, in the order they are tested; a line gets the first that applies.
REJECT_REASONS = (
    "field_count",
    "null_id",
    "bad_label",
    "null_content",
    "existing_id",
    "duplicate_id",
)

# The message table: name and SQL type of its 18 columns, in stored order.
MESSAGE_COLUMNS = (
    ("id", "bigint"),
    ("is_train", "int"),
    ("true_label", "int"),
    ("message_length", "int"),
    ("predicted_label", "int"),
    ("is_spam_prob", "double"),
    ("word_num", "int"),
    ("keyword1", "string"),
    ("keyword2", "string"),
    ("keyword3", "string"),
    ("content", "string"),
    ("split_result_string", "string"),
    ("split_result_num", "int"),
    ("split_result_clean_string", "string"),
    ("split_result_clean_num", "int"),
    ("stopword_num", "int"),
    ("word_index_string", "string"),
    ("word_vector_string", "string"),
)


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add line, message_length, field_count, id, label and content to every line.

    message_length counts the code points of the stripped line, id, label and tabs
    included. Fields are not trimmed further: ' 5' is not an id. Lines without
    exactly three fields get NULL id, label and content. Every input row is kept.
    """
    stripped = lines.withColumn("line", strip_space(value_col))
    fields = F.split("line", "\t", -1)
    with_fields = stripped.withColumn("_fields", fields)
    three = F.size("_fields") == 3
    return with_fields.select(
        *lines.columns,
        "line",
        F.length("line").alias("message_length"),
        F.size("_fields").alias("field_count"),
        F.when(three, parse_integer(F.get("_fields", 0), 64)).alias("id"),
        F.when(three, parse_integer(F.get("_fields", 1), 32)).alias("label"),
        F.when(three, F.get("_fields", 2)).alias("content"),
    )


def _base_reason() -> Column:
    return (
        F.when(F.col("field_count") != 3, F.lit("field_count"))
        .when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("label").isNull(), F.lit("bad_label"))
        .when(F.col("content").isNull(), F.lit("null_content"))
    )


def _stored_hits(stored: DataFrame, batch_ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Distinct stored ids that occur among ``batch_ids``.

    The batch's ids are the broadcast build side when the batch's line count proves
    them small. The join key is wrapped in a struct, which is never NULL, so Catalyst
    infers no NOT NULL filter for the batch side; such a filter would be pushed into
    the line scan and parse every line there once more.
    """
    build = broadcast_if_bounded(batch_ids.select(F.struct("id").alias("_k")), parsed)
    probe = stored.where(F.col("id").isNotNull()).select(F.struct("id").alias("_k"))
    return probe.join(build, "_k", "left_semi").select(F.col("_k.id").alias("id")).distinct()


def validate_lines(
    parsed: DataFrame,
    stored: DataFrame | None = None,
    check_existing: bool = True,
) -> DataFrame:
    """Add ``reject_reason``: the first reason a parsed line cannot be stored, or NULL.

    ``stored`` is the message table (only its ``id`` column is read). An id on two or
    more lines that pass the first four checks flags every copy, identical repeats
    included, because a DataFrame has no first row. The result does not depend on
    row order.

    Plan: the per-id line counts are a partial-then-final aggregate, so a hot id is
    combined before the shuffle. Stored ids are matched with a semi join whose
    build side is the batch's ids, broadcast only when the batch's line count
    proves them small, so the stored table is scanned once and never shuffled for
    ordinary batches.
    """
    checked = parsed.withColumn("_base_reason", _base_reason())
    # Counting with count_if rather than filtering first keeps Catalyst from pushing
    # the parse into a filter below the scan's repartition, where it would run in
    # the scan tasks once per condition.
    per_id = (
        checked.groupBy("id")
        .agg(F.count_if(F.col("_base_reason").isNull()).alias("_valid_lines"))
        .where(F.col("_valid_lines") > 0)
    )
    if stored is not None and check_existing:
        hits = _stored_hits(stored, per_id.select("id"), parsed).withColumn("_in_store", F.lit(True))
        per_id = per_id.join(hits, "id", "left")
    else:
        per_id = per_id.withColumn("_in_store", F.lit(None).cast("boolean"))
    joined = left_join_spreading_nulls(checked, per_id, "id", "id")
    reason = F.coalesce(
        F.col("_base_reason"),
        F.when(F.col("_in_store"), F.lit("existing_id")),
        F.when(F.col("_valid_lines") >= 2, F.lit("duplicate_id")),
    )
    return joined.withColumn("reject_reason", reason).drop(
        "_base_reason", "_valid_lines", "_in_store"
    )


def message_records(
    accepted: DataFrame,
    tokens: Column | None = None,
    is_train: int = 1,
) -> DataFrame:
    """Shape accepted lines as message table rows plus their ``tokens`` array.

    split_result_string joins the tokens with '///'; split_result_num counts all of
    them, single spaces included. The eleven columns the loader does not compute are
    typed NULLs.
    """
    with_tokens = accepted.withColumn(
        "tokens", tokens if tokens is not None else tokenize("content")
    )
    computed = {
        "id": F.col("id").cast("bigint"),
        "is_train": F.lit(is_train).cast("int"),
        "true_label": F.col("label").cast("int"),
        "message_length": F.col("message_length").cast("int"),
        "content": F.col("content"),
        "split_result_string": encode_tokens("tokens"),
        "split_result_num": F.size("tokens").cast("int"),
    }
    columns = [
        computed.get(name, F.lit(None).cast(sql_type)).alias(name)
        for name, sql_type in MESSAGE_COLUMNS
    ]
    return with_tokens.select(*columns, "tokens")



def validate_files(parsed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add ``reject_reason`` when files are loaded one after another.

    A file is all lines sharing ``file_name``; files are taken in order of
    (file_time, file_name). Each file is validated against ``known`` (the stored
    ids) plus every id accepted from an earlier file, and an id repeated on valid
    lines of one file rejects all of them.

    That sequence reduces to one rule per id, so no file-by-file loop is needed:
    the id is accepted in the first file, in order, where it occurs on exactly one
    valid line (unless it is already known). Its lines in earlier files are
    ``duplicate_id`` (each such file has it twice or more) and its lines in later
    files are ``existing_id``. Counts are taken per (id, file) and then per id, both
    partial-then-final aggregates, so neither a hot id nor a large file lands in
    one task.
    """
    file_key = F.struct("file_time", "file_name")
    checked = parsed.withColumn("_base_reason", _base_reason()).withColumn("_file", file_key)
    per_file = (
        checked.groupBy("id", "_file")
        .agg(F.count_if(F.col("_base_reason").isNull()).alias("_n"))
        .where(F.col("_n") > 0)
    )
    per_id = per_file.groupBy("id").agg(
        F.min(F.when(F.col("_n") == 1, F.col("_file"))).alias("_accept_file")
    )
    if known is not None:
        hits = _stored_hits(known, per_id.select("id"), parsed).withColumn("_in_store", F.lit(True))
        per_id = per_id.join(hits, "id", "left")
    else:
        per_id = per_id.withColumn("_in_store", F.lit(None).cast("boolean"))
    joined = left_join_spreading_nulls(checked, per_id, "id", "id")
    accept = F.col("_accept_file")
    reason = (
        F.when(F.col("_base_reason").isNotNull(), F.col("_base_reason"))
        .when(F.col("_in_store"), F.lit("existing_id"))
        .when(accept.isNotNull() & (F.col("_file") > accept), F.lit("existing_id"))
        .when(accept.isNotNull() & (F.col("_file") == accept), F.lit(None).cast("string"))
        .otherwise(F.lit("duplicate_id"))
    )
    return joined.withColumn("reject_reason", reason).drop(
        "_base_reason", "_file", "_accept_file", "_in_store"
    )
