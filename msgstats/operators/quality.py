"""Constraints of a relational message and word store, checked as data-quality jobs.

Parquet and catalog tables do not enforce UNIQUE, NOT NULL, VARCHAR(100) or a
case-insensitive unique key, so these jobs report what such a store would refuse.
Repeated keys are found with partial-then-final aggregates joined back to the
rows, which stays balanced when one key holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgstats.functions.fold import fold_key
from msgstats.functions.text import decode_tokens
from msgstats.operators.stats import ham_share

MAX_WORD_LENGTH = 100  # the stored word column is VARCHAR(100)


def _repeated(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-null ``key`` occurs on two or more rows."""
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(key, F.lit(True).alias(flag))
    )
    return df.join(counts, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _failed_checks(df: DataFrame, checks: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    failed = df.select(*keep, F.filter(names, lambda x: x.isNotNull()).alias("_failed"))
    return failed.select(*keep, F.explode("_failed").alias("check_name"))


def word_key_conflicts(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Words a VARCHAR(100), case- and accent-insensitive unique key would refuse.

    One row per word and reason: 'too_long' (over 100 code points), or
    'case_accent' when another distinct word has the same fold, with that fold and
    the number of distinct words sharing it. ``words`` holds each word once.
    """
    distinct_words = words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull())
    # A fold group only holds case and accent variants of one word, so a window over
    # the fold key stays small and evaluates the fold once per word. Both reasons come
    # from this one pass, so the words are computed once.
    folded = distinct_words.withColumn("group_key", fold_key("word"))
    sized = folded.withColumn(
        "group_size", F.count(F.lit(1)).over(Window.partitionBy("group_key")).cast("int")
    )

    def reason(name: str, key: Column, size: Column) -> Column:
        return F.struct(F.lit(name).alias("reason"), key.alias("group_key"), size.alias("group_size"))

    too_long = reason("too_long", F.lit(None).cast("string"), F.lit(None).cast("int"))
    shared = reason("case_accent", F.col("group_key"), F.col("group_size"))
    reasons = F.array_compact(
        F.array(
            F.when(F.length("word") > MAX_WORD_LENGTH, too_long),
            F.when(F.col("group_size") >= 2, shared),
        )
    )
    return sized.select("word", F.inline(reasons))


def new_word_conflicts(stored_words: DataFrame, new_words: DataFrame) -> DataFrame:
    """New words that equal a stored word ignoring case and accents, but not exactly."""
    stored = stored_words.select(F.col("word").alias("stored_word")).where(
        F.col("stored_word").isNotNull()
    )
    stored = stored.withColumn("group_key", fold_key("stored_word"))
    fresh = new_words.select("word").withColumn("group_key", fold_key("word"))
    return fresh.join(stored, "group_key").where(F.col("word") != F.col("stored_word"))


def audit_message_store(messages: DataFrame) -> DataFrame:
    """Every violation of the message table's constraints and derived columns.

    One row per (row, failed check): null_id, duplicate_id, null_content,
    bad_is_train, bad_label, length_mismatch (message_length is not the code points
    of id, tab, label, tab, content) and token_count_mismatch (split_result_num is
    not the number of '///' pieces, '' counting 0).
    """
    expected_length = F.length(
        F.concat_ws("\t", F.col("id").cast("string"), F.col("true_label").cast("string"), F.col("content"))
    )
    stored = F.col("split_result_string")
    expected_pieces = F.when(stored == "", F.lit(0)).otherwise(F.size(decode_tokens(stored)))
    checks = [
        ("null_id", F.col("id").isNull()),
        ("null_content", F.col("content").isNull()),
        ("bad_is_train", ~F.coalesce(F.col("is_train").isin(0, 1), F.lit(False))),
        ("bad_label", ~F.coalesce(F.col("true_label").isin(0, 1), F.lit(False))),
        (
            "length_mismatch",
            F.col("id").isNotNull()
            & F.col("true_label").isNotNull()
            & F.col("content").isNotNull()
            & ~F.col("message_length").eqNullSafe(expected_length),
        ),
        (
            "token_count_mismatch",
            stored.isNotNull() & ~F.col("split_result_num").eqNullSafe(expected_pieces),
        ),
    ]
    # Only ids are joined to find repeated ones; whole messages are not moved.
    repeated = _repeated(messages.select("id"), "id", "_dup_id").where("_dup_id")
    repeated = repeated.select("id", F.lit("duplicate_id").alias("check_name"))
    return _failed_checks(messages, checks, ["id"]).unionByName(repeated)


def audit_word_table(words: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Every violation of the word table's constraints and its own share column.

    Checks: null_id, duplicate_id, null_word, duplicate_word, case_accent_conflict
    (another row's word has the same fold), too_long, negative_count, zero_counts
    and share_mismatch (share off by more than ``tolerance`` from neg / (pos + neg),
    or NULL while the counts are not both 0).
    """
    rows = _repeated(words, "id", "_dup_id")
    rows = _repeated(rows, "word", "_dup_word")
    rows = rows.withColumn("_fold", fold_key("word"))
    rows = _repeated(rows, "_fold", "_dup_fold")
    pos, neg, share = F.col("true_pos_num"), F.col("true_neg_num"), F.col("true_neg_pro")
    expected = ham_share(pos, neg)
    both_zero = (pos == 0) & (neg == 0)
    checks = [
        ("null_id", F.col("id").isNull()),
        ("duplicate_id", F.col("_dup_id")),
        ("null_word", F.col("word").isNull()),
        ("duplicate_word", F.col("_dup_word")),
        ("case_accent_conflict", F.col("_dup_fold")),
        ("too_long", F.length("word") > MAX_WORD_LENGTH),
        ("negative_count", (pos < 0) | (neg < 0)),
        ("zero_counts", both_zero),
        (
            "share_mismatch",
            pos.isNotNull()
            & neg.isNotNull()
            & ~both_zero
            & (share.isNull() | expected.isNull() | (F.abs(share - expected) > tolerance)),
        ),
    ]
    return _failed_checks(rows, checks, ["id", "word"])


__all__ = [
    "MAX_WORD_LENGTH",
    "audit_message_store",
    "audit_word_table",
    "new_word_conflicts",
    "word_key_conflicts",
]
