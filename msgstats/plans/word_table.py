"""The stored word table: statistics, integer ids and its declared columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstats.functions.text import decode_tokens, strip_space
from msgstats.operators.ids import assign_word_ids
from msgstats.operators.quality import new_word_conflicts
from msgstats.operators.sizing import broadcast_if_small
from msgstats.operators.stats import ham_share, word_stats
from msgstats.operators.topics import word_topics
from msgstats.sources.tables import TableRef, checkpoint_dir

# The word table: name and SQL type of its 11 columns, in stored order.
WORD_COLUMNS = (
    ("id", "bigint"),
    ("word", "string"),
    ("is_stopword", "int"),
    ("word_length", "int"),
    ("topic", "string"),
    ("true_pos_num", "bigint"),
    ("true_neg_num", "bigint"),
    ("all_num", "bigint"),
    ("true_neg_pro", "double"),
    ("predicted_pos_num", "bigint"),
    ("predicted_neg_num", "bigint"),
)

COUNT_COLUMNS = ("id", "word", "true_pos_num", "true_neg_num", "true_neg_pro")


def shape_word_table(df: DataFrame, filled: tuple[str, ...] = COUNT_COLUMNS) -> DataFrame:
    """Select the 11 word-table columns in order; columns not in ``filled`` are typed NULLs."""
    return df.select(
        *[
            (F.col(name) if name in filled else F.lit(None)).cast(sql_type).alias(name)
            for name, sql_type in WORD_COLUMNS
        ]
    )


def build_word_table(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Word statistics of the training messages with ids 1..n in code-point order of word."""
    return shape_word_table(assign_word_ids(word_stats(messages, tokens)))


def stopword_set(stopwords: DataFrame) -> DataFrame:
    """Distinct stopwords: white space stripped from both ends, empty entries dropped."""
    cleaned = stopwords.select(strip_space("word").alias("word"))
    return cleaned.where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def word_table_extended(
    messages: DataFrame, stopwords: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """The word table with is_stopword, word_length and all_num filled."""
    table = assign_word_ids(word_stats(messages, tokens))
    stop = broadcast_if_small(stopword_set(stopwords).withColumn("_stop", F.lit(1)))
    extended = table.join(stop, "word", "left").select(
        "*",
        F.coalesce(F.col("_stop"), F.lit(0)).alias("is_stopword"),
        F.length("word").alias("word_length"),
        (F.col("true_pos_num") + F.col("true_neg_num")).alias("all_num"),
    )
    return shape_word_table(
        extended, COUNT_COLUMNS + ("is_stopword", "word_length", "all_num")
    )


def merge_word_table(
    stored_words: DataFrame, messages: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Add the training messages' counts to a stored word table.

    Stored words keep their id; new words are numbered after the largest stored id
    in code-point order. The share is recomputed in double precision. The largest
    id is one scalar brought to the driver.
    """
    fresh = word_stats(messages, tokens).select(
        "word", F.col("true_pos_num").alias("_new_pos"), F.col("true_neg_num").alias("_new_neg")
    )
    old = stored_words.select(
        "id", "word", F.col("true_pos_num").alias("_old_pos"), F.col("true_neg_num").alias("_old_neg")
    )
    merged = old.join(fresh, "word", "full").select(
        "id",
        "word",
        (F.coalesce("_old_pos", F.lit(0)) + F.coalesce("_new_pos", F.lit(0))).alias("true_pos_num"),
        (F.coalesce("_old_neg", F.lit(0)) + F.coalesce("_new_neg", F.lit(0))).alias("true_neg_num"),
    )
    # Kept and new words both come from the merge: checkpointed, it tokenizes once.
    checkpoint_dir(messages.sparkSession)
    merged = merged.checkpoint()
    max_id = stored_words.agg(F.max("id")).first()[0] or 0
    kept = merged.where(F.col("id").isNotNull())
    added = assign_word_ids(merged.where(F.col("id").isNull()).drop("id"), first_id=max_id + 1)
    table = kept.unionByName(added).withColumn(
        "true_neg_pro", ham_share("true_pos_num", "true_neg_num")
    )
    return shape_word_table(table)


def merge_conflicts(stored_words: DataFrame, messages: DataFrame) -> DataFrame:
    """New words of a merge that equal a stored word ignoring case and accents."""
    fresh = word_stats(messages).select("word").join(stored_words.select("word"), "word", "left_anti")
    return new_word_conflicts(stored_words, fresh)


def word_table_with_topics(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """The word table with its topic column filled from (word, topic) rows."""
    table = assign_word_ids(word_stats(messages)).join(topics, "word", "left")
    return shape_word_table(table, COUNT_COLUMNS + ("topic",))


def filled_word_table(words: DataFrame, messages: DataFrame, stopwords: DataFrame, topics: int = 10) -> DataFrame:
    """The stored word table with topic, is_stopword, word_length and all_num filled.

    Topics are fitted on the stored tokens of every training message. Every word among
    them has one, however rare; a stored word that no training message has gets NULL.
    """
    stop = stopword_set(stopwords).withColumn("_stop", F.lit(1))
    found = word_topics(messages, k=topics, tokens=decode_tokens("split_result_string"), every_word=True)
    computed = {
        "is_stopword": F.coalesce("_stop", F.lit(0)),
        "word_length": F.length("word"),
        "all_num": F.col("true_pos_num") + F.col("true_neg_num"),
        "topic": F.col("_topic"),
    }
    joined = words.join(broadcast_if_small(stop), "word", "left").join(found.withColumnRenamed("topic", "_topic"), "word", "left")
    return joined.select(*[computed.get(name, F.col(name)).cast(kind).alias(name) for name, kind in WORD_COLUMNS])


def store_word_table(
    messages: DataFrame,
    target: TableRef | str,
    mode: str = "errorifexists",
    conflicts_target: TableRef | str | None = None,
) -> DataFrame:
    """Write the word table (failing if it exists unless ``mode="overwrite"``) and its key report.

    The report lists words over 100 characters and words equal to another ignoring
    case and accents; it goes to ``conflicts_target`` when given.
    """
    from msgstats.operators.quality import word_key_conflicts
    from msgstats.sources.tables import write_table

    table = build_word_table(messages)
    write_table(table, target, mode=mode)
    report = word_key_conflicts(table.select("word"))
    if conflicts_target is not None:
        write_table(report, conflicts_target, mode="overwrite")
    return report


def replace_word_table_with_merge(
    spark: SparkSession,
    messages: TableRef | str,
    words: TableRef | str,
    conflicts_target: TableRef | str | None = None,
) -> DataFrame:
    """Merge the training counts into the stored word table ``words`` and replace it.

    New words equal to stored ones ignoring case and accents go to
    ``conflicts_target`` when given. The merged table is checkpointed first, since a
    table cannot be overwritten while the same query reads it.
    """
    from msgstats.sources.tables import checkpoint_dir, read_table, write_table

    checkpoint_dir(spark)
    stored = read_table(spark, words)
    message_rows = read_table(spark, messages)
    merged = merge_word_table(stored, message_rows).checkpoint()
    if conflicts_target is not None:
        write_table(merge_conflicts(stored, message_rows), conflicts_target, mode="overwrite")
    write_table(merged, words, mode="overwrite")
    return merged
