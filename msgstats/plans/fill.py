"""Writing computed columns back into the stored message and word tables.

The stored tables declare columns that later jobs fill: stopword counts, cleaned
token strings, keywords, word vectors and predictions in the message table;
predicted counts, stopword flags and topics in the word table. Each fill reads
the table, replaces the named columns on rows with an update (others keep their
values), writes the result to a reliable checkpoint and replaces the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstats.operators import naive_bayes, stopwords, vectors
from msgstats.operators.ids import assign_word_ids
from msgstats.operators.parse import MESSAGE_COLUMNS
from msgstats.operators.sizing import broadcast_if_small
from msgstats.operators.split import split_held_out
from msgstats.operators.stats import word_stats
from msgstats.operators.topics import word_topics
from msgstats.plans.word_table import filled_word_table, stopword_set
from msgstats.sources.tables import TableRef, checkpoint_dir, read_table, write_table


def replace_columns(base: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``base`` with ``columns`` taken from ``updates`` where ``key`` matches; column order is kept.

    ``updates`` holds each key at most once.
    """
    marked = updates.select(
        key, F.lit(True).alias("_updated"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = base.join(marked, key, "left")
    out = [
        (
            F.when(F.col("_updated"), F.col(f"_new_{c}"))
            .otherwise(F.col(c))
            .cast(base.schema[c].dataType)
            .alias(c)
            if c in columns
            else F.col(c)
        )
        for c in base.columns
    ]
    return joined.select(*out)


def fill_table(
    spark: SparkSession, target: TableRef | str, updates: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Replace ``columns`` of the stored table ``target`` from ``updates`` and overwrite it."""
    checkpoint_dir(spark)
    base = read_table(spark, target)
    merged = replace_columns(base, updates, key, columns).checkpoint()
    write_table(merged, target, mode="overwrite")
    return merged


def fill_stopword_counts(spark: SparkSession, messages: TableRef | str, stop: DataFrame) -> DataFrame:
    updates = stopwords.stopword_counts(read_table(spark, messages), stop)
    return fill_table(spark, messages, updates, "id", ["stopword_num"])


def fill_clean_tokens(spark: SparkSession, messages: TableRef | str, stop: DataFrame) -> DataFrame:
    updates = stopwords.clean_tokens(read_table(spark, messages), stop)
    return fill_table(spark, messages, updates, "id", ["split_result_clean_string", "split_result_clean_num"])


def fill_keywords(spark: SparkSession, messages: TableRef | str, stop: DataFrame) -> DataFrame:
    updates = stopwords.message_keywords(read_table(spark, messages), stop)
    return fill_table(spark, messages, updates, "id", ["keyword1", "keyword2", "keyword3"])


def fill_word_vectors(spark: SparkSession, messages: TableRef | str) -> DataFrame:
    table = read_table(spark, messages)
    ids = assign_word_ids(word_stats(table).select("word"))
    updates = vectors.message_word_vectors(table, ids)
    return fill_table(spark, messages, updates, "id", ["word_num", "word_index_string", "word_vector_string"])


def store_model(model: naive_bayes.NaiveBayesModel, target: TableRef | str, mode: str = "overwrite") -> None:
    """Store a naive Bayes model as one row per word with the priors repeated."""
    write_table(model.to_frame(), target, mode=mode)


def load_model(spark: SparkSession, source: TableRef | str) -> naive_bayes.NaiveBayesModel:
    return naive_bayes.NaiveBayesModel.from_frame(read_table(spark, source))


def fill_predictions(
    spark: SparkSession, messages: TableRef | str, model: naive_bayes.NaiveBayesModel | None = None
) -> DataFrame:
    """Score held-out rows and write predicted_label and is_spam_prob into the message table."""
    table = read_table(spark, messages)
    updates = naive_bayes.predict_spam(table, model)
    return fill_table(spark, messages, updates, "id", ["predicted_label", "is_spam_prob"])


def fill_predicted_counts(
    spark: SparkSession, messages: TableRef | str, words: TableRef | str,
    model: naive_bayes.NaiveBayesModel | None = None,
) -> DataFrame:
    """Write the held-out predicted counts of each word into the word table."""
    table = read_table(spark, messages)
    stored_words = read_table(spark, words)
    updates = naive_bayes.word_predicted_counts(
        table, stored_words.select("word"), naive_bayes.predict_spam(table, model)
    )
    return fill_table(spark, words, updates, "word", ["predicted_pos_num", "predicted_neg_num"])


def fill_word_flags(spark: SparkSession, words: TableRef | str, stop: DataFrame) -> DataFrame:
    """Write each word's stopword flag and length, and its occurrences in both classes, into the word table."""
    table = read_table(spark, words)
    flags = stopword_set(stop).withColumn("_stop", F.lit(1))
    updates = table.select("word", "true_pos_num", "true_neg_num").join(broadcast_if_small(flags), "word", "left")
    updates = updates.select(
        "word",
        F.coalesce("_stop", F.lit(0)).alias("is_stopword"),
        F.length("word").alias("word_length"),
        (F.col("true_pos_num") + F.col("true_neg_num")).alias("all_num"),
    )
    return fill_table(spark, words, updates, "word", ["is_stopword", "word_length", "all_num"])


def fill_topics(spark: SparkSession, messages: TableRef | str, words: TableRef | str, k: int = 10) -> DataFrame:
    """Write each training word's topic into the word table."""
    return fill_table(spark, words, word_topics(read_table(spark, messages), k=k), "word", ["topic"])


def fill_word_table(
    spark: SparkSession, messages: TableRef | str, words: TableRef | str, stop: DataFrame, topics: int = 10
) -> DataFrame:
    """Fill topic, stopword flag, word length and total occurrences of the stored word table in one step."""
    checkpoint_dir(spark)
    filled = filled_word_table(read_table(spark, words), read_table(spark, messages), stop, topics).checkpoint()
    write_table(filled, words, mode="overwrite")
    return filled


def fill_training_split(spark: SparkSession, messages: TableRef | str, held_out_share: float = 0.1) -> DataFrame:
    """Divide the stored messages anew and write is_train into the message table."""
    updates = split_held_out(read_table(spark, messages), held_out_share)
    return fill_table(spark, messages, updates, "id", ["is_train"])


def filled_message_table(messages: DataFrame, stop: DataFrame) -> DataFrame:
    """The message table with all its computed columns filled anew, whatever they hold.

    Held-out rows get their prediction, by a model of the training rows; every row gets
    its keywords, cleaned tokens, stopword count and word vector.
    """
    ids = assign_word_ids(word_stats(messages).select("word"))
    parts = [
        naive_bayes.predict_spam(messages),
        stopwords.message_keywords(messages, stop),
        stopwords.clean_tokens(messages, stop),
        stopwords.stopword_counts(messages, stop),
        vectors.message_word_vectors(messages, ids),
    ]
    filled = messages.drop(*[c for part in parts for c in part.columns if c != "id"])
    for part in parts:
        filled = filled.join(part, "id", "left")
    return filled.select(*[F.col(name).cast(kind).alias(name) for name, kind in MESSAGE_COLUMNS])


def fill_message_table(spark: SparkSession, messages: TableRef | str, stop: DataFrame) -> DataFrame:
    """Fill all computed columns of the stored message table in one step."""
    checkpoint_dir(spark)
    filled = filled_message_table(read_table(spark, messages), stop).checkpoint()
    write_table(filled, messages, mode="overwrite")
    return filled
