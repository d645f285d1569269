"""Token arrays per message and the stored '///' token string.

The stored format joins tokens with '///' without escaping, so tokens that contain
'/' can come back altered. The native ``tokens`` array is the source of truth; the
string is kept for interchange with stores that lack array columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.functions.text import decode_tokens, encode_tokens
from msgstats.operators.stats import tokens_of, training_messages, word_stats


def tokenize_messages(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """id, the ordered token array and its length (single spaces included)."""
    tokenized = messages.select("id", tokens_of(messages, tokens).alias("tokens"))
    return tokenized.withColumn("token_count", F.size("tokens").cast("int"))


def word_occurrences(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """One row per token occurrence with its 0-based position, label and training flag."""
    exploded = messages.select(
        "id",
        "is_train",
        "true_label",
        F.posexplode_outer(tokens_of(messages, tokens)).alias("token_position", "word"),
    )
    return exploded.where(F.col("word").isNotNull()).withColumn(
        "token_position", F.col("token_position").cast("int")
    )


def stored_token_round_trip(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Encode tokens as '///' strings, decode them, and flag messages that do not survive."""
    tokenized = messages.select("id", tokens_of(messages, tokens).alias("_tokens"))
    encoded = tokenized.withColumn("encoded", encode_tokens("_tokens"))
    decoded = encoded.withColumn("decoded", decode_tokens("encoded"))
    return decoded.select(
        "id", "encoded", "decoded", F.col("decoded").eqNullSafe(F.col("_tokens")).alias("survives")
    )


def stored_token_mismatch(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Messages whose stored token string differs from a fresh tokenization of content.

    The stored string is decoded by splitting at every '///' ('' gives one empty
    token, NULL none). ``first_difference`` is the first 0-based position where the
    arrays differ, or the shorter length when one is a prefix of the other.
    """
    stored = F.coalesce(decode_tokens("split_result_string"), F.array().cast("array<string>"))
    fresh = F.coalesce(tokens_of(messages, tokens), F.array().cast("array<string>"))
    both = messages.select("id", stored.alias("_stored"), fresh.alias("_fresh"))
    same = F.zip_with("_stored", "_fresh", lambda a, b: a.eqNullSafe(b))
    compared = both.select(
        "id",
        F.size("_stored").cast("int").alias("stored_count"),
        F.size("_fresh").cast("int").alias("fresh_count"),
        (F.array_position(same, False) - 1).cast("int").alias("first_difference"),
    )
    return compared.where(F.col("first_difference") >= 0)


def word_stats_from_stored_tokens(messages: DataFrame) -> DataFrame:
    """Word statistics from the stored '///' strings instead of tokenizing content again."""
    return word_stats(messages, decode_tokens("split_result_string"))


def training_export(messages: DataFrame) -> DataFrame:
    """The training messages in the export layout: id, label and stored token string."""
    return training_messages(messages).select("id", "true_label", "split_result_string")
