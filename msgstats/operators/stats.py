"""Word statistics over the training messages.

Occurrences are produced by a generator over the token array. ``explode_outer``
followed by a filter is used instead of ``explode``: with ``explode`` Catalyst
infers a ``size(tokens) > 0`` filter and evaluates the tokenizer twice more.
Every count below is one partial-then-final hash aggregate, so a hot word is
combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgstats.functions.text import tokenize

SPACE = " "
SPAM, HAM = 1, 0


def tokens_of(messages: DataFrame, tokens: Column | None = None) -> Column:
    """The token column to use: a given expression, else the built-in tokenizer on content."""
    return tokens if tokens is not None else tokenize("content")


def training_messages(messages: DataFrame) -> DataFrame:
    """Rows with is_train = 1; the predicate reaches the Parquet scan."""
    return messages.where(F.col("is_train") == 1)


def occurrences(
    messages: DataFrame,
    tokens: Column | None = None,
    keep: tuple[str, ...] = ("true_label",),
    drop_space: bool = True,
) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    exploded = messages.select(*keep, F.explode_outer(tokens_of(messages, tokens)).alias("word"))
    if drop_space:
        return exploded.where(F.col("word") != SPACE)
    return exploded.where(F.col("word").isNotNull())


def _class_counts(occ: DataFrame) -> DataFrame:
    return occ.groupBy("word").agg(
        F.count_if(F.col("true_label") == SPAM).alias("true_pos_num"),
        F.count_if(F.col("true_label") == HAM).alias("true_neg_num"),
    )


def ham_share(pos: Column | str, neg: Column | str) -> Column:
    """neg / (pos + neg) in double precision; NULL when both counts are 0."""
    pos = F.col(pos) if isinstance(pos, str) else pos
    neg = F.col(neg) if isinstance(neg, str) else neg
    return F.try_divide(neg.cast("double"), (pos + neg).cast("double"))


def word_stats(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Per word of the training messages: spam count, ham count and ham share.

    The single U+0020 space is not a word; other white space and punctuation are.
    Words are compared exactly. Words seen only under other or NULL labels get 0
    and 0 and a NULL share. One shuffle: the aggregate on ``word``.
    """
    counts = combine_class_counts(messages, tokens)
    return counts.withColumn("true_neg_pro", ham_share("true_pos_num", "true_neg_num"))


def combine_class_counts(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Spam and ham counts side by side for every training word except the single space."""
    occ = occurrences(training_messages(messages), tokens)
    return _class_counts(occ)


def vocabulary(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Distinct words of all training messages, the single space included."""
    occ = occurrences(training_messages(messages), tokens, keep=(), drop_space=False)
    return occ.distinct()


def class_word_counts(messages: DataFrame, label: int, tokens: Column | None = None) -> DataFrame:
    """Occurrences of each word in the training messages with ``true_label = label``."""
    of_label = training_messages(messages).where(F.col("true_label") == label)
    occ = occurrences(of_label, tokens, keep=(), drop_space=False)
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def zero_filled_counts(messages: DataFrame, label: int, tokens: Column | None = None) -> DataFrame:
    """One label's counts over the whole training vocabulary, 0 where the label lacks the word.

    The vocabulary and the counts come from one aggregate, which equals joining the
    vocabulary to the label's counts and filling 0.
    """
    occ = occurrences(training_messages(messages), tokens, drop_space=False)
    return occ.groupBy("word").agg(F.count_if(F.col("true_label") == label).alias("n"))


def word_document_frequency(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Per word, the spam and ham training messages that contain it at least once.

    Repeats are removed inside each message's array, so no extra shuffle is needed.
    """
    distinct_tokens = F.array_distinct(tokens_of(messages, tokens))
    occ = occurrences(training_messages(messages), distinct_tokens)
    return occ.groupBy("word").agg(
        F.count_if(F.col("true_label") == SPAM).alias("spam_messages"),
        F.count_if(F.col("true_label") == HAM).alias("ham_messages"),
    )


def class_exclusive_words(
    messages: DataFrame, min_count: int = 1, tokens: Column | None = None
) -> DataFrame:
    """Words found in only one class, with that class's count of at least ``min_count``."""
    if min_count < 1:
        raise ValueError("min_count must be at least 1: a word without any count is in no class")
    counts = combine_class_counts(messages, tokens)
    pos, neg = F.col("true_pos_num"), F.col("true_neg_num")
    return counts.where(
        ((pos == 0) & (neg >= min_count)) | ((neg == 0) & (pos >= min_count))
    ).select(
        "word",
        F.when(neg == 0, F.lit("spam")).otherwise(F.lit("ham")).alias("only_in"),
        F.greatest(pos, neg).alias("n"),
    )


def top_words_per_class(messages: DataFrame, k: int, tokens: Column | None = None) -> DataFrame:
    """The k most frequent words of spam and of ham, ties by code-point order of the word.

    The rank filter becomes a window group limit: each task keeps its own top k per
    label before the shuffle, so only k rows per task and label move.
    """
    if k < 1:
        raise ValueError("k must be positive")
    counts = combine_class_counts(messages, tokens)
    per_class = counts.select(
        "word",
        F.explode(
            F.array(
                F.struct(F.lit(SPAM).alias("true_label"), F.col("true_pos_num").alias("n")),
                F.struct(F.lit(HAM).alias("true_label"), F.col("true_neg_num").alias("n")),
            )
        ).alias("c"),
    ).select(F.col("c.true_label").alias("true_label"), "word", F.col("c.n").alias("n"))
    ranked = per_class.where(F.col("n") > 0).withColumn(
        "word_rank",
        F.row_number().over(
            Window.partitionBy("true_label").orderBy(F.col("n").desc(), F.col("word"))
        ),
    )
    return ranked.where(F.col("word_rank") <= k).select(
        F.col("true_label").cast("int"), F.col("word_rank").cast("int"), "word", "n"
    )


def token_count_by_label(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Token totals of the training messages per label, single spaces counted."""
    per_message = training_messages(messages).select(
        "true_label", tokens_of(messages, tokens).alias("tokens")
    )
    sized = per_message.select(
        "true_label",
        F.size("tokens").alias("n"),
        F.size(F.filter("tokens", lambda t: t != SPACE)).alias("nonspace"),
    )
    return sized.groupBy("true_label").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n").cast("bigint").alias("total_tokens"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("mean_tokens"),
        F.max("n").cast("int").alias("max_tokens"),
        F.count_if(F.col("n") == 0).alias("empty_messages"),
        F.sum("nonspace").cast("bigint").alias("nonspace_tokens"),
    )


def held_out_oov_rate(messages: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Share of held-out token occurrences whose word is in the training vocabulary, per label.

    Held-out occurrences are first counted per (word, label), so the join with the
    vocabulary sees each word once per label however hot it is.
    """
    tok = tokens_of(messages, tokens)
    vocab = occurrences(training_messages(messages), tok, keep=()).distinct()
    held = messages.where(F.col("is_train") == 0)
    per_label = held.groupBy("true_label").agg(F.count(F.lit(1)).alias("messages"))
    occ_counts = (
        occurrences(held, tok)
        .groupBy("word", "true_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = occ_counts.join(vocab.withColumn("_known", F.lit(True)), "word", "left")
    token_counts = known.groupBy("true_label").agg(
        F.sum("n").alias("tokens"),
        F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0)).alias("known_tokens"),
    )
    tc = token_counts.withColumnRenamed("true_label", "_label")
    joined = per_label.join(tc, per_label["true_label"].eqNullSafe(tc["_label"]), "left")
    tokens_col = F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint")
    known_col = F.coalesce(F.col("known_tokens"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("true_label").cast("int"),
        "messages",
        tokens_col.alias("tokens"),
        known_col.alias("known_tokens"),
        F.try_divide(known_col.cast("double"), tokens_col.cast("double")).alias("known_share"),
    )


__all__ = [
    "class_exclusive_words",
    "class_word_counts",
    "combine_class_counts",
    "ham_share",
    "held_out_oov_rate",
    "occurrences",
    "token_count_by_label",
    "tokens_of",
    "top_words_per_class",
    "training_messages",
    "vocabulary",
    "word_document_frequency",
    "word_stats",
    "zero_filled_counts",
]
