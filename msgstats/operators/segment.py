"""Segmenting unspaced Han text: a lexicon table, or a segmenter function the caller supplies.

Lexicon segmentation is forward maximum matching. Content is cut into maximal Han
runs, maximal runs of non-Han letters, marks and digits, and single other
characters. Each Han run is walked left to right; at each position the longest
lexicon word of at most ``max_word_len`` characters that starts there is taken,
else one character.

As a Spark job: built-in expressions cut the text into pieces; a small Arrow-batched
helper walks the Han runs, in time proportional to their length. Tasks hold the
lexicon if it has at most MAX_HELD_WORDS words of bounded length. A larger one is
joined as a table, which gives every text the words it contains. Work is done once
per distinct text, so bulk copies of one message cost one segmentation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from msgstats.functions.shipping import ensure_importable
from msgstats.functions.text import HAN_PIECE_PATTERN, strip_space, tokenize
from msgstats.operators.joins import left_join_spreading_nulls
from msgstats.operators.sizing import broadcast_if_small

_HAN_START = r"\A\p{IsHan}"
_ALL_HAN = r"\A\p{IsHan}+\z"
#: Words of at most max_word_len characters that every task may hold.
MAX_HELD_WORDS = 500_000


def lexicon_words(lexicon: DataFrame, max_word_len: int | None = None) -> DataFrame:
    """Distinct lexicon words, white space stripped, NULL and empty entries dropped.

    With ``max_word_len`` only words that can match inside a Han run are kept:
    all-Han words of 2..max_word_len characters.
    """
    words = lexicon.select(strip_space("word").alias("word")).where(
        F.col("word").isNotNull() & (F.col("word") != "")
    )
    if max_word_len is not None:
        words = words.where(
            (F.length("word") >= 2)
            & (F.length("word") <= max_word_len)
            & F.col("word").rlike(_ALL_HAN)
        )
    return words.distinct()


def _longest_matches(words: set[str], max_word_len: int) -> Callable[[str], list[str]]:
    """A walk over one Han run that takes the longest word at each position, else one character."""

    def walk(run: str) -> list[str]:
        tokens, at, end = [], 0, len(run)
        while at < end:
            size = min(max_word_len, end - at)
            while size > 1 and run[at : at + size] not in words:
                size -= 1
            tokens.append(run[at : at + size])
            at += size
        return tokens

    return walk


def _segment_with_list(texts: DataFrame, words: list[str], max_word_len: int) -> DataFrame:
    """Segment texts with a lexicon small enough for every task to hold."""
    ensure_importable(texts.sparkSession)
    lexicon = texts.sparkSession.sparkContext.broadcast(set(words))

    @F.pandas_udf(ArrayType(ArrayType(StringType())))
    def split_runs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        walk = _longest_matches(lexicon.value, max_word_len)
        for runs in batches:
            yield runs.map(lambda own: [walk(run) for run in own])

    # Only the Han runs go to Python; everything between them is cut by built-in expressions.
    pieces = F.regexp_extract_all("_text", F.lit(HAN_PIECE_PATTERN), 0)
    cut = texts.select("_text", pieces.alias("_pieces")).withColumn(
        "_runs", split_runs(F.filter("_pieces", lambda p: p.rlike(_HAN_START)))
    )
    return cut.select("_text", _put_back("_pieces", "_runs").alias("tokens"))


def _put_back(pieces: str, runs: str) -> Column:
    """The pieces in order with each Han run replaced by its tokens."""
    # A run's number is the count of Han runs up to it; sorting by place merges both lists.
    places = F.transform(pieces, lambda p, i: F.struct(i.alias("i"), p.rlike(_HAN_START).alias("han"), p.alias("p")))
    han = F.filter(places, lambda x: x["han"])
    split = F.zip_with(han, runs, lambda x, tokens: F.struct(x["i"].alias("i"), tokens.alias("t")))
    other = F.transform(
        F.filter(places, lambda x: ~x["han"]), lambda x: F.struct(x["i"].alias("i"), F.array(x["p"]).alias("t"))
    )
    return F.flatten(F.transform(F.array_sort(F.concat(split, other)), lambda x: x["t"]))


def _segment_with_table(texts: DataFrame, words: DataFrame, max_word_len: int) -> DataFrame:
    """Segment texts with a lexicon of any size, joined as a table.

    Every distinct substring of a Han run that could be a word is looked up once per
    text; the text then walks its runs with the words it was found to contain.
    """
    ensure_importable(texts.sparkSession)
    runs = F.regexp_extract_all("_text", F.lit(r"\p{IsHan}{2,}"), 0)
    parts = F.flatten(
        F.transform(
            runs,
            lambda run: F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.length(run) - 1),
                    lambda i: F.transform(
                        F.sequence(F.lit(2), F.greatest(F.least(F.lit(max_word_len), F.length(run) - i + 1), F.lit(2))),
                        lambda size: run.substr(i, size),
                    ),
                )
            ),
        )
    )
    keyed = texts.withColumn("_key", F.sha2("_text", 256))
    found = keyed.select("_key", F.explode(F.array_distinct(parts)).alias("word")).join(words, "word", "left_semi")
    own = found.groupBy("_key").agg(F.collect_list("word").alias("_words"))

    @F.pandas_udf(ArrayType(ArrayType(StringType())))
    def split_runs(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for all_runs, all_words in batches:
            yield pd.Series(
                [
                    [_longest_matches(known, max_word_len)(run) for run in own]
                    for own, known in zip(all_runs, (set(w) if w is not None else set() for w in all_words), strict=True)
                ],
                dtype=object,
            )

    pieces = F.regexp_extract_all("_text", F.lit(HAN_PIECE_PATTERN), 0)
    cut = keyed.join(own, "_key", "left").withColumn("_pieces", pieces)
    cut = cut.withColumn("_runs", split_runs(F.filter("_pieces", lambda p: p.rlike(_HAN_START)), "_words"))
    return cut.select("_text", _put_back("_pieces", "_runs").alias("tokens"))


def segment_texts(texts: DataFrame, lexicon: DataFrame, max_word_len: int) -> DataFrame:
    """Segment distinct texts: ``texts`` has one column ``_text`` holding each text once."""
    if max_word_len < 2:
        return texts.select("_text", tokenize("_text").alias("tokens"))
    words = lexicon_words(lexicon, max_word_len)
    some = words.limit(MAX_HELD_WORDS + 1).collect()
    if len(some) <= MAX_HELD_WORDS:
        return _segment_with_list(texts, [r["word"] for r in some], max_word_len)
    return _segment_with_table(texts, words, max_word_len)


def segment_with_lexicon(
    df: DataFrame,
    lexicon: DataFrame,
    max_word_len: int,
    text_col: str = "content",
    out_col: str = "tokens",
) -> DataFrame:
    """Add ``out_col``: the text segmented with the lexicon table (forward maximum matching).

    Tokens keep text order and concatenate to the text; '' gives [] and NULL gives
    NULL. Rows are joined back to their text's tokens, so identical texts share one
    segmentation; a very frequent text is split across tasks by adaptive skew-join
    handling.
    """
    if max_word_len < 1:
        raise ValueError("max_word_len must be positive")
    texts = df.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    segmented = segment_texts(texts, lexicon, max_word_len).withColumnRenamed("tokens", out_col)
    return left_join_spreading_nulls(df, segmented, text_col, "_text")


def split_at_spaces() -> Callable[[str], list[str]]:
    """A simple segmenter factory: split at every single U+0020 space."""
    return lambda text: text.split(" ")


def tokenize_with(
    df: DataFrame,
    factory: Callable[[], Callable[[str], list[str]]],
    text_col: str = "content",
    out_col: str = "tokens",
) -> DataFrame:
    """Add ``out_col``: a caller-supplied segmenter applied to every text on the executors.

    ``factory()`` builds the segmenter (loading a dictionary, say) once per task;
    texts then reach it in Arrow batches. NULL text gives NULL tokens. The result
    equals applying the segmenter to each text on its own.
    """
    ensure_importable(df.sparkSession)

    @F.pandas_udf(ArrayType(StringType()))
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        segmenter = factory()
        for texts in batches:
            yield texts.map(lambda t: list(segmenter(t)), na_action="ignore")

    return df.withColumn(out_col, segment(F.col(text_col)))


def lexicon_coverage(segmented: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Han characters per label, how many fall inside multi-character words, and how many words.

    ``segmented`` holds true_label, content and the lexicon tokens.
    """
    multi = F.filter(tokens_col, lambda t: t.rlike(_HAN_START) & (F.length(t) >= 2))
    per_message = segmented.select(
        "true_label",
        F.length(F.regexp_replace("content", r"\P{IsHan}", "")).alias("han"),
        F.aggregate(multi, F.lit(0), lambda acc, t: acc + F.length(t)).alias("covered"),
        F.size(multi).alias("words"),
    )
    grouped = per_message.groupBy("true_label").agg(
        F.sum("han").cast("bigint").alias("han_chars"),
        F.sum("covered").cast("bigint").alias("covered_chars"),
        F.sum("words").cast("bigint").alias("words"),
    )
    return grouped.select(
        F.col("true_label").cast("int"),
        "han_chars",
        "covered_chars",
        F.try_divide(
            F.col("covered_chars").cast("double"), F.col("han_chars").cast("double")
        ).alias("coverage"),
        "words",
    )


def lexicon_candidates(messages: DataFrame, lexicon: DataFrame, min_count: int = 2) -> DataFrame:
    """Adjacent Han character pairs not in the lexicon that occur at least ``min_count`` times.

    Pairs are counted per (bigram, message) first, so a frequent pair is spread
    over tasks by message before the per-bigram total; the lexicon is applied to
    the aggregated bigrams.
    """
    runs = messages.select(
        "id",
        "true_label",
        F.explode_outer(F.regexp_extract_all("content", F.lit(r"\p{IsHan}{2,}"), 0)).alias("run"),
    )
    pairs = runs.where(F.col("run").isNotNull()).select(
        "id", "true_label", "run", F.explode(F.sequence(F.lit(0), F.length("run") - 2)).alias("i")
    ).select("id", "true_label", F.col("run").substr(F.col("i") + 1, F.lit(2)).alias("bigram"))
    per_message = pairs.groupBy("bigram", "id", "true_label").agg(F.count(F.lit(1)).alias("n"))
    totals = per_message.groupBy("bigram").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("true_label") == 1, F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("spam_occurrences"),
    ).where(F.col("occurrences") >= min_count)
    known = lexicon.select(strip_space("word").alias("bigram")).where(F.col("bigram").isNotNull())
    return totals.join(broadcast_if_small(known.distinct()), "bigram", "left_anti")
