"""Stopword counts, cleaned token strings and TF-IDF keywords for the message table.

Stopword membership is tested inside each message's token array with an IN-set
(a hash set compiled into the plan) when the cleaned stopword list is small,
which needs no shuffle; a larger list is joined as a table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.functions.text import TOKEN_SEPARATOR, is_blank
from msgstats.operators.sizing import broadcast_if_small
from msgstats.operators.stats import tokens_of
from msgstats.plans.word_table import stopword_set
from msgstats.sources.tables import checkpoint_dir

# Largest stopword list compiled into the plan as a hash set.
MAX_INLINE_STOPWORDS = 100_000


def inline_stopwords(stopwords: DataFrame, limit: int = MAX_INLINE_STOPWORDS) -> list[str] | None:
    """The cleaned stopword list as Python strings, or None when it has more than ``limit`` entries."""
    rows = stopword_set(stopwords).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r["word"] for r in rows]


def _is_stop(token: Column, stops: list[str]) -> Column:
    return token.isin(*stops) if stops else F.lit(False)


def _per_token_join(
    messages: DataFrame, stopwords: DataFrame, tokens: Column | None
) -> DataFrame:
    """Token occurrences with their position and a stopword flag, joined as a table."""
    occ = messages.select(
        "id", F.posexplode_outer(tokens_of(messages, tokens)).alias("pos", "word")
    ).where(F.col("word").isNotNull())
    stop = broadcast_if_small(stopword_set(stopwords).withColumn("_stop", F.lit(True)))
    return occ.join(stop, "word", "left").withColumn("_stop", F.coalesce("_stop", F.lit(False)))


def stopword_counts(
    messages: DataFrame, stopwords: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """stopword_num per message: token occurrences that are stopwords; NULL for NULL content."""
    toks = tokens_of(messages, tokens)
    stops = inline_stopwords(stopwords)
    if stops is not None:
        n = F.size(F.filter(toks, lambda t: _is_stop(t, stops)))
        return messages.select("id", n.cast("int").alias("stopword_num"))
    counts = _per_token_join(messages, stopwords, tokens).groupBy("id").agg(
        F.count_if("_stop").cast("int").alias("_n")
    )
    base = messages.select("id", F.col("content").isNull().alias("_null"))
    return base.join(counts, "id", "left").select(
        "id", F.when(~F.col("_null"), F.coalesce("_n", F.lit(0))).cast("int").alias("stopword_num")
    )


def clean_tokens(messages: DataFrame, stopwords: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Tokens without stopwords and white space, joined with '///', and their count."""
    toks = tokens_of(messages, tokens)
    stops = inline_stopwords(stopwords)
    if stops is not None:
        cleaned = messages.select(
            "id", F.filter(toks, lambda t: ~_is_stop(t, stops) & ~is_blank(t)).alias("_clean")
        )
    else:
        kept = _per_token_join(messages, stopwords, tokens).where(~F.col("_stop") & ~is_blank("word"))
        gathered = kept.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_c"))
        base = messages.select("id", F.col("content").isNull().alias("_null"))
        cleaned = base.join(gathered, "id", "left").select(
            "id",
            F.when(
                ~F.col("_null"),
                F.coalesce(F.transform("_c", lambda x: x["word"]), F.array().cast("array<string>")),
            ).alias("_clean"),
        )
    return cleaned.select(
        "id",
        F.array_join("_clean", TOKEN_SEPARATOR).alias("split_result_clean_string"),
        F.size("_clean").cast("int").alias("split_result_clean_num"),
    )


def message_keywords(
    messages: DataFrame, stopwords: DataFrame, tokens: Column | None = None, top: int = 3
) -> DataFrame:
    """keyword1..3: each message's distinct candidate words by descending TF-IDF.

    Candidates contain a letter or decimal digit and are not stopwords.
    score = tf * ln(N / df) with N the number of messages; ties go to the smaller
    word in code-point order. Plan: term counts per (message, word), checkpointed because
    two steps read them and texts should be tokenized once; document
    frequencies per word (partial-then-final aggregate), one join on word, and the
    top words gathered per message (bounded by the message's own length).
    """
    total = messages.count()
    stops = stopword_set(stopwords).withColumn("_stop", F.lit(True))
    occ = messages.select("id", F.explode_outer(tokens_of(messages, tokens)).alias("word")).where(
        F.col("word").rlike(r"[\p{L}\p{Nd}]")
    )
    occ = occ.join(broadcast_if_small(stops), "word", "left_anti")
    checkpoint_dir(messages.sparkSession)
    tf = occ.groupBy("id", "word").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "word").select(
        "id", "word", (F.col("tf") * F.log(F.lit(float(total)) / F.col("df"))).alias("score")
    )
    ranked = scored.groupBy("id").agg(
        F.slice(
            F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("neg"), F.col("word")))), 1, top
        ).alias("_top")
    )
    base = messages.select("id")
    joined = base.join(ranked, "id", "left")
    return joined.select(
        "id", *[F.get("_top", i)["word"].alias(f"keyword{i + 1}") for i in range(top)]
    )
