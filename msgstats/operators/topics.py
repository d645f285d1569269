"""Topic of each word, from groups of training messages that use similar words.

A mixture of word distributions is fitted to all training messages: each message
belongs to the topic under whose word frequencies it is most likely, and each
topic's frequencies are those of its messages, in turn until little changes.

Every task holds the topics' word frequencies if there are at most ``HELD_WORDS`` words.
Messages then stay where they are, as arrays of word numbers, and a round only sends how
often each word occurs in each topic. With more words, both steps are joins and aggregates
over (message, word) counts, and the Spark driver sees one row of topic totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.functions.shipping import ensure_importable
from msgstats.operators.sizing import broadcast_if_small
from msgstats.operators.stats import tokens_of, training_messages
from msgstats.sources.scratch import stored
from msgstats.sources.tables import checkpoint_dir

#: Added to every word's count in every topic.
SMOOTHING = 0.1
#: Most words whose frequencies every task holds.
HELD_WORDS = 200_000


def word_topics(
    messages: DataFrame,
    k: int = 10,
    max_iter: int = 20,
    seed: int = 7,
    tokens: Column | None = None,
    every_word: bool = False,
) -> DataFrame:
    """(word, topic) for every training word with a letter or digit, topic named 'topic_<n>'.

    With ``every_word``, punctuation and white space get topics too.

    A word's topic is the one in which it is most frequent. Iteration ends after
    ``max_iter`` rounds or when the messages' likelihood grows by less than 0.01%.
    """
    checkpoint_dir(messages.sparkSession)
    words = tokens_of(messages, tokens)
    if not every_word:
        words = F.filter(words, lambda t: t.rlike(r"[\p{L}\p{Nd}]"))
    # Filtered afterwards, or every text would be cut into words twice.
    texts = training_messages(messages).select(words.alias("words")).checkpoint().where(F.size("words") > 0)
    vocabulary = stored(texts.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    if vocabulary.count() <= HELD_WORDS:
        return _topics_in_tasks(texts, vocabulary, k, max_iter, seed)
    return _topics_by_joins(texts, k, max_iter, seed)


def _topics_in_tasks(texts: DataFrame, vocabulary: DataFrame, k: int, max_iter: int, seed: int) -> DataFrame:
    spark = texts.sparkSession
    ensure_importable(spark)
    hashes = np.unique(vocabulary.select(F.xxhash64("word").alias("hash")).toArrow()["hash"].to_numpy())
    size = len(hashes)
    known = spark.sparkContext.broadcast(hashes)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            places = np.searchsorted(known.value, words.flatten().to_numpy()).astype(np.int32)
            offsets = np.append(0, np.cumsum(words.value_lengths().to_numpy())).astype(np.int32)
            yield pa.record_batch({"topic": batch.column("topic"), "words": pa.ListArray.from_arrays(pa.array(offsets), pa.array(places))})

    # Messages with the same least hashed word start together: similar ones often do.
    least = F.array_min(F.transform("words", lambda w: F.xxhash64(F.lit(seed), w)))
    hashed = texts.select(F.pmod(least, F.lit(k)).cast("int").alias("topic"), F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    numbered = stored(hashed.mapInArrow(number, "topic int, words array<int>"), "numbered-words")

    def frequencies(model) -> tuple[np.ndarray, float]:
        """How often each word occurs in each topic when every message joins its best one, and the likelihood."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, fitted = np.zeros(size * k, np.int64), 0.0
            for batch in batches:
                if not batch.num_rows:
                    continue
                lengths = batch.column("words").value_lengths().to_numpy()
                places = batch.column("words").flatten().to_numpy().astype(np.int64)
                topic = batch.column("topic").to_numpy()
                if model is not None:
                    fit = np.add.reduceat(model.value[places], np.cumsum(lengths) - lengths, axis=0, dtype=np.float64)
                    topic = fit.argmax(axis=1)
                    fitted += float(fit.max(axis=1).sum())
                np.add.at(total, places * k + np.repeat(topic, lengths), 1)
            used = np.flatnonzero(total)
            yield pa.record_batch({"cell": pa.array([-1], pa.int32()), "n": pa.array([fitted], pa.float64())})
            for start in range(0, len(used), 1 << 16):
                some = used[start : start + (1 << 16)]
                yield pa.record_batch({"cell": some.astype(np.int32), "n": total[some].astype(float)})

        found = numbered.mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        cells, n = found["cell"].to_numpy(), found["n"].to_numpy()
        counts = np.zeros(size * k)
        counts[cells[cells >= 0]] = n[cells >= 0]
        counts = counts.reshape(size, k) + SMOOTHING
        return np.log(counts / counts.sum(axis=0)).astype(np.float32), float(n[cells < 0].sum())

    now, before = frequencies(None)[0] if size else np.zeros((0, k), np.float32), None
    for _ in range(max_iter if size else 0):
        model = spark.sparkContext.broadcast(now)
        now, likelihood = frequencies(model)
        model.unpersist()
        if before is not None and likelihood - before < 1e-4 * abs(before):
            break
        before = likelihood
    best = pa.table({"hash": hashes, "topic": pa.array([f"topic_{t}" for t in now.argmax(axis=1)], pa.string())})
    topics = spark.createDataFrame(best)
    return vocabulary.withColumn("hash", F.xxhash64("word")).join(topics, "hash").select("word", "topic")


def _topics_by_joins(texts: DataFrame, k: int, max_iter: int, seed: int) -> DataFrame:
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "words")
    counts = rows.select("row", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
    counts = counts.groupBy("row", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # Messages with the same least hashed word start together: similar ones often do.
    start = F.pmod(F.min(F.xxhash64(F.lit(seed), F.col("word"))), F.lit(k)).cast("int")
    topics = counts.groupBy("row").agg(start.alias("topic"))
    before = None
    for _ in range(max_iter):
        frequencies = _log_frequencies(counts, topics, k)
        fit = [F.sum(F.col("n") * F.col(f"t{t}")).alias(f"t{t}") for t in range(k)]
        fits = counts.join(broadcast_if_small(frequencies), "word").groupBy("row").agg(*fit)
        topics = fits.select("row", _best_topic(k).alias("best")).select("row", "best.topic", "best.fit").checkpoint()
        likelihood = topics.agg(F.sum("fit")).first()[0]
        if likelihood is None or (before is not None and likelihood - before < 1e-4 * abs(before)):
            break
        before = likelihood
    final = _log_frequencies(counts, topics, k)
    return final.select("word", F.concat(F.lit("topic_"), _best_topic(k)["topic"].cast("string")).alias("topic"))


def _best_topic(k: int) -> Column:
    return F.array_max(F.array(*[F.struct(F.col(f"t{t}").alias("fit"), F.lit(t).alias("topic")) for t in range(k)]))


def _log_frequencies(counts: DataFrame, topics: DataFrame, k: int) -> DataFrame:
    """Per word, the logarithm of its smoothed frequency in every topic: word, t0 .. t<k-1>."""
    own = [F.sum(F.when(F.col("topic") == t, F.col("n")).otherwise(0)).alias(f"t{t}") for t in range(k)]
    per_word = counts.join(topics.select("row", "topic"), "row").groupBy("word").agg(*own).checkpoint()
    totals = per_word.agg(F.count(F.lit(1)).alias("words"), *[F.sum(f"t{t}").alias(f"t{t}") for t in range(k)]).first()
    size = SMOOTHING * totals["words"]
    return per_word.select(
        "word", *[F.log((F.col(f"t{t}") + SMOOTHING) / F.lit(float((totals[f"t{t}"] or 0) + size or 1))).alias(f"t{t}") for t in range(k)]
    )
