"""Logistic spam model over the words a message has.

Naive Bayes counts every word as evidence of its own, so the words of a bulk text, always
sent together, count many times over. Here all words are weighed together: the weights
minimise the mean log loss of the training messages plus ``penalty / 2`` times the sum
of squared weights. The intercept is not penalised.

Messages stay on the executors, which also add up the slopes of the loss. Spark's driver gets
one slope for each word and step, and takes few steps: each word's is scaled by how much the
loss bends there, and training ends once the loss is provably close to the smallest one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.functions.shipping import ensure_importable
from msgstats.operators.ids import assign_word_ids
from msgstats.operators.naive_bayes import labelled_training
from msgstats.operators.stats import SPACE, tokens_of
from msgstats.sources.scratch import stored

SCHEMA = "word string, weight double, intercept double"
#: Words whose slopes one group adds up.
PART_WORDS = 1 << 16
#: Training ends when the loss is at most this share above the smallest possible.
CLOSE = 2e-4


def _message_words(messages: DataFrame, tokens: Column | None, *keep: str) -> DataFrame:
    """One row for each distinct word of a message, single spaces aside."""
    words = F.array_distinct(tokens_of(messages, tokens))
    return messages.select(*keep, F.explode(words).alias("word")).where(F.col("word") != SPACE)


def train_logistic_model(messages: DataFrame, penalty: float = 0.001, tokens: Column | None = None) -> DataFrame:
    """One row (word, weight, intercept) for every word of the training messages, however rare.

    The intercept is the same on every row. Training needs messages of both labels; without
    them there are no rows. While it trains, Spark's driver holds some twenty numbers
    for each distinct word.
    """
    spark = messages.sparkSession
    # Messages are told apart by a number of their own, since stored ids may repeat or be missing.
    train = labelled_training(messages).select(F.monotonically_increasing_id().alias("row"), "true_label", "content")
    train = stored(train, "training-messages")
    if train.select("true_label").distinct().count() < 2:
        return spark.createDataFrame([], SCHEMA)
    words = _message_words(train, tokens, "row")
    ids = assign_word_ids(words.select("word").distinct(), first_id=0).withColumnRenamed("id", "place").checkpoint()
    size = ids.count()
    if not size:
        return spark.createDataFrame([], SCHEMA)
    places = words.join(ids, "word").groupBy("row").agg(F.collect_list(F.col("place").cast("int")).alias("places"))

    rows = train.select("row", F.col("true_label").cast("double").alias("label")).join(places, "row", "left")
    rows = rows.select("label", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    values = _least_loss(stored(rows, "training-rows"), size, penalty)
    weights = pd.DataFrame({"place": range(size), "weight": values[:-1]})
    weights = spark.createDataFrame(weights, "place long, weight double")
    return ids.join(weights, "place").select("word", "weight", F.lit(float(values[-1])).alias("intercept"))


def _sums(rows: DataFrame, values: np.ndarray, bends: bool = False) -> tuple[int, float, np.ndarray]:
    """Number of messages, their summed loss, and its slope (or how it bends) by each of ``values``.

    ``values`` are the words' weights and, last, the intercept.
    """
    size, model = len(values), rows.sparkSession.sparkContext.broadcast(values)

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, loss, n = np.zeros(size), 0.0, 0
        for batch in batches:
            label, places = batch.column("label").to_numpy(), batch.column("places")
            lengths, words = places.value_lengths().to_numpy(), places.flatten().to_numpy()
            row = np.repeat(np.arange(len(label)), lengths)
            z = np.bincount(row, model.value[words], len(label)) + model.value[-1]
            spam = 1 / (1 + np.exp(-z.clip(-500, 500)))
            own = spam * (1 - spam) if bends else spam - label
            np.add.at(total, words, own[row])
            total[-1] += own.sum()
            loss, n = loss + float((np.logaddexp(0, z) - label * z).sum()), n + len(label)
        yield pa.record_batch({"part": pa.array([-1], pa.int32()), "body": pa.array([np.array([n, loss]).tobytes()], pa.binary())})
        used = np.flatnonzero(total)
        for some in np.split(used, np.flatnonzero(np.diff(used // PART_WORDS)) + 1):
            if len(some):
                body = (some % PART_WORDS).astype(np.uint16).tobytes() + total[some].astype(np.float32).tobytes()
                yield pa.record_batch({"part": pa.array([some[0] // PART_WORDS], pa.int32()), "body": pa.array([body], pa.binary())})

    def add_parts(group: pa.Table) -> pa.Table:
        bodies = group["body"].to_pylist()
        if group["part"][0].as_py() < 0:
            total = np.sum([np.frombuffer(body) for body in bodies], axis=0)
        else:
            total = np.zeros(PART_WORDS)
            for body in bodies:
                n = len(body) // 6
                total[np.frombuffer(body, np.uint16, n)] += np.frombuffer(body[2 * n :], np.float32)
            total = total[: size - group["part"][0].as_py() * PART_WORDS].astype(np.float32)
        return pa.table({"part": group["part"][:1], "body": pa.array([total.tobytes()], pa.binary())})

    parts = rows.mapInArrow(add_rows, "part int, body binary").groupBy("part").applyInArrow(add_parts, "part int, body binary")
    sums, n, loss = np.zeros(size), 0, 0.0
    for part, body in parts.collect():
        if part < 0:
            n, loss = np.frombuffer(body)
        else:
            sums[part * PART_WORDS : (part + 1) * PART_WORDS] = np.frombuffer(body, np.float32)
    model.unpersist()
    return int(n), float(loss), sums


def _least_loss(rows: DataFrame, size: int, penalty: float) -> np.ndarray:
    """The words' weights and, last, the intercept with the least loss over ``rows`` (label, places)."""
    ensure_importable(rows.sparkSession)
    spam = rows.agg(F.avg("label")).first()[0]
    start = np.append(np.zeros(size), np.log(spam / (1 - spam)))
    ridge = np.append(np.full(size, penalty), 0.0)
    n, _, bends = _sums(rows, start, bends=True)

    def loss_and_slope(values: np.ndarray) -> tuple[float, np.ndarray]:
        _, loss, slope = _sums(rows, values)
        return loss / n + float(ridge @ values**2) / 2, slope / n + ridge * values

    def close(loss: float, slope: np.ndarray) -> bool:
        # The penalty bends the loss by at least ``penalty`` along every weight.
        return slope[:-1] @ slope[:-1] / (2 * penalty) + slope[-1] ** 2 / (2 * bends[-1] / n) <= CLOSE * loss

    return _descend(loss_and_slope, start, 1 / (bends / n + ridge), close)


def _descend(
    loss_and_slope: Callable[[np.ndarray], tuple[float, np.ndarray]],
    values: np.ndarray,
    scale: np.ndarray,
    close: Callable[[float, np.ndarray], bool],
) -> np.ndarray:
    """Minimise a convex loss by L-BFGS; ``scale`` is a first guess of the inverse second derivatives."""
    loss, slope = loss_and_slope(values)
    steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    while not close(loss, slope):
        way, shares = -slope, []
        for moved, turned in reversed(steps):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        way = way * scale
        for moved, turned in steps:
            way = way + (shares.pop() - turned @ way / (moved @ turned)) * moved
        length, down = 1.0, float(slope @ way)
        while True:
            there = values + length * way
            new_loss, new_slope = loss_and_slope(there)
            if new_loss <= loss + 1e-4 * length * down:
                break
            length /= 2
            if length < 1e-6:  # nothing left to gain at this precision
                return values
        moved, turned = there - values, new_slope - slope
        if moved @ turned > 0:
            steps.append((moved, turned))
        values, loss, slope = there, new_loss, new_slope
    return values


def score_with_logistic_model(messages: DataFrame, model: DataFrame, tokens: Column | None = None) -> DataFrame:
    """(id, predicted_label, is_spam_prob) of every message under a trained, perhaps stored, model.

    Words that the model doesn't know don't count. An empty model gives NULLs.
    """
    first = model.select("intercept").first()
    sums = _message_words(messages, tokens, "id").join(model, "word").groupBy("id").agg(F.sum("weight").alias("sum"))
    score = F.coalesce("sum", F.lit(0.0)) + F.lit(first["intercept"] if first else None).cast("double")
    scored = messages.select("id").join(sums, "id", "left").withColumn("is_spam_prob", 1 / (1 + F.exp(-score)))
    return scored.select("id", (F.col("is_spam_prob") > 0.5).cast("int").alias("predicted_label"), "is_spam_prob")
