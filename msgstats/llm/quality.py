"""Quality rules: text statistics, then a likelihood ratio of hashed word n-grams.

Two multinomials over hashed words and word pairs are counted, one on trusted
documents and one on the whole corpus. A document's score is the mean log ratio of
their probabilities over its n-grams: positive where it reads like trusted text. Its own
n-grams are left out of the corpus's counts.

The least score that is kept follows from the data, because scores spread more in small
corpora: trusted documents are scored with their own n-grams left out of both
multinomials, as if they were new, and a document may lie twice as far below
their median as their first percentile does. Nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgstats.llm.shared import extended, prepare_workers, without
from msgstats.llm.words import SPACED, Words, runs_of, chunks, hash_spans, mix, split_words, sums, windows
from msgstats.operators.sizing import broadcast_if_small

#: Size of the hashed n-gram space. The ratio table that is broadcast has so many floats.
#: Much larger spaces mostly tell whether a document was itself among the trusted ones.
BUCKETS = 1 << 14
#: Added to every bucket's count in both multinomials.
SMOOTHING = 0.5
#: How far below the median of trusted scores a document may lie, in distances of their first percentile.
REACH = 2.0

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_statistics(column: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Statistics of whole texts, by text.

    n_words; word_chars (code points in words); n_symbols (characters of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words (words
    inside a run of three words that the text has more than once).
    """
    data, offsets = words.data, words.offsets
    characters = SPACED[data] & ((data & 0xC0) != 0x80)
    starts, ends = runs_of(data != 0x0A, offsets)  # a line without characters has no word
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    lines = np.searchsorted(starts, offsets)
    repeated = _repeated(hash_spans(data, starts, ends), np.repeat(np.arange(len(column)), np.diff(lines)))
    first = _firsts(hash_spans(data, starts, ends), np.repeat(np.arange(len(column)), np.diff(lines)), repeated)
    runs, at = windows(words.hashes(), words.bounds, 3)
    covered = np.zeros(len(words.starts), bool)
    twice = at[_repeated(runs, words.text_index()[at])]
    for k in range(3):
        covered[twice + k] = True
    return {
        "n_words": words.counts(),
        "word_chars": sums(characters, offsets),
        "n_symbols": sums(_SYMBOL[data], offsets),
        "n_dup_lines": sums(repeated & ~first, lines),
        "n_repeat_words": sums(covered, words.bounds),
    }


def _keys(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether the same text has another equal value."""
    keys = _keys(hashes, text)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[place] == keys


def _firsts(hashes: np.ndarray, text: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Of the repeated values, the first of each in its text."""
    out, rows = np.zeros(len(hashes), bool), np.flatnonzero(repeated)
    out[rows[np.unique(_keys(hashes, text)[rows], return_index=True)[1]]] = True
    return out


def _ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each belongs to."""
    hashes, text = words.hashes(), words.text_index()
    pairs, at = windows(hashes, words.bounds, 2)
    return (np.concatenate([hashes, pairs]) % np.uint64(size)).astype(np.int64), np.concatenate([text, text[at]])


def _counts(documents: DataFrame, trusted: str, text: str, size: int) -> np.ndarray:
    """Counts of every bucket in all documents and in trusted ones: an array of (2, size)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), np.int64)
        for batch in chunks(batches, text):
            buckets, of = _ngrams(split_words(batch.column(text), SPACED, lower=False), size)
            good = batch.column(trusted).fill_null(False).to_numpy(zero_copy_only=False)
            total[0] += np.bincount(buckets, minlength=size)
            total[1] += np.bincount(buckets[good[of]], minlength=size)
        seen = np.flatnonzero(total[0])
        yield pa.record_batch({"bucket": seen, "corpus": total[0, seen], "trusted": total[1, seen]})

    parts = documents.select(text, trusted).mapInArrow(count, "bucket long, corpus long, trusted long")
    summed = parts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
    table = summed.toArrow()  # ``size`` rows at most
    out = np.zeros((2, size))
    out[:, table["bucket"].to_numpy()] = table["corpus"].to_numpy(), table["trusted"].to_numpy()
    return out


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    least_score: float | None = None,
    least_words: int = 50,
    most_repeated: float = 0.5,
    size: int = BUCKETS,
    text: str = "text",
) -> DataFrame:
    """Add the statistics of ``text_statistics``, base_failed, score and kept to every document.

    A document fails the base rules if it has fewer than ``least_words`` words or more
    than a ``most_repeated`` share of them are repeated. The others are kept if their
    score is at least ``least_score``, by default the one derived from trusted documents
    that pass the base rules. ``labels`` (doc_id, quality and, if known, toxic) marks
    trusted documents by quality 1, unless toxic is 1; a document with contradicting
    labels is not trusted. If no
    document is trusted, scores are 0. A NULL text has no words. Columns of the input
    with the added names are replaced.

    The trusted ids are broadcast only if they are few, else joined by shuffle.
    """
    prepare_workers(documents.sparkSession)
    added = {
        "n_words": "long",
        "word_chars": "long",
        "n_symbols": "long",
        "n_dup_lines": "long",
        "n_repeat_words": "long",
        "score": "double",
    }
    documents = without(documents, *added, "base_failed", "kept", "_trusted")
    toxic = F.max("toxic") if "toxic" in labels.columns else F.lit(0)
    trusted = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("_q"), toxic.alias("_t"))
    trusted = trusted.where("_q = 1 and coalesce(_t, 0) != 1")
    trusted = trusted.select("doc_id", F.lit(True).alias("_trusted"))
    marked = documents.select("doc_id", text).join(broadcast_if_small(trusted), "doc_id", "left")
    corpus, target = _counts(marked, "_trusted", text, size)
    tables = documents.sparkSession.sparkContext.broadcast((corpus, target))
    any_trusted = target.sum() > 0

    def judge(batches: Iterator[pa.RecordBatch], own_target: bool = False) -> Iterator[pa.RecordBatch]:
        corpus, target = tables.value
        for batch in chunks(batches, text):
            column = batch.column(text)
            words = split_words(column, SPACED, lower=False)
            buckets, of = _ngrams(words, size)
            # The corpus without the document itself, which a small corpus would take for typical.
            own, times = np.unique(of * size + buckets, return_counts=True)
            of, buckets = own // size, own % size
            total = np.bincount(of, times, minlength=len(column))
            ratio = np.log((target[buckets] - times * own_target).clip(0) + SMOOTHING)
            ratio -= np.log((corpus[buckets] - times).clip(0) + SMOOTHING)
            # Turns counts into probabilities: the difference of both multinomials' sizes.
            scale = np.log((corpus.sum() - total).clip(0) + SMOOTHING * size)
            scale -= np.log((target.sum() - total * own_target).clip(0) + SMOOTHING * size)
            score = np.bincount(of, ratio * times, minlength=len(column)) / total.clip(1) + scale
            new = text_statistics(column, words) | {"score": np.where(any_trusted & (total > 0), score, 0.0)}
            arrays = [*batch.columns, *(pa.array(new[name]) for name in added)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, *added])

    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    if least_score is None:
        known = marked.where("_trusted").select(text)
        known = known.mapInArrow(lambda batches: judge(batches, own_target=True), extended(known, added)).where(~failed)
        low, middle = known.agg(F.percentile_approx("score", [0.01, 0.5]).alias("at")).first()["at"] or (0.0, 0.0)
        least_score = middle - REACH * (middle - low)
    return (
        documents.mapInArrow(judge, extended(documents, added))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )
