"""Language identification in two steps: the language family first, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed byte
trigrams. Closely related languages share most trigrams, so the machines that part
them are trained on those languages alone.

The machines choose a language for any text. Whether the text fits it at all is told by
the mean log frequency that its trigrams have in that language: it may lie twice as far
below the median of the language's own documents as their first percentile does. Each of
these is measured against the others, as if it were new.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.llm.shared import extended, hash_position, prepare_workers, without
from msgstats.llm.words import chunks, sums, text_buffer

#: Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: Hashed trigram features.
FEATURES = 1 << 12
#: Multiplies trigram frequencies, of which common ones are a few hundredths.
SCALE = 30
#: Training documents of a language, about, whose features a single task holds.
SAMPLE = 1000

#: Least frequency of a trigram in a language.
UNSEEN = 0.1 / FEATURES
#: How far below the median a fitting text may lie, in distances of the first percentile.
REACH = 2.0

_FOLD = np.arange(256, dtype=np.uint32)  # letters lower-cased, everything else in ASCII a space
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts in order, and the bounds of each text's."""
    data, offsets = text_buffer(column)
    folded = _FOLD[data]
    if len(folded) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    inside = np.ones(len(code), bool)
    for back in (1, 2):  # no trigram crosses the start of a text
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(code))]] = False
    inside &= code != 0x202020
    at = np.flatnonzero(inside)
    feature = (code[at] * np.uint32(2654435761)) >> np.uint32(32 - (FEATURES.bit_length() - 1))
    return feature.astype(np.int64), np.searchsorted(at, offsets)


def _train(rows: np.ndarray, side: np.ndarray, passes: int = 20, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine, the last one its offset; ``side`` is +1 or -1.

    Dual coordinate descent on the hinge loss, rows in a fixed shuffled order.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    weights, alpha = np.zeros(rows.shape[1]), np.zeros(len(rows))
    norms = (rows * rows).sum(axis=1)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            step = alpha[i] - (side[i] * (rows[i] @ weights) - 1) / norms[i]
            step = min(max(step, 0.0), cost)
            if step != alpha[i]:
                weights += (step - alpha[i]) * side[i] * rows[i]
                alpha[i] = step
    return weights


def _frequencies(texts: pa.Array) -> np.ndarray:
    """Trigram frequencies of each text, scaled so that typical ones are near 1."""
    feature, bounds = _trigrams(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i in range(len(texts)):
        own = feature[bounds[i] : bounds[i + 1]]
        out[i] = np.bincount(own, minlength=FEATURES) / max(len(own), 1)
    return out * SCALE


def _typical_means(usable: DataFrame, totals: dict[str, tuple[float, np.ndarray]]) -> dict[str, list[float]]:
    """For each language the median and reach of its texts' mean log frequencies, and their median size.

    ``totals`` has each language's number of texts and the sums of their trigram
    frequencies. A text's own are left out of them, as if it were new.
    """
    shared = usable.sparkSession.sparkContext.broadcast(totals)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            feature, bounds = _trigrams(batch.column("text"))
            means = np.zeros(batch.num_rows)
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                n, total = shared.value[lang]
                own, times = np.unique(feature[bounds[i] : bounds[i + 1]], return_counts=True)
                share = times / max(times.sum(), 1)
                means[i] = share @ np.log((total[own] - share).clip(0) / max(n - 1, 1) + UNSEEN)
            sizes = np.log(np.maximum(np.diff(bounds), 1))
            # Rounded, so that a language has few different values to rank, however many texts.
            yield pa.record_batch({"lang": batch.column("lang"), "mean": means.round(3), "size": sizes.round(3)})

    measured = usable.select("text", "lang").mapInArrow(measure, "lang string, mean double, size double")
    ranks = measured.groupBy("lang").agg(
        F.percentile("mean", F.array(F.lit(0.01), F.lit(0.5))).alias("means"), F.percentile("size", F.lit(0.5)).alias("size")
    )
    return {r["lang"]: [r["means"][1], REACH * (r["means"][1] - r["means"][0]), np.exp(r["size"])] for r in ranks.collect()}


class Languages:
    """The machines of both levels, and what is usual in each language: log frequencies of trigrams, then ``_typical_means``."""

    def __init__(self, machines: dict[tuple[str, str], np.ndarray], family_of: dict[str, str], usual: dict[str, np.ndarray]):
        self.usual = usual
        self.pairs = list(machines)
        self.weights = np.array([machines[p] for p in self.pairs], np.float32).reshape(len(self.pairs), FEATURES + 1)
        self.members: dict[str, list[str]] = {}
        for language, family in sorted(family_of.items()):
            self.members.setdefault(family, []).append(language)

    def _choose(self, names: list[str], margin: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text the name that wins most duels, and how sure its closest duel was."""
        wins, sure = np.zeros((len(names), n)), np.ones((len(names), n))
        for a, b in combinations(range(len(names)), 2):
            p = 1 / (1 + np.exp(-2 * np.clip(margin[names[a], names[b]], -30, 30)))
            wins[a] += p
            wins[b] += 1 - p
            sure[a], sure[b] = np.minimum(sure[a], p), np.minimum(sure[b], 1 - p)
        best = wins.argmax(axis=0)
        return best, sure[best, np.arange(n)]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For each text its language, how sure that is and whether the text fits the language."""
        feature, bounds = _trigrams(texts)
        n, size = len(texts), np.maximum(np.diff(bounds), 1)
        margin = {
            pair: sums(w[feature], bounds) / size * SCALE + w[FEATURES]
            for pair, w in zip(self.pairs, self.weights, strict=True)
        }
        families = sorted(self.members)
        family, score = self._choose(families, margin, n)
        out = np.empty(n, object)
        for k, name in enumerate(families):
            own = family == k
            language, sure = self._choose(self.members[name], margin, n)
            out[own] = np.array(self.members[name], object)[language[own]]
            score[own] *= sure[own]
        fits = np.zeros(n, bool)
        for name, usual in self.usual.items():
            middle, reach, typical = usual[FEATURES:]
            # Means of shorter texts vary more.
            least = middle - reach * np.sqrt(np.maximum(typical / size, 1))
            fits |= (out == name) & (sums(usual[feature], bounds) / size >= least)
        return out.tolist(), score, fits


def has_letters(text: str) -> Column:
    """Whether the text has a letter of any script; NULL for a NULL text."""
    return F.col(text).rlike(r"\p{L}")


def train_languages(
    documents: DataFrame, sample: int = SAMPLE, families: dict[str, tuple[str, ...]] = FAMILIES, text: str = "text"
) -> Languages | None:
    """Learn from all rows of (doc_id, text, lang) with both a text and a lang; None if there are none.

    Documents are dealt to tasks by a hash of doc_id and text, about ``sample`` of the most
    frequent language to each. Every task trains all machines on its documents, and the
    machines' weights are averaged by the number of documents. A language too rare to
    give each task a tenth of ``sample`` gives some of its documents to several tasks.
    NULL and repeated doc_ids are fine; fully repeated rows count once for the machines.
    """
    prepare_workers(documents.sparkSession)
    usable = documents.where(F.col("lang").isNotNull() & has_letters(text))
    usable = usable.select("doc_id", F.col(text).alias("text"), "lang").withColumn("_position", hash_position(1, "doc_id", "text"))
    # One row per language.
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count_distinct("_position").alias("n")).collect()}
    if not sizes:
        return None
    family_of = {lang: next((f for f, codes in families.items() if lang in codes), f"only {lang}") for lang in sizes}
    names, groups = sorted(sizes), sorted(set(family_of.values()))
    duels = [(a, b, "family") for a, b in combinations(groups, 2)]
    for family in groups:
        duels += [(a, b, "lang") for a, b in combinations(sorted(k for k, f in family_of.items() if f == family), 2)]

    tasks = -(-max(sizes.values()) // sample)
    parts = {lang: min(tasks, max(1, 10 * n // sample)) for lang, n in sizes.items()}
    part_count = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("lang"))
    part = F.floor(F.col("_position") * part_count).cast("int")
    dealt = usable.select("text", "lang", "_position", part.alias("_part"), F.explode(F.sequence(part, F.lit(tasks - 1), part_count)).alias("task"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["lang", "_position"]).sort_values(["lang", "_position"])
        own, lang = _frequencies(pa.array(rows["text"], pa.large_string())), rows["lang"].to_numpy(object)
        family, found = np.array([family_of[k] for k in lang], object), []
        for k, (a, b, level) in enumerate(duels):
            name = family if level == "family" else lang
            side = (name == a).astype(float) - (name == b)
            if side.max() > 0 > side.min():
                n = np.count_nonzero(side)
                found.append((k, float(n), n * _train(own[side != 0], side[side != 0])))
        first = (rows["_part"] == rows["task"]).to_numpy()  # not given to an earlier task too
        for k, name in enumerate(names):
            some = own[first & (lang == name)]
            found.append((len(duels) + k, float(len(some)), np.append(some.sum(axis=0, dtype=float) / SCALE, 0.0)))
        return pd.DataFrame(found, columns=["learned", "n", "total"])

    fitted = dealt.groupBy("task").applyInPandas(fit, "learned int, n double, total array<double>")
    summed = fitted.select("learned", "n", F.posexplode("total").alias("place", "value")).groupBy("learned", "place")
    summed = summed.agg(F.sum("n").alias("n"), F.sum("value").alias("value")).toPandas()  # a fixed size for each machine
    found = {k: (own["n"].iloc[0], own["value"].to_numpy()) for k, own in summed.sort_values("place").groupby("learned")}
    # Rounded, because sums depend a little on their order. Languages that never met leave a duel undecided.
    machines = {d[:2]: (found[k][1] / found[k][0]).round(6) if k in found else np.zeros(FEATURES + 1) for k, d in enumerate(duels)}
    totals = {lang: (found[len(duels) + k][0], found[len(duels) + k][1][:FEATURES].round(6)) for k, lang in enumerate(names)}
    typical = _typical_means(usable, totals)
    usual = {lang: np.concatenate([np.log(total / n + UNSEEN), typical[lang]]) for lang, (n, total) in totals.items()}
    return Languages(machines, family_of, usual)


def identify_language(documents: DataFrame, languages: Languages | None, text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and fits (whether the text is like others in lang_pred) from the whole text alone.

    A text without letters (NULL and empty ones too) is ``und`` with score 0 and does not fit, as is
    every text if nothing was learned. Columns of the input with these names are
    replaced.
    """
    prepare_workers(documents.sparkSession)
    documents = without(documents, "lang_pred", "score", "fits", "_letters")
    kept = documents.columns
    lettered = documents.withColumn("_letters", F.coalesce(has_letters(text), F.lit(False)))
    model = documents.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            letters = batch.column("_letters").to_numpy(zero_copy_only=False)
            names, scores, fits = ["und"] * len(letters), np.zeros(len(letters)), np.zeros(len(letters), bool)
            if model.value is not None:
                found, sure, fits = model.value.predict(batch.column(text))
                names = [name if ok else "und" for name, ok in zip(found, letters, strict=True)]
                scores = np.where(letters, sure, 0.0)
            new = [pa.array(names, pa.string()), pa.array(scores), pa.array(fits & letters)]
            names = [*batch.schema.names, "lang_pred", "score", "fits"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=names)

    return lettered.mapInArrow(predict, extended(lettered, {"lang_pred": "string", "score": "double", "fits": "boolean"})).select(
        *[F.col(f"`{c}`") for c in kept], "lang_pred", "score", "fits"
    )
