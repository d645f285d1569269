"""Nearest rows by inner product from an inverted multi-index, with exact results.

Vectors are cut into two halves, and each half has a codebook of its own. A pair of codes
is a cell. The score of any row of a cell is at most the sum of two half scores: anchor
half times code, plus the length of the anchor half times the greatest distance of the
cell's rows from the code. A heap gives an anchor's cells in order of that sum, and the search
ends once no later cell can change what has been found. Results are therefore those of
comparing the anchor with every row.

The index is a table of blocks of rows, sorted by cell. Anchors come in groups of bounded
size, one group after another, and each is sent to all blocks. So neither rows nor
anchors are ever gathered in one place.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgstats.functions.shipping import ensure_importable
from msgstats.llm.shared import stored

#: Codes for each half.
CODES = 12
#: Rows that the codebooks are learned from, at most. They only set the order of search.
SAMPLE = 10_000
#: Rows in a block, at most.
BLOCK_ROWS = 32_768
#: Anchors sent out at a time.
ANCHORS_AT_ONCE = 20_000
#: Rows scored at a time.
SCORED_AT_ONCE = 4096
#: Sums below this are exact in double precision.
EXACT = 2**53

BLOCK = pa.schema([
    ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("width", pa.int64()),
    ("starts", pa.binary()), ("radii", pa.binary()), ("codes", pa.binary()),
])


@dataclass
class Wanted:
    """One list of rows that an anchor looks for: the best ``count`` with a score from ``low`` to ``high``."""

    key: int
    count: int
    same_label: bool
    low: float = -math.inf
    high: float = math.inf
    found: list[tuple[float, int]] = field(default_factory=list)

    def settled(self, bound: float) -> bool:
        """Whether rows with scores up to ``bound`` can no longer change the list; ties still can."""
        return bound < self.low or (len(self.found) == self.count and -self.found[-1][0] > bound)

    def take(self, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> None:
        fits = (same == self.same_label) & (scores >= self.low) & (scores <= self.high)
        if len(self.found) == self.count:
            fits &= scores >= -self.found[-1][0]
        places = np.flatnonzero(fits)
        if len(places) > self.count:
            least = np.partition(scores[places], -self.count)[-self.count]
            places = places[scores[places] >= least]
        if len(places):
            new = zip((-scores[places]).tolist(), ids[places].tolist(), strict=True)
            self.found = heapq.nsmallest(self.count, [*self.found, *new])


def learn_codes(vectors: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``vectors`` by k-means, from evenly spaced starting rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(codes, len(vectors))).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = nearest_code(vectors, centres)
        for i in range(len(centres)):
            if (own := nearest == i).any():
                centres[i] = vectors[own].mean(axis=0)
    return centres


def nearest_code(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codes by falling sum of their half scores."""
    one, two = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b = first[one].tolist(), second[two].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(one[i]), int(two[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def _blocks(centres: list[np.ndarray], width: int):
    """Sort each task's rows by cell into blocks."""
    half = width // 2

    def block(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict:
        ids, first = np.unique(ids, return_index=True)  # rows come sorted, so the first of an id is its least
        labels, vectors = labels[first], vectors[first]
        halves, codes, radii = (vectors[:, :half], vectors[:, half:]), [], []
        for part, own in zip(halves, centres, strict=True):
            nearest = nearest_code(part, own)
            reach = np.zeros(len(own))
            np.maximum.at(reach, nearest, np.sqrt(((part - own[nearest]) ** 2).sum(axis=1)))
            codes.append(nearest)
            radii.append(reach)
        cell = codes[0] * len(centres[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        starts = np.searchsorted(cell[order], np.arange(len(centres[0]) * len(centres[1]) + 1))
        return {
            "ids": ids[order].tobytes(), "labels": labels[order].tobytes(), "vectors": vectors[order].tobytes(), "width": width,
            "starts": starts.astype(np.int64).tobytes(), "radii": np.concatenate(radii).tobytes(), "codes": np.concatenate([c.ravel() for c in centres]).tobytes(),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, last = [], 0, None
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            if not len(ids):
                continue
            if rows >= BLOCK_ROWS and ids[0] != last:
                yield pa.RecordBatch.from_pylist([block(*map(np.concatenate, zip(*held)))], schema=BLOCK)
                held, rows = [], 0
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(ids), width)
            held.append((ids, batch["label"].to_numpy(), vectors))
            rows, last = rows + len(ids), ids[-1]
        if held:
            yield pa.RecordBatch.from_pylist([block(*map(np.concatenate, zip(*held)))], schema=BLOCK)

    return run


def search_block(row: dict, anchors: Iterator[tuple[int, int, np.ndarray, list[Wanted]]]) -> Iterator[tuple[int, int, int, int]]:
    """What a block holds of the anchors' lists: anchor, list's key, row, score."""
    width = row["width"]
    half = width // 2
    ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
    vectors = np.frombuffer(row["vectors"]).reshape(len(ids), width)
    starts, radii, codes = np.frombuffer(row["starts"], np.int64), np.frombuffer(row["radii"]), np.frombuffer(row["codes"])
    n = round((len(starts) - 1) ** 0.5)
    one, two = codes[: n * half].reshape(n, half), codes[n * half :].reshape(n, width - half)
    for anchor, label, vector, lists in anchors:
        bounds = [
            part @ own.T + math.sqrt(part @ part) * reach
            for part, own, reach in ((vector[:half], one, radii[:n]), (vector[half:], two, radii[n:]))
        ]
        slack = 1e-6 * (1 + abs(bounds[0]).max() + abs(bounds[1]).max())
        cells, waiting = [], 0
        for bound, i, j in cells_by_bound(*bounds):
            start, end = starts[i * n + j], starts[i * n + j + 1]
            if end > start:
                if waiting >= SCORED_AT_ONCE or not cells:
                    _score(cells, ids, labels, vectors, anchor, label, vector, lists)
                    cells, waiting = [], 0
                    if all(x.settled(bound + slack) for x in lists):
                        break
                cells.append((start, end))
                waiting += end - start
        _score(cells, ids, labels, vectors, anchor, label, vector, lists)
        for x in lists:
            yield from ((anchor, x.key, row_id, int(-score)) for score, row_id in x.found)


def _score(cells: list, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchor: int, label: int, vector: np.ndarray, lists: list[Wanted]) -> None:
    if not cells:
        return
    rows = np.concatenate([np.arange(start, end) for start, end in cells])
    rows = rows[ids[rows] != anchor]
    scores, same = vectors[rows] @ vector, labels[rows] == label
    for x in lists:
        x.take(scores, ids[rows], same)


def build_index(rows: DataFrame, seed: int = 1) -> DataFrame:
    """Blocks of all ``rows`` (vec_id, label, vector of equally many whole numbers), sorted by cell.

    The codebooks are learned from at most SAMPLE rows; every row is indexed.
    """
    spark = rows.sparkSession
    count = rows.count()
    share = min(1.0, 0.9 * SAMPLE / max(count, 1))
    sample = rows.where(F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").limit(SAMPLE).toPandas()
    vectors = np.array(sample["vector"].tolist() or rows.select("vector").limit(1).toPandas()["vector"].tolist(), float)
    half = vectors.shape[1] // 2
    centres = [learn_codes(part, CODES) for part in (vectors[:, :half], vectors[:, half:])]
    n = min(map(len, centres))
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(count / BLOCK_ROWS))
    dealt = rows.select("vec_id", "label", "vector").repartition(parts, "vec_id").sortWithinPartitions("vec_id", "label", "vector")
    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in BLOCK)
    return stored(dealt.mapInArrow(_blocks([c[:n] for c in centres], vectors.shape[1]), kinds), "multi-index")


def search(spark: SparkSession, index: DataFrame, anchors: DataFrame, lists: str) -> DataFrame:
    """Search all blocks for all ``anchors`` (vec_id, label, vector): anchor_id, key, vec_id, score.

    ``lists`` names the column with what each anchor wants: an array of key, count,
    same_label, low and high. Each block gives its own best rows, so callers rank them.
    """
    groups = max(1, math.ceil(anchors.count() / ANCHORS_AT_ONCE))
    found = None
    for group in range(groups):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).select("vec_id", "label", "vector", lists)
        sent = spark.sparkContext.broadcast(chosen.toArrow())

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            table = sent.value
            ids, labels, wanted = table["vec_id"].to_pylist(), table["label"].to_pylist(), table[lists].to_pylist()
            vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            for batch in batches:
                for block in batch.to_pylist():
                    each = ((i, y, v, [Wanted(**x) for x in w]) for i, y, v, w in zip(ids, labels, vectors, wanted, strict=True))
                    rows = list(search_block(block, each))
                    columns = zip(*rows) if rows else [[]] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "key", "vec_id", "score"])

        part = stored(index.mapInArrow(run, "anchor_id long, key long, vec_id long, score long"), "found")
        sent.destroy()
        found = part if found is None else found.unionByName(part)
    return found


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """Rows with a label and a whole vector, each component x as floor(``scale`` * x).

    Left out are rows with a NULL id, label or vector, or with a component that is NULL or
    not finite. Shorter vectors are filled up with 0, which leaves inner products as they are.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(math.inf)))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(True)))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    good = good.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    width, largest = good.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))).first()
    if (largest or 0) >= EXACT:
        raise ValueError("vectors are too long for exact scores: their squared length must stay below 2**53")
    fill = F.array_repeat(F.lit(0.0), F.lit(max(width or 0, 2)) - F.size("vector"))
    return good.withColumn("vector", F.concat("vector", fill))


def hard_negatives(
    rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score a bit less.

    ``rows`` (vec_id, label, vector) come from ``usable_vectors``; ``is_anchor`` is a
    condition on them. Positives are an anchor's first rows of its label. Negatives are its
    first rows of other labels that score from ``least`` to ``most`` percent of the positive.
    Higher scores come first, ties by smaller vec_id. Rows that share a vec_id count once,
    as the one with the least label and vector, and an anchor is never its own partner.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score;
    pairs without negatives have no row, and an empty table gives none.
    """
    spark = rows.sparkSession
    ensure_importable(spark)
    rows = stored(rows.withColumn("is_anchor", is_anchor), "vectors")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if rows.isEmpty():
        return spark.createDataFrame([], result)
    index = build_index(rows)
    anchors = stored(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least")).select("vec_id", "least.*"), "anchors")

    wanted = "array<struct<key: long, count: int, same_label: boolean, low: double, high: double>>"
    first = F.array(F.struct(F.lit(0), F.lit(positives), F.lit(True), F.lit(-math.inf), F.lit(math.inf))).cast(wanted)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = search(spark, index, anchors.withColumn("lists", first), "lists").withColumn("rank", F.row_number().over(best))
    found = stored(found.where(F.col("rank") <= positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    window = F.struct("positive_id", F.lit(negatives), F.lit(False), F.ceil(score * least / F.lit(100)), F.floor(score * most / F.lit(100)))
    lists = found.where(score * least <= score * most).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).cast(wanted).alias("lists"))
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    lower = search(spark, index, anchors.join(lists, "vec_id"), "lists").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    lower = lower.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return lower.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
