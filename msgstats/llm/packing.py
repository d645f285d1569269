"""Best-two-fit packing of documents into training sequences of bounded length.

How well pieces fit depends on their lengths alone, and there are no more lengths
than tokens in a sequence. So the packing is worked out on the number of pieces of
each length, a table of fixed size, as patterns of lengths with a number of copies;
then every piece takes the place that its rank among pieces of its length has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.llm.shared import hash_position, prepare_workers, ranked, stored, without
from msgstats.llm.tokens import encoder
from msgstats.llm.words import chunks


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns (copies, lengths) that together use up ``counts`` pieces of each length.

    A sequence starts with the longest piece left and greedily takes the longest that
    fits. Then its smallest piece may give way to two unpacked ones that together fill
    the gap it leaves more tightly. The pattern is repeated for as long as there are
    pieces for it, so there are at most about as many patterns as lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    while (present := np.flatnonzero(left)).size:
        pattern, room = [], capacity
        use = left.copy()
        while room and (fitting := np.searchsorted(present, room, side="right")):
            while fitting and not use[present[fitting - 1]]:
                fitting -= 1
            if not fitting:
                break
            length = int(present[fitting - 1])
            pattern.append(length)
            use[length] -= 1
            room -= length
        if room and len(pattern) > 1:
            smallest = pattern[-1]
            pair = _best_two(use, smallest, smallest + room)
            if pair:
                pattern[-1:] = pair
        lengths, times = np.unique(pattern, return_counts=True)
        copies = int((left[lengths] // times).min())
        left[lengths] -= copies * times
        patterns.append((copies, pattern))
    return patterns


def _best_two(use: np.ndarray, more_than: int, room: int) -> list[int] | None:
    """The two unpacked lengths with the largest sum in (more_than, room], or None."""
    free = np.flatnonzero(use[: room + 1])
    if not len(free):
        return None
    partner = np.searchsorted(free, room - free, side="right") - 1
    first, partner = free[partner >= 0], partner[partner >= 0]
    second = free[partner]
    # A length cannot be its own partner unless two such pieces are left; take the next shorter one.
    alone = (first == second) & (use[first] < 2)
    second = np.where(alone, np.where(partner > 0, free[np.maximum(partner - 1, 0)], -room), second)
    total = first + second
    if not len(total) or total.max() <= more_than:
        return None
    best = int(total.argmax())
    return sorted((int(first[best]), int(second[best])), reverse=True)


def token_pieces(
    documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int, with_ids: bool = False, text: str = "text"
) -> DataFrame:
    """Documents (doc_id and text) as pieces of at most ``capacity`` tokens.

    Columns doc_id, piece (from 0), start (tokens of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit integers) and, if asked for, ids (those
    integers, in 16 bits each if all of the piece fit). ``end_id`` follows every document, so a NULL or empty text is one token. Only
    documents longer than ``capacity`` are cut; their last piece may be shorter.
    """
    prepare_workers(documents.sparkSession)
    tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, 2 << 20):
            ids, offsets = encoder(tokenizer.value).encode(batch.column(text))
            out: list[list] = [[] for _ in names]
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    some = own[start : start + capacity]
                    body = (some.astype("<u2") if with_ids and some.max() < 1 << 16 else some).tobytes()
                    row = (doc_id, piece, start, len(some), zlib.crc32(some.tobytes()), body)
                    for values, value in zip(out, row, strict=False):
                        values.append(value)
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out, kinds, strict=False)], names=names)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select("doc_id", text).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int, identity: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (tokens before the piece in its sequence).

    ``pieces`` has a length of 1 to ``capacity`` per row and is read several times, so it
    should be stored. Pieces equal in all columns of ``identity`` are interchangeable.
    Ranks among pieces of one length are found in buckets, so a very common length does
    not meet in one task. An empty table stays empty; columns with the added names are
    replaced.
    """
    pieces = without(pieces, "sequence_id", "offset", "rank", "rank_of", "_position")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places, first_sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for copies, pattern in pack_lengths(counts, capacity):
        for length, offset in zip(pattern, accumulate(pattern, initial=0), strict=False):
            places.append((length, taken[length], taken[length] + copies, first_sequence, offset))
            taken[length] += copies
        first_sequence += copies
    spark = pieces.sparkSession
    runs = spark.createDataFrame(places, "length long, first long, until long, first_sequence long, offset long")
    # One row per length with its runs in rank order; a piece looks up the run that holds its rank.
    run = F.struct("first", "until", "first_sequence", "offset")
    runs = runs.groupBy("length").agg(F.array_sort(F.collect_list(run)).alias("_runs"))
    order = pieces.withColumn("_position", hash_position(2, *identity))
    order = ranked(order, ["length"], "_position", identity, sum(counts.values()))
    run = F.element_at(F.filter("_runs", lambda r: (F.col("rank") >= r["first"]) & (F.col("rank") < r["until"])), 1)
    return (
        order.join(F.broadcast(runs), "length")  # bounded by the lengths
        .withColumn("_run", run)
        .withColumn("sequence_id", F.col("_run.first_sequence") + F.col("rank") - F.col("_run.first"))
        .withColumn("offset", F.col("_run.offset"))
        .drop("_run", "_runs", "rank", "rank_of", "_position")
    )


def training_sequences(placed: DataFrame) -> DataFrame:
    """The packed ids themselves, from placed pieces with ids: one row per sequence.

    Columns sequence_id, length, ids (little-endian 32-bit integers) and pieces: where
    in the sequence each piece of a document lies, in order.
    """
    places = ("offset", "length", "doc_id", "piece", "start")
    parts = F.array_sort(F.collect_list(F.struct(*places, "ids")))
    grouped = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.transform(parts, lambda p: F.struct(p["length"].alias("length"), p["ids"].alias("ids"))).alias("ids"),
        F.transform(parts, lambda p: F.struct(*[p[c].alias(c) for c in places])).alias("pieces"),
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [b"".join(_widened(**part) for part in own) for own in batch.column("ids").to_pylist()]
            yield batch.set_column(2, "ids", pa.array(ids, pa.binary()))

    return grouped.mapInArrow(join, grouped.withColumn("ids", F.lit(b"")).schema)


def _widened(length: int, ids: bytes) -> bytes:
    return ids if len(ids) == 4 * length else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Documents (doc_id and text) as training sequences of at most ``capacity`` tokens; see ``training_sequences``.

    Places are found without the ids, which then join their piece.
    """
    pieces = token_pieces(documents, tokenizer_json, end_id, capacity, with_ids=True)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces", "zstd")
    placed = pack(pieces.drop("ids"), capacity, ["doc_id", "piece", "length", "ids_crc32"])
    return training_sequences(placed.join(pieces.select("row", "ids"), "row"))


def unpacked(sequences: DataFrame) -> DataFrame:
    """Every piece as read from its sequence: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""

    def read(place: Column) -> Column:
        ids = F.col("ids").substr(place["offset"].cast("int") * 4 + 1, place["length"].cast("int") * 4)
        return F.struct(
            *[place[c].alias(c) for c in ("doc_id", "piece", "start", "offset")],
            (F.octet_length(ids) / 4).cast("long").alias("length"),
            F.crc32(ids).alias("ids_crc32"),
        )

    return sequences.select("sequence_id", F.inline(F.transform("pieces", read))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
