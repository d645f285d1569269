"""Token ids of a corpus in shards, with a minimal perfect hash index for keyed access.

A token store is a folder with two tables:

``shards``: one row per shard, about SHARD_TOKENS ids each. ``ids`` is the raw payload, all
documents' ids end to end as little-endian integers of ``width`` bytes, in ascending
doc_id order from shard to shard (task, part) and within each. Beside it stand the
documents' ids, copy numbers and offsets, from which the index is built.

``index``: one row per bucket of keys. A key is (doc_id, copy): copy counts repeated
doc_ids from 0. The bucket's perfect hash sends each of its keys to a slot of its own,
without gaps; the slot holds a fingerprint, which turns down keys that are not in the
store, and the document's place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgstats.llm.shared import prepare_workers
from msgstats.llm.tokens import encoder
from msgstats.llm.words import chunks, mix

SHARD_TOKENS = 2 << 20
#: Keys per bucket, on average; each bucket is built in one task.
BUCKET_KEYS = 20_000
#: Keys that share a displacement, on average.
GROUP_KEYS = 4

_PLACE = {"task": "int", "part": "int", "offset": "long", "n_tokens": "long", "start": "long"}


def write_token_store(documents: DataFrame, path: str, tokenizer_json: str, end_id: int, text: str = "text") -> None:
    """Encode all documents (doc_id, text) into a new token store below ``path``.

    ``end_id`` follows every document, so a NULL or empty text is one token. Rows are
    range-partitioned by doc_id before they are encoded. NULL doc_ids come first.
    Documents with one doc_id stay in one partition, which streams them: its time, not
    its memory, grows with them.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    names = ["task", "part", "width", "ids", "doc_ids", "copies", "offsets"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer.value)
        kind = np.dtype("<u2" if words.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        task, part, ids, doc_ids, copies, offsets = TaskContext.get().partitionId(), 0, [], [], [], [0]
        last, copy = object(), 0

        def shard() -> pa.RecordBatch:
            row = [[task], [part], [kind.itemsize], [np.concatenate(ids).tobytes()], [doc_ids], [copies], [offsets]]
            kinds = [pa.int32()] * 3 + [pa.binary()] + [pa.list_(t) for t in (pa.int64(), pa.int32(), pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in chunks(batches, text, 4 << 20):
            found, bounds = words.encode(batch.column(text))
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                copy = copy + 1 if doc_id == last else 0
                last = doc_id
                own = np.append(found[bounds[i] : bounds[i + 1]], end_id).astype(kind)
                ids.append(own)
                doc_ids.append(doc_id)
                copies.append(copy)
                offsets.append(offsets[-1] + len(own))
                if offsets[-1] >= SHARD_TOKENS:
                    yield shard()
                    part, ids, doc_ids, copies, offsets = part + 1, [], [], [], [0]
        if doc_ids:
            yield shard()

    schema = "task int, part int, width int, ids binary, doc_ids array<long>, copies array<int>, offsets array<long>"
    ordered = documents.select(F.col("doc_id").cast("long"), text).repartitionByRange(partitions, "doc_id")
    ordered.sortWithinPartitions("doc_id", text).mapInArrow(encode, schema).write.parquet(f"{path}/shards")
    _write_index(spark, path)


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """Add two 64-bit hashes of (doc_id, copy) and the bucket."""
    return keys.select(
        "*",
        F.xxhash64("doc_id", "copy").alias("h1"),
        F.xxhash64("copy", "doc_id", F.lit("second")).alias("h2"),
    ).withColumn("bucket", F.pmod(F.xxhash64("h1", "h2"), F.lit(buckets)).cast("int"))


def _write_index(spark: SparkSession, path: str) -> None:
    shards = spark.read.parquet(f"{path}/shards")
    tokens = shards.select("task", "part", F.element_at("offsets", -1).alias("_tokens"), F.size("doc_ids").alias("_n"))
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    base = tokens.withColumn("_base", F.coalesce(F.sum("_tokens").over(before), F.lit(0)))
    starts = {"offset": F.slice("offsets", 1, F.size("doc_ids")), "until": F.slice("offsets", 2, F.size("doc_ids"))}
    rows = shards.withColumns(starts).select("task", "part", F.inline(F.arrays_zip("doc_ids", "copies", "offset", "until")))
    documents = rows.join(base, ["task", "part"]).select(
        F.col("doc_ids").alias("doc_id"),
        F.col("copies").alias("copy"),
        "task",
        "part",
        "offset",
        (F.col("until") - F.col("offset")).alias("n_tokens"),
        (F.col("_base") + F.col("offset")).alias("start"),
    )
    total = tokens.agg(F.sum("_n")).first()[0] or 0
    buckets = total // BUCKET_KEYS + 1
    lists = {"displacements": "long", "fingerprints": "long", **_PLACE}
    kinds = {"int": pa.int32(), "long": pa.int64()}
    kept = pa.schema([("bucket", pa.int32()), ("buckets", pa.int32()), *((c, pa.list_(kinds[k])) for c, k in lists.items())])

    def build(rows: pa.Table) -> pa.Table:
        h1, h2 = (rows[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        displacements, slot = perfect_hash(h1, h2)
        order = np.argsort(slot)
        fingerprints = (h2[order] >> np.uint64(32)).astype(np.int64)
        columns = {"bucket": [rows["bucket"][0].as_py()], "buckets": [buckets], "displacements": [displacements]}
        columns |= {"fingerprints": [fingerprints]} | {c: [rows[c].to_numpy()[order]] for c in _PLACE}
        return pa.table(columns, schema=kept)

    schema = "bucket int, buckets int, " + ", ".join(f"{c} array<{k}>" for c, k in lists.items())
    index = _hashed(documents, buckets).groupBy("bucket").applyInArrow(build, schema)
    index.write.parquet(f"{path}/index")


def _slots(h1: np.ndarray, h2: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    return (mix(h1 ^ mix(h2 + displacement.astype(np.uint64))) % np.uint64(n)).astype(np.int64)


def perfect_hash(h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements, one per group of keys, and each key's slot: all of 0 to n - 1, once each.

    Keys are grouped by h1. Large groups come first: each gets the smallest displacement
    that sends its keys to free slots. A single key takes any slot left, noted as the
    negative number -1 - slot.
    """
    n = len(h1)
    group = (h1 % np.uint64(n // GROUP_KEYS + 1)).astype(np.int64)
    displacements = np.zeros(n // GROUP_KEYS + 1, np.int64)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=len(displacements))
    firsts = np.cumsum(sizes) - sizes
    taken, slot = np.zeros(n, bool), np.zeros(n, np.int64)
    trial = np.arange(64)
    by_size = np.argsort(-sizes, kind="stable")
    for g in by_size[sizes[by_size] > 1]:
        keys = order[firsts[g] : firsts[g] + sizes[g]]
        start = 0
        while True:
            tried = _slots(h1[keys, None], h2[keys, None], trial[None, :] + start, n)
            ordered = np.sort(tried, axis=0)
            good = ~taken[tried].any(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
            if good.any():
                best = int(good.argmax())
                break
            start += len(trial)
        displacements[g] = start + best
        slot[keys] = tried[:, best]
        taken[slot[keys]] = True
    single = by_size[sizes[by_size] == 1]
    free = np.flatnonzero(~taken)
    displacements[single] = -1 - free
    slot[order[firsts[single]]] = free
    return displacements, slot


def locate(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Look up keys (doc_id, copy) in the index: doc_id, copy, task, part, offset, n_tokens, start.

    Repeated keys are looked up once; keys that are not in the store give no row, except
    one in four billion whose fingerprint agrees by chance.
    """
    prepare_workers(spark)
    index = spark.read.parquet(f"{path}/index")
    size = index.select("buckets").first()
    hashed = _hashed(keys.select(F.col("doc_id").cast("long"), F.col("copy").cast("int")).distinct(), size[0] if size else 1)
    names = ["doc_id", "copy", *_PLACE]
    kinds = {"int": pa.int32(), "long": pa.int64()}
    fields = {"doc_id": "long", "copy": "int", **_PLACE}
    empty = pa.schema([(c, kinds[k]) for c, k in fields.items()]).empty_table()

    def find(wanted: pa.Table, bucket: pa.Table) -> pa.Table:
        if not bucket.num_rows:
            return empty
        h1, h2 = (wanted[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        row = {c: bucket[c][0].values.to_numpy(zero_copy_only=False) for c in ("displacements", "fingerprints", *_PLACE)}
        moved = row["displacements"][(h1 % np.uint64(len(row["displacements"]))).astype(np.int64)]
        slot = np.where(moved < 0, -1 - moved, _slots(h1, h2, np.maximum(moved, 0), len(row["fingerprints"])))
        known = np.flatnonzero(row["fingerprints"][slot] == (h2 >> np.uint64(32)).astype(np.int64))
        found = wanted.select(["doc_id", "copy"]).take(pa.array(known))
        for c in _PLACE:
            found = found.append_column(c, pa.array(row[c][slot[known]]))
        return found

    schema = "doc_id long, copy int, " + ", ".join(f"{c} {k}" for c, k in _PLACE.items())
    return hashed.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(find, schema).select(names)


def read_documents(spark: SparkSession, path: str, places: DataFrame, with_ids: bool = False) -> DataFrame:
    """The documents at ``places`` (from ``locate``), read from the shards.

    Adds ids_crc32 (of the ids as little-endian 32-bit integers) and, if asked for, ids
    (those bytes). Shards are cut into documents where they are read; only what is asked
    for is shuffled.
    """
    prepare_workers(spark)
    names = ["task", "part", "offset", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                task, part, width, body, offsets = (column[row].as_py() for column in batch.columns)
                ids = np.frombuffer(body, f"<u{width}").astype("<u4")
                parts = [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                values = [[task] * len(parts), [part] * len(parts), offsets[:-1], [zlib.crc32(p) for p in parts], parts]
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays[: len(names)], names=names)

    shards = spark.read.parquet(f"{path}/shards").select("task", "part", "width", "ids", "offsets")
    schema = "task int, part int, offset long, ids_crc32 long" + ", ids binary" * with_ids
    return places.join(shards.mapInArrow(cut, schema), ["task", "part", "offset"])


def fetch(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """Ids of a few documents (the first copy of each), reading only their index rows and shards."""
    keys = spark.createDataFrame([(d, 0) for d in doc_ids], "doc_id long, copy int")
    places = locate(spark, path, keys).collect()
    out = {}
    for p in places:
        shard = spark.read.parquet(f"{path}/shards").where((F.col("task") == p["task"]) & (F.col("part") == p["part"]))
        first = p["offset"] * F.col("width") + 1
        size = p["n_tokens"] * F.col("width")
        body, width = shard.select(F.substring("ids", first.cast("int"), size.cast("int")), "width").first()
        out[p["doc_id"]] = np.frombuffer(body, f"<u{width}")
    return out
