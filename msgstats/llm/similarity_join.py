"""Exact Jaccard similarity of documents' word shingles, by PartEnum signatures.

Two similar sets of nearly equal size differ in few elements. Hash the elements into
more parts than that: most parts then hold the same elements in both sets. A set's
signatures are its parts, one by one, and subsets of its empty parts; two similar sets
share at least one, and dissimilar ones hardly ever do. Larger sets have groups of three
parts, and a signature is two parts of a group: it holds more elements, so that documents
with a short common passage rarely share one. Sets that share a signature form clusters.
Documents with a long common passage may still share one, so a cluster is first
divided by parity sketches, which are small and never tell similar sets apart; inside
what is left every pair is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import ceil, comb, exp, floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.llm.components import components
from msgstats.llm.shared import extended, prepare_workers, stored, without
from msgstats.llm.words import SPACED, chunks, mix, split_words, windows
from msgstats.operators.sizing import broadcast_if_small

#: Sets compared with each other in one task, at most twice as many.
BLOCK_SETS = 1000
#: Signatures that a task gathers before it hands them on, and that one merging task expects.
FLUSH_SIGNATURES = 2_000_000
#: Sets that can differ in so many elements have groups of parts.
GROUPED = 16
#: Parts of a group.
GROUP = 3
#: One group more than needed for so many differing elements.
SPARE = 20
#: Times that a set with many empty parts is hashed to groups again.
GROUPINGS = 4

_SALT = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = np.triu_indices(GROUP, 1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and the bounds of each text's.

    Words are parted by ASCII white space and A-Z lower-cased. A text of fewer words than
    ``size`` has one shingle of all its words; one without words has none.
    """
    words = split_words(texts, SPACED, lower=True)
    hashes, counts = words.hashes(), words.counts()
    values, at = windows(hashes, words.bounds, size)
    bounds = np.searchsorted(at, words.bounds)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[a:b].sort()
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            own = hashes[words.bounds[short][:, None] + np.arange(length)].ravel()
            whole, _ = windows(own, np.arange(0, len(own) + 1, length), length)
            place = np.searchsorted(owner, short)
            values, owner = np.insert(values, place, whole + np.uint64(length)), np.insert(owner, place, short)
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 63-bit id of each set's elements, shifted left: the lowest bit is free. 0 for an empty set."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ _SALT), dtype=np.uint64)])
    size = np.diff(bounds)
    ids = mix((total[bounds[1:]] - total[bounds[:-1]]) ^ size.astype(np.uint64)) & ~np.uint64(1)
    return np.where(size > 0, ids, np.uint64(0))


def parity_sketches(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Each set's elements hashed to about two bits apiece; a bit tells if their number is odd.

    Every element that only one of two sets has flips one bit, so two sketches never differ
    in more bits than the sets in elements. Their sizes are powers of two: see ``folded``.
    """
    hashes, found = mix(values + _SALT), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        bits = 1 << max(6, (2 * (b - a) - 1).bit_length())
        odd = np.bincount((hashes[a:b] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        found.append(np.packbits(odd.astype(np.uint8)).tobytes() if b > a else b"")
    return found


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of bits, all folded to the size of the smallest."""
    size = min(map(len, sketches))
    rows = np.zeros((len(sketches), size), np.uint8)
    for row, sketch in zip(rows, sketches, strict=True):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, size), axis=0)
    return rows


def _agreeing(differing: int, smallest: int) -> int:
    """How many more parts to make than can differ: the size of the subsets of empty parts.

    Two unrelated sets should hardly ever have the same such subset empty, and a set
    should have few of them. ``smallest`` is the size of the scope's smallest sets, which have the most empty
    parts: about normally distributed. Four deviations above the mean there may be 300
    subsets, and a million seven deviations above, which no corpus reaches.
    """
    best, least = 1, 2.0
    for agreeing in range(1, differing + 4):
        parts = differing + agreeing
        share = exp(-smallest / parts)
        mean, deviation = parts * share, sqrt(parts * share * (1 - share))
        usual, most = (min(parts, ceil(mean + k * deviation)) for k in (4, 7))
        if comb(usual, agreeing) <= 300 and comb(most, agreeing) <= 1_000_000 and share**agreeing < least:
            best, least = agreeing, share**agreeing
            if least <= 1e-4:
                break
    return best


class Scopes:
    """Size bands and, for sets of two neighbouring bands, the number of parts.

    Band i ends at the largest size that can be similar to the band's first; similar sets
    are thus in the same or in neighbouring bands. Scope i compares sets of band i with
    each other and with those of band i - 1.
    """

    def __init__(self, similarity: int, largest: int):
        self.ends = []
        size = 1
        while size <= largest:
            self.ends.append(max(size, size * 100 // similarity))
            size = self.ends[-1] + 1
        self.ends.append(size * 100 // similarity)
        # Most elements in which two similar sets of the scope can differ.
        self.differing = [floor(2 * end * (100 - similarity) / (100 + similarity)) for end in self.ends]
        starts = [1, *(end + 1 for end in self.ends[:-1])]
        # So many parts agree at least, whatever the two sets are.
        self.agreeing = [_agreeing(k, starts[max(i - 1, 0)]) for i, k in enumerate(self.differing)]

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, sizes)

    def signatures(self, values: np.ndarray, scope: int) -> np.ndarray:
        """Hashes of which two similar sets share at least one."""
        found = []
        for turn in range(GROUPINGS if self.differing[scope] >= GROUPED else 0):
            some, enough = self._of_groups(values, scope, turn)
            found.append(some)
            if enough:
                return np.concatenate(found)
        return np.concatenate([*found, self._of_parts(values, scope)])

    def _of_groups(self, values: np.ndarray, scope: int, turn: int) -> tuple[np.ndarray, bool]:
        """Signatures of two parts of a group each, and whether they suffice for this set.

        Fewer than two parts of a group agree only if all others differ, in an element each.
        There are ``spare`` more groups than can differ so much. Only if the parts that agree
        there are all empty do similar sets share no signature; both then have ``spare``
        groups with two empty parts, and both are hashed again.
        """
        spare = self.differing[scope] // SPARE + 2
        groups = self.differing[scope] // (GROUP - 1) + spare
        seed = mix(np.array([(turn + 1 << 32) + scope], np.uint64) * _SALT)
        content = np.zeros(GROUP * groups, np.uint64)
        np.add.at(content, (mix(values ^ seed) % np.uint64(GROUP * groups)).astype(np.int64), mix(values + seed))
        one, other = (content.reshape(groups, GROUP)[:, k] for k in _PAIRS)
        filled = (one | other) != 0
        place = np.arange(filled.size, dtype=np.uint64).reshape(filled.shape) * _SALT
        found = mix(mix(one + place) ^ other ^ seed)[filled]
        return found, np.count_nonzero(~filled.all(axis=1)) < spare

    def _of_parts(self, values: np.ndarray, scope: int) -> np.ndarray:
        """Signatures of one part each, and of subsets of the empty parts."""
        agreeing = self.agreeing[scope]
        parts = self.differing[scope] + agreeing
        seed = mix(np.array([scope + 1], np.uint64) * _SALT)
        part = (mix(values ^ seed) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        filled = np.bincount(part, minlength=parts)
        full = np.flatnonzero(filled)
        first = np.cumsum(filled)[full] - filled[full]
        content = np.add.reduceat(mix(values[order] + seed), first) if len(full) else np.zeros(0, np.uint64)
        found = mix(content ^ (full.astype(np.uint64) * _SALT))
        empty = np.flatnonzero(filled == 0)
        if len(empty) >= agreeing:
            # The agreeing parts may all be empty ones; every subset of that many is a signature.
            marks = mix(empty.astype(np.uint64) + seed)
            subsets = [sum(map(int, c)) & 0xFFFFFFFFFFFFFFFF for c in combinations(marks, agreeing)]
            found = np.concatenate([found, mix(np.array(subsets, np.uint64) ^ seed)])
        return found


def _first_of_each(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, ...]:
    """The smallest node of every signature, and links from it to the signature's other nodes."""
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    head = np.ones(len(node), bool)
    head[1:] = signature[1:] != signature[:-1]
    first = node[head][np.cumsum(head) - 1]
    other = node != first
    links = np.unique(np.stack([node[other], first[other]], axis=1), axis=0) if other.any() else np.zeros((0, 2), np.uint64)
    return signature[head], node[head], links


def _packed(signature: np.ndarray, node: np.ndarray) -> bytes:
    """Signatures with their nodes, which have many each: every node once, then its number with each signature."""
    nodes, which = np.unique(node, return_inverse=True)
    return np.array([len(signature)], np.uint64).tobytes() + signature.tobytes() + nodes.tobytes() + which.astype(np.uint32).tobytes()


def _unpacked(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int(np.frombuffer(body, np.uint64, 1)[0])
    which = np.frombuffer(body, np.uint32, offset=len(body) - 4 * n)
    nodes = np.frombuffer(body[8 * (n + 1) : len(body) - 4 * n], np.uint64)
    return np.frombuffer(body, np.uint64, n, 8), nodes[which]


def _candidate_links(documents: DataFrame, text: str, size: int, scopes: Scopes, buckets: int) -> DataFrame:
    """Links (a, b) that connect all nodes which share a signature.

    A node is a set in one of its two scopes: the set's id, its lowest bit 1 in the scope
    of the next band. Each task first links the nodes it holds itself and sends on one
    node per signature, so a signature that very many sets share stays small.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        count, turn = 0, 0

        def flush() -> pa.RecordBatch:
            signature, node, links = _first_of_each(*(np.concatenate(x) for x in zip(*held, strict=True)))
            bucket = (mix(signature) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            parts = [_packed(signature[own], node[own]) for own in np.split(order, first[1:])]
            # Links found here only pass through, in groups of their own.
            groups = [*present.tolist(), buckets + turn % buckets]
            return pa.record_batch({"bucket": groups, "body": pa.array([*parts, links.tobytes()], pa.binary())})

        for batch in chunks(batches, text):
            values, bounds = shingle_sets(batch.column(text), size)
            ids = set_ids(values, bounds)
            bands = scopes.band(np.diff(bounds))
            for i in np.flatnonzero(ids):
                own = values[bounds[i] : bounds[i + 1]]
                for later in (0, 1):
                    found = scopes.signatures(own, int(bands[i]) + later)
                    held.append((found, np.full(len(found), ids[i] | np.uint64(later))))
                    count += len(found)
            if count >= FLUSH_SIGNATURES:
                yield flush()
                held, count, turn = [], 0, turn + 1
        if held:
            yield flush()

    def merge(group: pa.Table) -> pa.Table:
        bodies = group["body"].to_pylist()
        if group["bucket"][0].as_py() >= buckets:
            links = np.concatenate([np.frombuffer(b, np.uint64) for b in bodies]).reshape(-1, 2)
        else:
            links = _first_of_each(*(np.concatenate(x) for x in zip(*map(_unpacked, bodies), strict=True)))[2]
        return pa.table({"a": links[:, 0].astype(np.int64), "b": links[:, 1].astype(np.int64)})

    parts = documents.select(text).mapInArrow(emit, "bucket long, body binary")
    return parts.groupBy("bucket").applyInArrow(merge, "a long, b long")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that connect just those of the sets that exact similarity connects, one less than the sets of each group."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    times = np.diff(np.append(first, len(values)))
    shared = np.zeros((n, n), np.float32)
    common = first[times >= 32]
    for start in range(0, len(common), 2048):  # elements of many sets: by matrix products
        some = common[start : start + 2048]
        has = np.zeros((n, len(some)), np.float32)
        for k, at in enumerate(some):
            has[owner[at : at + times[np.searchsorted(first, at)]], k] = 1
        shared += has @ has.T
    rare = np.repeat(times < 32, times)
    values, owner = values[rare], owner[rare]
    pairs = np.zeros(n * n, np.int64)
    for step in range(1, 32):  # elements of few sets: pair by pair
        same = np.flatnonzero(values[step:] == values[:-step])
        if not len(same):
            break
        pairs += np.bincount(owner[same] * n + owner[same + step], minlength=n * n)
    pairs = pairs.reshape(n, n)
    shared += pairs + pairs.T
    return _spanning_links(ids, 100 * shared >= similarity * (sizes[:, None] + sizes[None, :] - shared))


def link_sketches(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], similarity: int) -> list[tuple[int, int]]:
    """Links that connect all sets which may be similar: their sketches differ in few enough bits."""
    rows = folded(sketches)
    differing = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, rows.shape[1], 256):
        signs = 1 - 2 * np.unpackbits(rows[:, start : start + 256], axis=1).astype(np.float32)
        differing += (signs.shape[1] - signs @ signs.T) / 2
    return _spanning_links(ids, (100 + similarity) * differing <= (100 - similarity) * (sizes[:, None] + sizes[None, :]))


def _spanning_links(ids: np.ndarray, similar: np.ndarray) -> list[tuple[int, int]]:
    links, unseen = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if not unseen[root]:
            continue
        unseen[root], todo = False, [root]
        while todo:
            new = np.flatnonzero(similar[todo.pop()] & unseen)
            unseen[new] = False
            todo += new.tolist()
            links += [(int(ids[root]), int(ids[k])) for k in new]
    return links


def _linked_in_blocks(members: DataFrame, contents: DataFrame, link: Callable[[pa.Table], list]) -> DataFrame:
    """Links (a, b) that ``link`` finds within clusters (_set, _cluster), whose sets have ``contents``.

    A cluster is cut into blocks of BLOCK_SETS; each pair of blocks is a task of its own.
    """
    sizes = members.groupBy("_cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("_set"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    groups = members.join(sizes, "_cluster").withColumn("_pair", F.explode(pairs)).join(contents, "_set")

    def linked(group: pa.Table) -> pa.Table:
        links = link(group)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return groups.groupBy("_cluster", "_pair").applyInArrow(linked, "a long, b long")


def _possible_links(facts: DataFrame, clusters: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of the clusters, by their sketches alone."""
    members = clusters.select(F.col("node").bitwiseAND(F.lit(-2)).alias("_set"), F.col("root").alias("_cluster"))
    sketches = facts.select("_set", "n_shingles", "sketch").dropDuplicates(["_set"])

    def link(group: pa.Table) -> list[tuple[int, int]]:
        sizes = group["n_shingles"].to_numpy()
        return link_sketches(group["_set"].to_numpy(), sizes, group["sketch"].to_pylist(), similarity)

    return _linked_in_blocks(members, sketches, link)


def _verified_links(
    keyed: DataFrame, facts: DataFrame, clusters: DataFrame, similarity: int, size: int, text: str
) -> DataFrame:
    """Links (a, b) between sets that connect what exact similarity connects within the clusters."""
    members = clusters.select(F.col("node").alias("_set"), F.col("root").alias("_cluster"))
    # One document for each set that has to be compared; only their texts are read again.
    wanted = facts.join(members.select("_set"), "_set").groupBy("_set").agg(F.min("_key").alias("_key"))
    chosen = keyed.select("_key", text).join(broadcast_if_small(wanted.select("_key").distinct()), "_key")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            values, bounds = shingle_sets(batch.column(text), size)
            bodies = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            ids = pa.array(set_ids(values, bounds).astype(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(bodies, pa.binary())], names=["_set", "shingles"])

    spelled = chosen.select(text).mapInArrow(spell, "_set long, shingles binary").dropDuplicates(["_set"])

    def link(group: pa.Table) -> list[tuple[int, int]]:
        sets = [np.frombuffer(b, np.uint64) for b in group["shingles"].to_pylist()]
        return link_sets(group["_set"].to_numpy(), sets, similarity)

    return _linked_in_blocks(members, spelled, link)


def similar_documents(documents: DataFrame, similarity: int = 85, size: int = 4, text: str = "text") -> DataFrame:
    """The class of every document (doc_id, text): row_key, doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``size`` words (see ``shingle_sets``). Two
    documents link if 100 * intersection >= ``similarity`` * union. component_id is the
    smallest doc_id that links reach; NULL only if no document there has a doc_id. A
    document without words links with nothing. row_key is a hash of doc_id and text, by
    which the result can be joined to the documents.

    Every link counts: a cluster of many nearly equal documents is cut into blocks of
    BLOCK_SETS distinct sets, and each pair of blocks is compared in a task of its own.
    Equal sets are one set throughout. Other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    keyed = documents.select("doc_id", text, row_key("doc_id", text).alias("_key"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            values, bounds = shingle_sets(batch.column(text), size)
            new = {"n_shingles": np.diff(bounds).astype(np.int64), "_set": set_ids(values, bounds).astype(np.int64)}
            new["sketch"] = pa.array(parity_sketches(values, bounds), pa.binary())
            yield pa.record_batch({c: batch.column(c) for c in ("doc_id", "_key")} | new)

    facts = extended(keyed.drop(text), {"n_shingles": "long", "_set": "long", "sketch": "binary"})
    facts = stored(keyed.select("doc_id", "_key", text).mapInArrow(measure, facts), "sets")
    largest, total = facts.agg(F.max("n_shingles"), F.sum("n_shingles")).first()
    scopes = Scopes(similarity, largest or 1)
    # Sets have up to twice as many signatures as elements.
    buckets = 2 * (total or 0) // FLUSH_SIGNATURES + 1
    clusters = components(_candidate_links(documents, text, size, scopes, buckets))
    clusters = components(_possible_links(facts, clusters, similarity))
    links = _verified_links(keyed, facts, clusters, similarity, size, text)
    roots = components(links).select(F.col("node").alias("_set"), F.col("root").alias("_root"))

    # A document without words stands for itself: an odd number, which no set has.
    itself = F.col("_key").bitwiseOR(F.lit(1))
    placed = facts.drop("sketch").withColumn("_set", F.when(F.col("n_shingles") > 0, F.col("_set")).otherwise(itself))
    placed = placed.join(roots, "_set", "left").withColumn("_root", F.coalesce("_root", "_set"))
    smallest = placed.groupBy("_root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "_root").select(F.col("_key").alias("row_key"), "doc_id", "n_shingles", "component_id")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The hash of a document that ``similar_documents`` returns."""
    return F.xxhash64(doc_id, text)


def one_of_each(documents: DataFrame, similarity: int = 80, size: int = 5, text: str = "text") -> DataFrame:
    """Documents without near copies: of each component only the document with the smallest doc_id.

    Documents with a NULL doc_id go first, fully repeated rows are one document, and
    documents without words all stay unless repeated. All columns are kept.
    """
    placed = similar_documents(documents, similarity, size, text)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    group = F.when(F.col("component_id").isNull() | (F.col("n_shingles") == 0), F.col("row_key"))
    chosen = placed.groupBy("component_id", group.alias("_alone")).agg(F.min(order).alias("_first"))
    chosen = chosen.select(F.col("_first.row_key").alias("_key")).distinct()
    keyed = without(documents, "_key").withColumn("_key", row_key("doc_id", text))
    left = keyed.join(broadcast_if_small(chosen), "_key", "left_semi")
    if placed.groupBy("row_key").count().where("count > 1").limit(1).count():
        left = left.dropDuplicates(["_key"])  # moves the texts, so only where rows repeat
    return left.drop("_key")
