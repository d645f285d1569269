"""The trie of conversations that share their first turns, without building any conversation's text.

Conversations are rebuilt from stored turns: the head of a base conversation, then a
conversation's own turns after its head. A sequence of turns has a fingerprint, the pair
(sum of turn hash times BASE**place, number of turns) modulo a prime. Such pairs form a
monoid: (s, n) followed by (t, m) is (s + BASE**n * t, n + m). So the fingerprint of every
rebuilt prefix follows from those of the stored conversations by arithmetic alone.

Prefixes with one fingerprint are one node of the trie. Each node keeps a reference to a
stored turn, and all its members' last turns and parents are compared, which proves by
induction that they are equal; should two differ, other bases are taken.

No conversation is gathered in one task. Turns are sorted by range, every task adds up
its part, and parts are joined by the same arithmetic. Sums over subtrees need no walk
along the trie either: each node's value counts for its smallest member, and a node's
subtree is what its members own from its depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from msgstats.functions.shipping import ensure_importable
from msgstats.llm.shared import stored

PRIME = (1 << 31) - 1
#: One fingerprint has a sum for each of these bases.
BASES = (48271, 69621, 1132489760)
LANES = range(len(BASES))
SUMS, TERMS, PARENTS = ([f"{kind}{i}" for i in LANES] for kind in "stp")
NODE = ["depth", *SUMS]
#: Places that one task adds up along a conversation.
STRETCH = 1000
#: Children from which on a node is looked up by broadcast: there are few such nodes.
MANY_CHILDREN = 10_000
#: Conversation ids joined into one text at a time.
IDS_AT_ONCE = 50_000


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo PRIME."""
    result = np.ones(len(exponents), np.uint64)
    square, left = np.uint64(base), exponents.astype(np.uint64)
    while left.any():
        result = np.where(left & np.uint64(1), result * square % np.uint64(PRIME), result)
        square, left = square * square % np.uint64(PRIME), left >> np.uint64(1)
    return result


def _add_up(bases: tuple[int, ...]):
    """Number the turns of sorted conversations and sum up their hashes, within one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, turns, sums = TaskContext.get().partitionId(), None, 0, [0] * len(bases)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["conv_id"].to_numpy()
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            run_of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(ids)]))
            goes_on = (run_of == 0) & (ids[0] == last)
            place = np.arange(len(ids)) - starts[run_of] + turns * goes_on
            out = {"part": np.full(len(ids), part), "conv_id": ids, "place": place}
            for i, base in enumerate(bases):
                hashes = batch[f"x{i}"].to_numpy().astype(np.uint64)
                terms = hashes * powers(base, place) % np.uint64(PRIME)
                total = np.cumsum(terms)
                before = total[starts] - terms[starts]
                total = (total - before[run_of] + np.uint64(sums[i]) * goes_on.astype(np.uint64)) % np.uint64(PRIME)
                out |= {f"s{i}": total.astype(np.int64), f"t{i}": terms.astype(np.int64)}
                sums[i] = int(total[-1])
            last, turns = ids[-1], int(place[-1]) + 1
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()} | {"digest": batch["digest"], "bytes": batch["bytes"]})

    return run


def _summed_turns(conversations: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Every stored turn with its place and the fingerprint of its conversation up to there."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
    hashes = [(F.conv(F.substring(digest, 1 + 7 * i, 7), 16, 10).cast("long") + 1).alias(f"x{i}") for i in LANES]
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(digest).alias("digest"), *hashes,
        F.octet_length(text).cast("long").alias("bytes"), F.monotonically_increasing_id().alias("row"),
    )
    # The row's number lets even equal turns be dealt to several tasks.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest"), F.col("row")]
    kinds = ["part long", "conv_id long", "place long", *[f"s{i} long, t{i} long" for i in LANES], "digest binary", "bytes long"]
    turns = stored(turns, "turns").repartitionByRange(*order).sortWithinPartitions(*order)
    turns = stored(turns.mapInArrow(_add_up(bases), ", ".join(kinds)), "summed-turns")
    return _joined_parts(turns, bases)


def _joined_parts(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Let conversations that several tasks hold run on: at most two for each task do."""
    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.max_by(F.struct(*SUMS), "place").alias("sums"))
    whole = parts.withColumn("parts", F.count("*").over(Window.partitionBy("conv_id"))).where("parts > 1")
    rows, before = [], {}
    for row in whole.orderBy("conv_id", "part").toLocalIterator():
        turns_before, sums = before.get(row["conv_id"], (0, [0] * len(bases)))
        scale = [pow(base, turns_before, PRIME) for base in bases]
        rows.append((row["conv_id"], row["part"], turns_before, *sums, *scale))
        sums = [(s + k * t) % PRIME for s, k, t in zip(sums, scale, row["sums"], strict=True)]
        before = {row["conv_id"]: (turns_before + row["n"], sums)}
    if not rows:
        return turns
    names = ["conv_id", "part", "before", *[f"b{i}" for i in LANES], *[f"k{i}" for i in LANES]]
    earlier = turns.sparkSession.createDataFrame(rows, ", ".join(f"{n} long" for n in names))
    joined = turns.join(F.broadcast(earlier), ["conv_id", "part"], "left")
    scale = [F.coalesce(F.col(f"k{i}"), F.lit(1)) for i in LANES]
    return joined.select(
        "part", "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"),
        *[((F.coalesce(f"b{i}", F.lit(0)) + scale[i] * F.col(f"s{i}")) % PRIME).alias(f"s{i}") for i in LANES],
        *[(scale[i] * F.col(f"t{i}") % PRIME).alias(f"t{i}") for i in LANES],
        "digest", "bytes",
    )


def _prefixes(turns: DataFrame, plans: DataFrame, bases: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """All prefixes of all rebuilt conversations, and every conversation's end.

    A prefix has its node's key, the key of the node above, its last turn's digest and
    bytes, where that turn is stored, and whether its conversation goes on.
    """
    longest = plans.agg(F.max("head")).first()[0] or 0
    early = turns.where(F.col("place") < longest).drop("part")
    heads = plans.select("conv_id", "base_id", "head").join(early.withColumnRenamed("conv_id", "base_id"), "base_id").where("place < head")
    head_ends = heads.groupBy("conv_id").agg(F.count("*").alias("taken"), F.max_by(F.struct(*SUMS), "place").alias("base"))
    cuts = plans.join(early, "conv_id").where("place = head - 1").select("conv_id", F.struct(*SUMS).alias("cut"))
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("own"), F.max_by(F.struct(*SUMS), "place").alias("whole"))
    joined = plans.join(sizes, "conv_id").join(head_ends, "conv_id", "left").join(cuts, "conv_id", "left")
    missing = F.pandas_udf(lambda n: n.map(lambda x: [pow(pow(b, -1, PRIME), int(x), PRIME) for b in bases]), "array<long>")
    taken = F.coalesce("taken", F.lit(0))
    plan = joined.select(
        "conv_id", "head", taken.alias("taken"), (taken + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("turns"), "whole",
        *[F.coalesce(F.col(f"base.s{i}"), F.lit(0)).alias(f"base{i}") for i in LANES],
        *[F.coalesce(F.col(f"cut.s{i}"), F.lit(0)).alias(f"cut{i}") for i in LANES],
        missing(F.col("head") - taken).alias("shift"),
    )
    plan = stored(plan, "rebuilt")

    def after_head(i: int, total: Column) -> Column:
        return (F.col(f"base{i}") + (total - F.col(f"cut{i}") + PRIME) % PRIME * F.col("shift")[i]) % PRIME

    turn = ["digest", "bytes", "turn_conv_id", "turn_place"]
    from_base = heads.join(plan.select("conv_id", "turns"), "conv_id").select(
        "conv_id", (F.col("place") + 1).alias("depth"), *SUMS,
        *[((F.col(f"s{i}") - F.col(f"t{i}") + PRIME) % PRIME).alias(f"p{i}") for i in LANES],
        "digest", "bytes", F.col("base_id").alias("turn_conv_id"), F.col("place").alias("turn_place"), (F.col("place") + 1 < F.col("turns")).alias("goes_on"),
    )
    # By part as well, so that one long conversation is joined by many tasks.
    spread = turns.select("conv_id", "part").distinct().join(plan.drop("whole"), "conv_id")
    depth = F.col("taken") + F.col("place") - F.col("head") + 1
    own = turns.join(spread, ["conv_id", "part"]).where("place >= head").select(
        "conv_id", depth.alias("depth"), *[after_head(i, F.col(f"s{i}")).alias(f"s{i}") for i in LANES],
        *[after_head(i, (F.col(f"s{i}") - F.col(f"t{i}") + PRIME) % PRIME).alias(f"p{i}") for i in LANES],
        "digest", "bytes", F.col("conv_id").alias("turn_conv_id"), F.col("place").alias("turn_place"), (depth < F.col("turns")).alias("goes_on"),
    )
    nothing = {"digest": "binary", "bytes": "long", "turn_conv_id": "long", "turn_place": "long"}
    root = plan.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in SUMS],
        *[F.lit(None).cast("long").alias(c) for c in PARENTS], *[F.lit(None).cast(nothing[c]).alias(c) for c in turn], (F.col("turns") > 0).alias("goes_on"),
    )
    has_own = F.col("turns") > F.col("taken")
    ends = plan.select(F.col("turns").alias("depth"), *[F.when(has_own, after_head(i, F.col(f"whole.s{i}"))).otherwise(F.col(f"base{i}")).alias(f"s{i}") for i in LANES], "conv_id")
    return stored(from_base.unionByName(own).unionByName(root), "prefixes"), stored(ends, "ends")


def _sums_to_the_end(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """For every prefix, the leaves and saved tokens that its conversation owns from there to its end.

    A conversation owns the nodes of which it is the smallest member. It is added up in
    stretches, so that a long one takes many tasks.
    """
    values = nodes.select("conv_id", "depth", "leaf", "saved")
    valued = prefixes.join(values, ["conv_id", "depth"], "left").withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    later = Window.partitionBy("conv_id", "stretch").orderBy(F.desc("depth"))
    totals = valued.groupBy("conv_id", "stretch").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    after = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("conv_id", "stretch", F.sum("leaf").over(after).alias("more_leaves"), F.sum("saved").over(after).alias("more_saved"))
    within = valued.withColumn("leaves", F.sum("leaf").over(later)).withColumn("saved_on", F.sum("saved").over(later))
    zero = F.lit(0)
    return within.join(totals, ["conv_id", "stretch"]).select(
        *NODE, (F.coalesce("leaves", zero) + F.coalesce("more_leaves", zero)).alias("leaves"), (F.coalesce("saved_on", zero) + F.coalesce("more_saved", zero)).alias("saved"),
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows to texts of comma-joined ids; a node has some of them in order."""
    part, piece = TaskContext.get().partitionId(), 0
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in NODE], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)] if len(keys) else [0]
        ids, rows = batch["conv_id"].to_pylist(), []
        for start, end in zip(starts, starts[1:]):
            for at in range(start, end, IDS_AT_ONCE):
                piece += 1
                rows.append((*keys[at].tolist(), part, piece, ",".join(map(str, ids[at : min(end, at + IDS_AT_ONCE)]))))
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "part", "piece", "ids"], r)) for r in rows], schema=pa.schema([*[(c, pa.int64()) for c in [*NODE, "part", "piece"]], ("ids", pa.string())]))


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's texts; they arrive in order and are never held together."""
    schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])
    node, state = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            key = [row[c] for c in NODE]
            if key == node:
                state.update(b"," + row["ids"].encode())
                continue
            if node:
                done.append(dict(zip(schema.names, [*node, state.hexdigest()])))
            node, state = key, hashlib.sha256(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [*node, state.hexdigest()]))], schema=schema)


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per node, the hash of the ids of the conversations that end there."""
    keys = ", ".join(f"{c} long" for c in NODE)
    order = [*NODE, "conv_id"]
    texts = ends.repartitionByRange(*order).sortWithinPartitions(*order).select(*order).mapInArrow(_joined_ids, f"{keys}, part long, piece long, ids string")
    texts = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part", "piece")
    return texts.mapInArrow(_hashed_ids, f"{keys}, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and the smallest member of the node above, ``parent_conv_id``.

    Nodes with very many children are broadcast: there is at most one for each
    MANY_CHILDREN nodes. So their children are not joined by one task.
    """
    above = [(F.col("depth") - 1).alias("depth"), *[F.col(f"p{i}").alias(f"s{i}") for i in LANES]]
    children = nodes.where("depth > 0").select(*above).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, "n_children"), "nodes-with-children")
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), *[F.col(f"s{i}").alias(f"p{i}") for i in LANES], F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    key = ["depth", *PARENTS]
    many = F.broadcast(parents.where(F.col("n_children") >= MANY_CHILDREN).drop("n_children"))
    few = parents.where(F.col("n_children") < MANY_CHILDREN).drop("n_children")
    below = nodes.where("depth > 0")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return root.unionByName(below.join(many, key)).unionByName(below.join(many, key, "left_anti").join(few, key))


def prefix_trie(conversations: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of rebuilt conversations.

    ``conversations`` has conv_id, turn, role and text. Turns are taken in order of turn,
    NULL first, then role and text by their hash; NULL role or text is empty, and a repeated
    row is a turn of its own. Rows without conv_id belong to no conversation. Other columns
    are not read. ``plans`` says how to rebuild each conversation: conv_id (once each),
    base_id and head, for the first ``head`` turns of base_id (all, if fewer; none, if there
    is no such conversation) and then conv_id's own turns after its first ``head``. Without
    plans, conversations stay as they are.

    Returns, for every distinct sequence of first turns: conv_id (the smallest
    conversation that starts so), depth (turns), parent_conv_id (NULL for the root),
    n_convs, n_children, n_leaves and saved_tokens (in the whole subtree; saved are the
    bytes of a node's last text for each conversation but one), ends_sha256 (of the
    comma-joined ids of the conversations that end there), and turn_conv_id and turn_place,
    where the node's last turn is stored. No conversations give no nodes.
    """
    ensure_importable(conversations.sparkSession)
    if plans is None:
        plans = conversations.where("conv_id is not null").select("conv_id").distinct()
        plans = plans.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head"))
    plans = plans.select(*[F.col(c).cast("long").alias(c) for c in ("conv_id", "base_id", "head")])
    bases = BASES
    while True:
        prefixes, ends = _prefixes(_summed_turns(conversations, bases), plans, bases)
        parent = F.struct(*PARENTS)
        nodes = prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), (~F.bool_or("goes_on")).cast("long").alias("leaf"),
            F.min(F.struct("turn_conv_id", "turn_place")).alias("turn"), F.min(parent).alias("above"),
            ((F.min("digest") != F.max("digest")) | (F.min(parent) != F.max(parent))).alias("mixed"),
        )
        saved = (F.col("n_convs") - 1) * F.coalesce("bytes", F.lit(0))
        nodes = stored(nodes.withColumn("saved", saved), "nodes")
        if nodes.where("mixed").isEmpty():
            break
        bases = tuple(base * 16807 % PRIME for base in bases)
    subtrees = _sums_to_the_end(prefixes, nodes).groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    related = _with_parents(nodes.select(*NODE, "above.*", "conv_id", "n_convs", "turn.*"))
    found = related.join(subtrees, NODE).join(_end_hashes(ends), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"), "turn_conv_id", "turn_place",
    )
