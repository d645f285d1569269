"""Shards that keep the mixture, and sequences that waste little."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msgstats.llm import interleave, packing, shared
from msgstats.llm.tokens import tokenizer_path


def test_every_shard_holds_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(shared, "BUCKET_ROWS", 50)  # so that even small sources span buckets
    random.seed(2)
    rows = [(i, random.choice(["hot"] * 6 + ["b", "c", None, "null"]), 0) for i in range(2003)] + [(5, "hot", 0)] * 4
    documents = spark.createDataFrame(rows, "doc_id long, source string, shard int")
    placed = interleave.interleave(documents, shards=7, identity=["doc_id"]).collect()
    assert sorted((r["doc_id"], r["source"] or "") for r in placed) == sorted((i, s or "") for i, s, _ in rows)
    slots, mixture = defaultdict(list), Counter((r["source"], r["shard"]) for r in placed)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sizes = Counter(r["source"] for r in placed)
    for source, size in sizes.items():
        off = 1 + len(sizes) * size / len(placed)
        assert all(abs(mixture[source, k] - size / 7) <= off for k in range(7))
    again = interleave.interleave(documents.repartition(5), shards=7, identity=["doc_id"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, placed))
    assert interleave.interleave(documents.limit(0), shards=7, identity=["doc_id"]).count() == 0


def test_many_single_rows_leave_the_mixture_even(spark):
    rows = [(i, f"single {i}") for i in range(2000)] + [(2000 + i, "big") for i in range(2000)]
    placed = interleave.interleave(spark.createDataFrame(rows, "doc_id long, source string"), shards=10, identity=["doc_id"])
    big = Counter(r["shard"] for r in placed.where("source = 'big'").collect())
    assert len(big) == 10 and all(150 <= n <= 250 for n in big.values())


def test_patterns_use_every_piece_once():
    random.seed(1)
    for capacity, counts in [(10, {3: 5, 4: 7, 10: 2, 1: 1}), (4096, Counter(random.choices(range(1, 4097), k=5000))), (5, {})]:
        used, copies = Counter(), 0
        for times, pattern in packing.pack_lengths(counts, capacity):
            assert sum(pattern) <= capacity
            copies += times
            used.update({k: n * times for k, n in Counter(pattern).items()})
        assert used == Counter(counts)
        least = -(-sum(k * n for k, n in counts.items()) // capacity)
        assert copies <= least * 1.15 + 1


def test_smallest_piece_gives_way_to_two_that_fit_tightly():
    # Greedily 6 + 3 leaves 1 of 10 unused; 6 + 2 + 2 fills it.
    assert packing.pack_lengths({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def test_documents_survive_packing(spark):
    long = "Long words and, more words. " * 40
    rows = [(1, "Hello there"), (2, None), (3, ""), (4, long), (5, long), (4, "again"), (None, "no id")]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, offset int")
    with open(tokenizer_path()) as file:
        spelled = file.read()
    pieces = packing.token_pieces(documents, spelled, end_id=1, capacity=64, with_ids=True)
    placed = packing.pack(shared.stored(pieces, "pieces"), 64, ["doc_id", "piece", "ids_crc32"])
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.training_sequences(placed).collect()}
    found = defaultdict(list)
    for r in placed.orderBy("start").collect():
        found[r["doc_id"]].append(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tolist())
    tokenizer = Tokenizer.from_str(spelled)
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert {k: sorted(sum(v, [])) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert sum(found[5], []) == expected[5]
    assert max(map(len, sequences.values())) <= 64


def test_pieces_are_read_from_the_sequences(spark):
    documents = spark.createDataFrame([(i, "some words " * (i * 7 % 50)) for i in range(60)], "doc_id long, text string")
    with open(tokenizer_path()) as file:
        spelled = file.read()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    sequences = shared.stored(packing.pack_documents(documents, spelled, end_id=1, capacity=64), "sequences")
    expected = packing.token_pieces(documents, spelled, end_id=1, capacity=64).select(columns).collect()
    assert sorted(packing.unpacked(sequences).select(columns).collect()) == sorted(expected)
    # Made up for the test: sequences cut short must show in what is read from them.
    short = sequences.withColumn("ids", F.expr("substring(ids, 1, 4)"))
    assert packing.unpacked(short).agg(F.sum("length")).first()[0] == sequences.count()
