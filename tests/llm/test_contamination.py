"""Benchmark windows found and removed, against a search window by window."""

from __future__ import annotations

import random
import re

import pytest

from msgstats.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items, size):
    words = words_of(text)
    hit, found = [False] * len(words), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(size, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1 if own else 0):
            if tuple(words[i : i + n]) in windows:
                hit[i : i + n] = [True] * n
                found.add(item_id)
    return len(words), sum(hit), sorted(found - {None})


@pytest.fixture(scope="module")
def made_up():
    random.seed(4)

    def text(n):
        return " ".join(random.choices(["a", "b", "c", "É", "x1"], k=n))

    items = [(i, text(random.randint(1, 9))) for i in range(12)] + [(12, None), (13, ""), (14, "..!"), (None, "a a a a a"), (3, text(6))]
    texts = [text(random.randint(0, 60)) for _ in range(200)] + [None, "", "A,b;C", "a " * 3000, items[0][1], items[0][1].upper()]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("block_words", [200_000, 5])
def test_finds_every_window(spark, made_up, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    documents, items = made_up
    found = contamination.find_contamination(
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items[:6] + items[-4:], "item_id long, text string"),
        window=5,
    )
    got = {r["doc_id"]: (r["found"]["n_words"], r["found"]["n_hit"], r["found"]["item_ids"]) for r in found.collect()}
    assert got == {i: expected(text, items[:6] + items[-4:], 5) for i, text in documents}


def test_removes_passages_and_leaves_clean_texts_alone(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    tail = " ".join(f"word{i}" for i in range(40))
    rows = [
        (1, f"Before, {item} after. {tail}"),
        (2, item),
        (3, tail + "  \n untouched\t "),
        (4, None),
        (5, f"one two three four {item[item.index('one'):]} five six seven eight nine ten {tail}"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in contamination.remove_contamination(documents, items).collect()}
    assert set(clean) == {1, 3, 4, 5}
    assert clean[1].split() == ["Before,", "after.", *tail.split()]
    assert clean[3] == rows[2][1] and clean[4] is None
    assert all(expected(text, [(7, item)], 10)[1] == 0 for text in clean.values())


@pytest.mark.parametrize("block_words", [200_000, 1])
def test_nothing_is_left_when_one_cut_joins_the_halves_of_another_window(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    inner, outer = ([f"{name}{i}" for i in range(10)] for name in ("in", "out"))
    tail = [f"word{i}" for i in range(60)]
    nested = " ".join([*outer[:5], *inner[:4], *outer, *inner[4:], *outer[5:], *tail])
    documents = spark.createDataFrame([(1, nested, 7), (2, " ".join(tail), 8)], "doc_id long, text string, _cut int")
    for items in ([inner, outer], [outer, inner]):
        given = list(enumerate(map(" ".join, items)))
        clean = contamination.remove_contamination(documents, spark.createDataFrame(given, "item_id long, text string"))
        assert clean.columns == documents.columns
        rows = {r["doc_id"]: r for r in clean.collect()}
        assert {i: r["_cut"] for i, r in rows.items()} == {1: 7, 2: 8}
        assert all(r["text"].split() == tail for r in rows.values())


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b", 9)], "doc_id long, text string, found int")
    none = spark.createDataFrame([], "item_id long, text string")
    row = contamination.find_contamination(documents, none).first()
    assert (row["found"]["n_words"], row["found"]["n_hit"], row["found"]["item_ids"]) == (2, 0, [])
    assert contamination.find_contamination(documents.limit(0), none).count() == 0
