"""Classes of similar documents, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from msgstats.llm import similarity_join

WORD = re.compile("[^\x20\x09-\x0d]+")


def classes(rows, similarity, size):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {(rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows))}


@pytest.fixture(scope="module")
def near_copies():
    random.seed(6)

    def word():
        return f"w{random.randint(0, 400)}"

    rows = []
    for length in [3, 4, 5, 8, 12, 20, 40, 90, 90, 300]:
        base = [word() for _ in range(length)]
        for _ in range(14):
            copy = list(base)
            for _ in range(random.randint(0, max(1, length // 25))):
                copy[random.randrange(length)] = word()
            rows.append(" ".join(copy))
    rows += ["", None, " \n ", "a", "A", "a b", "a  b", "one two three four", "one two three"]
    return [(1000 - i, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize(("similarity", "size", "block"), [(85, 4, 1000), (80, 5, 1000), (85, 4, 3), (60, 2, 1000)])
def test_equals_comparison_of_all_pairs(spark, near_copies, monkeypatch, similarity, size, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block)
    documents = spark.createDataFrame(near_copies, "doc_id long, text string")
    got = similarity_join.similar_documents(documents, similarity, size).collect()
    assert len(got) == len(near_copies)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == classes(near_copies, similarity, size)


def test_similar_sets_share_a_signature():
    chance = np.random.default_rng(3)
    scopes = similarity_join.Scopes(85, 5000)
    for size in (7, 10, 33, 120, 700, 4000):
        for _ in range(30):
            common = chance.integers(0, 2**63, size, dtype=np.uint64)
            most = size * 15 // 85  # so many further elements keep the similarity at 0.85
            cut = chance.integers(0, most + 1)
            a = np.concatenate([common, chance.integers(0, 2**63, cut, dtype=np.uint64)])
            b = np.concatenate([common, chance.integers(0, 2**63, most - cut, dtype=np.uint64)])
            scope = max(scopes.band(np.array([len(a), len(b)])))
            assert np.intersect1d(scopes.signatures(a, scope), scopes.signatures(b, scope)).size


def test_sets_with_many_empty_parts_share_a_signature(monkeypatch):
    monkeypatch.setattr(similarity_join, "SPARE", 10**9)  # hardly any spare group: many sets are hashed again
    chance = np.random.default_rng(8)
    scopes = similarity_join.Scopes(80, 2000)
    again = 0
    for size in chance.integers(80, 1500, 400):
        a = chance.integers(1, 2**63, size, dtype=np.uint64)
        b = a[: -(-size * 80 // 100)]
        scope = max(scopes.band(np.array([len(a), len(b)])))
        again += not scopes._of_groups(b, scope, 0)[1]
        assert np.intersect1d(scopes.signatures(a, scope), scopes.signatures(b, scope)).size
    assert again > 20


def test_documents_with_a_short_common_passage_rarely_share_a_signature():
    chance = np.random.default_rng(9)
    scopes = similarity_join.Scopes(80, 2000)
    passage = chance.integers(1, 2**63, 100, dtype=np.uint64)
    scope = int(scopes.band(np.array([400]))[0])
    found = [scopes.signatures(np.append(passage, chance.integers(1, 2**63, 300, dtype=np.uint64)), scope) for _ in range(60)]
    linked = sum(np.intersect1d(a, b).size > 0 for i, a in enumerate(found) for b in found[:i])
    assert linked < 0.2 * 60 * 59 / 2


def test_sketches_link_all_similar_sets_and_part_those_with_a_common_passage():
    chance = np.random.default_rng(4)
    passage = chance.integers(0, 2**63, 60, dtype=np.uint64)
    sets = [np.concatenate([passage, chance.integers(0, 2**63, n, dtype=np.uint64)]) for n in (140, 141, 150, 170)]
    for size in (63, 64, 65, 200, 5000):  # each with a set just similar enough, whatever the sketches' sizes
        common = chance.integers(0, 2**63, size, dtype=np.uint64)
        sets += [common, np.concatenate([common, chance.integers(0, 2**63, size * 15 // 85, dtype=np.uint64)])]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sketches = similarity_join.parity_sketches(np.concatenate(sets), bounds)

    def linked(some):
        return similarity_join.link_sketches(np.array(some), np.diff(bounds)[some], [sketches[i] for i in some], 85)

    assert linked([0, 1, 2, 3]) == []
    for i in range(4, len(sets), 2):
        assert linked([i, i + 1]) == [(i, i + 1)]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, 1), (2, text, 2), (9, text + " end", 3), (4, "other words entirely different here", 4)]
    rows += [(4, "other words entirely different here", 4), (None, text, 5), (7, None, 6), (8, "", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    left = similarity_join.one_of_each(documents)
    assert left.columns == documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 4, 7, 8]
    assert similarity_join.one_of_each(documents.limit(0)).count() == 0
