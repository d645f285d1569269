"""The trie of shared conversation starts against one built from whole texts."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

from msgstats.llm import jobs, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plan(c: int) -> tuple[int, int]:
    return c - c % 5, zlib.crc32(str(c).encode()) % 9


def _expected(rows, plan=_plan) -> list[tuple]:
    stored = defaultdict(list)
    for r in rows:
        stored[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    stored = {c: [turn[2:] for turn in sorted(turns)] for c, turns in stored.items()}
    rebuilt = {c: tuple(stored.get(plan(c)[0], [])[: plan(c)[1]] + turns[plan(c)[1] :]) for c, turns in stored.items()}
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def _found(trie) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.select(*COLUMNS).collect())


def test_branches_of_given_conversations(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/conversations.parquet").collect()
    assert _found(jobs.shared_conversation_starts(spark, str(odd_tables))) == _expected(rows)


def test_long_and_repeated_conversations_over_many_tasks(spark, monkeypatch):
    """One conversation holds most turns, another is repeated often, and small limits cut both up."""
    for limit in ("STRETCH", "MANY_CHILDREN", "IDS_AT_ONCE"):
        monkeypatch.setattr(prefix_trie, limit, 3)
    rows = [(1, turn, "user", f"turn {turn % 7}") for turn in range(400)]  # made-up chat turns
    rows += [(c, turn, "user", f"turn {turn}") for c in range(10, 60) for turn in range(3)]
    rows += [(c, 3, "user", f"own {c}") for c in range(10, 30)] + [(70, None, None, None), (70, None, None, None), (None, 1, "user", "lost")]
    table = spark.createDataFrame(rows, SCHEMA)
    known = [dict(zip(("conv_id", "turn", "role", "text"), r)) for r in rows if r[0] is not None]
    plans = spark.createDataFrame([(c, *_plan(c)) for c in {r["conv_id"] for r in known}], "conv_id long, base_id long, head long")
    assert _found(prefix_trie.prefix_trie(table, plans)) == _expected(known)
    assert _found(prefix_trie.prefix_trie(table)) == _expected(known, lambda c: (c, 0))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_fingerprints_of_different_turns_are_told_apart(spark, monkeypatch):
    """With a base of 1 the order of turns does not count until other bases are taken."""
    monkeypatch.setattr(prefix_trie, "BASES", (1, 1, 1))
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert _found(prefix_trie.prefix_trie(table)) == _expected([dict(zip(("conv_id", "turn", "role", "text"), r)) for r in rows], lambda c: (c, 0))
