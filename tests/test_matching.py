"""Closest known spam of each delivered line, against comparing every line with every message."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from msgstats.plans import jobs


def _shingles(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2)) or frozenset([text] if text else [])


def _expected(texts: set[str], known: list[tuple[int, str]], threshold: float) -> dict[str, tuple[int, float]]:
    sets = [(i, _shingles(t)) for i, t in known if t]
    found = {}
    for text in texts:
        own = _shingles(text)
        scored = [(-len(own & s) / len(own | s), i) for i, s in sets if min(len(own), len(s)) >= threshold * max(len(own), len(s)) - 1e-9 and own]
        if scored and -min(scored)[0] >= threshold:
            found[text] = (min(scored)[1], -min(scored)[0])
    return found


def test_given_lines(spark, data_root):
    tables = str(data_root / "sf0.001")
    parsed = jobs.parse_lines(spark, tables).where(F.col("content").isNotNull()).select("file_name", "line_no", "content").distinct().collect()
    known = [tuple(r) for r in jobs.table(spark, tables, "message_store").where("true_label = 1").select("id", "content").collect()]
    best = _expected({r["content"] for r in parsed}, known, 0.8)
    expected = {(r["file_name"], r["line_no"], *best[r["content"]]) for r in parsed if r["content"] in best}
    found = jobs.known_spam_matches(spark, tables).collect()
    assert len(found) == len(expected) > 0 and set(map(tuple, found)) == expected
