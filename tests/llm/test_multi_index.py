"""Hard negatives from the multi-index against comparing each anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest

from msgstats.llm import jobs, multi_index

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows: list[tuple[int, list, int]], every: int) -> list[tuple]:
    usable = {i: (y, np.floor(256 * np.array(v, float)).astype(int)) for i, v, y in rows if y is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, y) for i, (y, v) in usable.items() if i != anchor)
        for positive, i, _ in [r for r in scored if r[2] == label][:5]:
            lower = [r for r in scored if r[2] != label and 50 * positive >= 100 * r[0] >= 95 * positive][:3]
            found += [(anchor, i, rank, r[1], -positive, -r[0]) for rank, r in enumerate(lower, 1)]
    return sorted(found)


def test_given_embeddings(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/embeddings.parquet").collect()
    rows = {(r[0], tuple(r[1] or ()), (r[2] + 1) % 10 if r[2] is not None and r[0] % 7 == 0 else r[2]) for r in rows}
    assert sorted(map(tuple, jobs.embedding_hard_negatives(spark, str(odd_tables)).collect())) == _expected(sorted(rows, key=str), 50)


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_close_groups_ties_and_several_rounds_of_anchors(spark, monkeypatch, spread):
    """Near copies let the search stop early; small limits make many blocks and rounds."""
    monkeypatch.setattr(multi_index, "ANCHORS_AT_ONCE", 40)
    monkeypatch.setattr(multi_index, "SCORED_AT_ONCE", 8)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 7))
    rows = [(i, (centres[i % 12] + spread * draw.normal(size=7)).round(2).tolist(), i % 4) for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 4) for i in range(50)]
    rows += [(2000, None, 1), (2005, [None] * 7, 1), (2010, [math.nan] * 7, 1), (2015, [math.inf] * 7, 1), (2020, [1.0] * 7, None)]
    vectors = multi_index.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    stored = [(i, np.float32(v).tolist() if v and v[0] is not None else v, y) for i, v, y in rows]
    assert sorted(map(tuple, multi_index.hard_negatives(vectors, vectors["vec_id"] % 5 == 0).collect())) == _expected(stored, 5)


def test_no_vectors(spark):
    vectors = multi_index.usable_vectors(spark.createDataFrame([], SCHEMA))
    assert multi_index.hard_negatives(vectors, vectors["vec_id"] % 5 == 0).collect() == []
