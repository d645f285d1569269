"""Journalled loads, stopped at every step and repeated."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from msgstats.plans import loads
from msgstats.plans.loads import load_by_month, load_once
from msgstats.sources.tables import read_table

MARCH, APRIL = 1_772_500_000, 1_775_100_000
#: Made-up deliveries: id 1 comes again in April, id 3 twice in one month, then alone.
ROWS = [
    ("a", 1, MARCH, "1\t1\twin cash"), ("a", 2, MARCH, "x\t1\tbad id"), ("a", 3, MARCH, "3\t0\tone"), ("a", 4, MARCH, "3\t0\ttwo"),
    ("b", 1, APRIL, "1\t0\tagain"), ("b", 2, APRIL, "3\t0\tthree"), ("b", 3, APRIL, "4\t1\tnew"), ("b", 4, APRIL, "bad"), ("b", 4, APRIL, "bad"),
]


def _lines(spark):
    rows = spark.createDataFrame(ROWS, "file_name string, line_no long, seconds long, value string")
    return rows.select("file_name", "line_no", F.timestamp_seconds("seconds").alias("file_time"), "value")


@pytest.mark.parametrize(("kind", "step"), [*[("parquet", n) for n in range(1, 9)], ("catalog", None), ("catalog", 3)])
def test_each_load_takes_effect_once(spark, scratch, monkeypatch, kind, step):
    places = [f"{scratch}/{n}" if kind == "parquet" else f"catalog:{n}_{uuid.uuid4().hex[:8]}" for n in ("messages", "rejects")]
    args = (spark, _lines(spark), *places, f"{scratch}/journal")
    steps = 0

    def stopping(function):
        def run(*args, **kwargs):
            nonlocal steps
            steps += 1
            if steps == step:
                raise RuntimeError("stopped")
            return function(*args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        for name in ("write_table", "_note"):
            patch.setattr(loads, name, stopping(getattr(loads, name)))
        if step:
            with pytest.raises(RuntimeError, match="stopped"):
                load_by_month(*args)
    for _ in range(2):
        load_by_month(*args)
    messages, rejects = (read_table(spark, place) for place in places)
    assert sorted((r["id"], r["content"]) for r in messages.collect()) == [(1, "win cash"), (3, "three"), (4, "new")]
    assert sorted((r["load_id"], r["line_no"], r["reject_reason"]) for r in rejects.collect()) == [
        ("2026-03", 2, "null_id"), ("2026-03", 3, "duplicate_id"), ("2026-03", 4, "duplicate_id"),
        ("2026-04", 1, "existing_id"), ("2026-04", 4, "field_count"), ("2026-04", 4, "field_count"),
    ]


def test_counts_and_refusals(spark, scratch):
    places = [f"{scratch}/{n}" for n in ("messages", "rejects", "journal")]
    counts = load_once(spark, _lines(spark).where("file_name = 'a'"), *places, "first")
    assert {r["reject_reason"]: r["lines"] for r in counts.collect()} == {None: 1, "null_id": 1, "duplicate_id": 2}
    with pytest.raises(ValueError, match="load_id"):
        load_once(spark, _lines(spark), *places, "a/b")
    with pytest.raises(ValueError, match="quarantine"):
        load_once(spark, _lines(spark), places[0], places[0], places[2], "second")
