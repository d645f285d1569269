"""Replacing a stored table, stopped at every step: no stored row is ever out of reach."""

from __future__ import annotations

import uuid

import pytest

from msgstats.sources import tables
from msgstats.sources.tables import TableRef, read_table, table_exists, write_table


class Stopped(RuntimeError):
    pass


def _ids(spark, ref) -> list[int]:
    return sorted(r["id"] for r in read_table(spark, ref).collect())


@pytest.mark.parametrize("layout", [None, ["part"]])
@pytest.mark.parametrize("kind", ["parquet", "catalog"])
@pytest.mark.parametrize("step", range(1, 6))
def test_rows_stay_readable_and_appends_add_to_them(spark, scratch, monkeypatch, kind, layout, step):
    ref = f"{scratch}/table" if kind == "parquet" else f"catalog:t{uuid.uuid4().hex[:8]}"
    old, new = (spark.range(a, b).selectExpr("id", "id % 2 AS part") for a, b in ((0, 4), (10, 16)))
    write_table(old, ref, partition_by=layout)
    steps = 0

    def stopping(function):
        def run(*args):
            nonlocal steps
            steps += 1
            if steps == step:
                raise Stopped
            return function(*args)

        return run

    with monkeypatch.context() as patch:
        for name in ("_save", "_rename", "_find_moved_partitions"):
            patch.setattr(tables, name, stopping(getattr(tables, name)))
        try:
            write_table(new, ref, mode="overwrite")
        except Stopped:
            pass
    assert table_exists(spark, ref)
    before = _ids(spark, ref)
    assert before in ([0, 1, 2, 3], [10, 11, 12, 13, 14, 15])
    write_table(spark.range(99, 100).selectExpr("id", "id % 2 AS part"), ref, mode="append")
    assert _ids(spark, ref) == [*before, 99]
    write_table(new, ref, mode="overwrite")
    assert _ids(spark, ref) == [10, 11, 12, 13, 14, 15]


def test_database_tables_name_the_column_they_are_read_by(spark, monkeypatch):
    """Every command takes table names, so each can read a database in parallel."""
    ref = TableRef.parse("jdbc:mysql://host/db?user=u#messages@id/16")
    assert (ref.url, ref.location, ref.partition_column, ref.partitions) == ("jdbc:mysql://host/db?user=u", "messages", "id", 16)
    assert TableRef.parse("jdbc:mysql://host/db#messages").partition_column is None
    asked = []
    monkeypatch.setattr(tables, "_read_jdbc_partitioned", lambda *args: asked.append(args[2:]))
    read_table(spark, ref)
    assert asked == [("id", 16)]
