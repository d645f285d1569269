"""Running the SQL of expected results in DuckDB over the same Parquet tables, and comparing."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("sms_lines", "message_store", "lexicon", "stopwords", "word_store")
SQL_DIR = Path(__file__).resolve().parents[1] / "msgstats" / "plans" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(tables_dir: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir, sql: str, limit_report: int = 5) -> int:
    """Assert the Spark result and the DuckDB result hold the same rows (as multisets)."""
    columns, expected = duck_rows(tables_dir, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if got != want:
        missing = list((want - got).items())[:limit_report]
        extra = list((got - want).items())[:limit_report]
        raise AssertionError(
            f"rows differ: {sum((want - got).values())} missing, {sum((got - want).values())} extra;"
            f"\nmissing e.g. {missing}\nextra e.g. {extra}"
        )
    return sum(want.values())
