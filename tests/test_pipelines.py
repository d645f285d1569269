"""End-to-end loads and word tables written to Parquet folders and catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from msgstats.operators.parse import parse_lines, validate_lines
from msgstats.operators.quality import word_key_conflicts
from msgstats.operators.stats import (
    class_word_counts,
    combine_class_counts,
    vocabulary,
    word_stats,
    zero_filled_counts,
)
from msgstats.plans.word_table import build_word_table, merge_word_table
from msgstats.sources.tables import read_lines, read_table

LINES = ["1\t1\twin cash now", "2\t0\tsee you now", "3\t1\twin win!", "4\t0\tcash ok"]


def _write_lines(folder, name, lines):
    path = folder / name
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    return path


def test_read_lines_numbers_lines_per_file(spark, scratch):
    _write_lines(scratch, "a.tsv", ["x", "y", "z"])
    _write_lines(scratch, "b.tsv", ["p\r", "q"])
    rows = read_lines(spark, str(scratch)).collect()
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.value) for r in rows)
    assert got == [("a.tsv", 1, "x"), ("a.tsv", 2, "y"), ("a.tsv", 3, "z"), ("b.tsv", 1, "p\r"), ("b.tsv", 2, "q")]
    assert all(r.file_time is not None for r in rows)


def test_parsing_edges(spark):
    values = [
        "  10\t0\thi  \r\n", "11\t0\t你好　", "12\t1\t", "13\t1\ta\tb", "", "x\t1\thi",
        "14\tspam\thi", "15\t2\todd", '16\t0\t"a\\', "17\t0\t😀", "18\t0\t hi",
    ]
    lines = spark.createDataFrame(
        [("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string"
    )
    rows = {r.line_no: r for r in validate_lines(parse_lines(lines)).collect()}
    assert (rows[1].content, rows[1].message_length, rows[1].reject_reason) == ("hi", 7, None)
    assert (rows[2].content, rows[2].message_length) == ("你好", 7)
    assert [rows[i].reject_reason for i in (3, 4, 5, 6, 7)] == [
        "field_count", "field_count", "field_count", "null_id", "bad_label",
    ]
    assert [rows[i].field_count for i in (3, 4, 5)] == [2, 4, 1]
    assert rows[8].reject_reason is None and rows[8].label == 2
    assert (rows[9].message_length, rows[10].message_length, rows[11].message_length) == (8, 6, 8)
    assert rows[11].content == " hi"


def test_message_keys(spark):
    stored = spark.createDataFrame([(i,) for i in range(1, 5)], "id bigint")
    parsed = spark.createDataFrame(
        [
            (1, 4, "again"), (2, 6, "x"), (3, 6, "y"), (4, 7, "new"), (5, None, "noid"), (6, 8, None),
            (7, 9, "twice"), (8, 9, "twice"),
        ],
        "line_no bigint, id bigint, content string",
    ).select(
        "line_no", "id", "content", F.lit(3).alias("field_count"), F.lit(0).alias("label")
    )
    got = {r.line_no: r.reject_reason for r in validate_lines(parsed, stored).collect()}
    assert got == {
        1: "existing_id", 2: "duplicate_id", 3: "duplicate_id", 4: None, 5: "null_id",
        6: "null_content", 7: "duplicate_id", 8: "duplicate_id",
    }


def test_step_by_step_route_equals_word_stats(spark, data_root):
    messages = read_table(spark, str(data_root / "sf0.001" / "message_store.parquet"))
    flagship = {r.word: (r.true_pos_num, r.true_neg_num) for r in word_stats(messages).collect()}
    combined = {r.word: (r.true_pos_num, r.true_neg_num) for r in combine_class_counts(messages).collect()}
    assert combined == flagship
    spam = {r.word: r.n for r in zero_filled_counts(messages, 1).collect()}
    ham = {r.word: r.n for r in zero_filled_counts(messages, 0).collect()}
    vocab = {r.word for r in vocabulary(messages).collect()}
    assert set(spam) == set(ham) == vocab
    assert {w: (spam[w], ham[w]) for w in vocab if w != " "} == flagship
    only_spam = {r.word: r.n for r in class_word_counts(messages, 1).collect()}
    assert only_spam == {w: n for w, n in spam.items() if n > 0}


def test_swapping_labels_swaps_counts(spark, data_root):
    messages = read_table(spark, str(data_root / "sf0.001" / "message_store.parquet"))
    swapped = messages.withColumn(
        "true_label", F.when(F.col("true_label") == 1, 0).when(F.col("true_label") == 0, 1).otherwise(F.col("true_label"))
    )
    a = {r.word: (r.true_pos_num, r.true_neg_num) for r in word_stats(messages).collect()}
    b = {r.word: (r.true_neg_num, r.true_pos_num) for r in word_stats(swapped).collect()}
    assert a == b


def test_word_key_conflicts(spark):
    words = spark.createDataFrame([("Win",), ("win",), ("café",), ("cafe",), ("x" * 101,), ("ok",)], "word string")
    got = sorted(tuple(r) for r in word_key_conflicts(words).collect())
    assert got == [
        ("Win", "case_accent", "win", 2), ("cafe", "case_accent", "cafe", 2),
        ("café", "case_accent", "cafe", 2), ("win", "case_accent", "win", 2),
        ("x" * 101, "too_long", None, None),
    ]


def test_catalog_round_trip_and_overwrite(spark, scratch):
    messages = spark.createDataFrame(
        [(1, 1, 1, "Win cash"), (2, 1, 0, "see you")], "id bigint, is_train int, true_label int, content string"
    )
    table = "msgstats_test.words"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    from msgstats.sources.tables import write_table

    write_table(build_word_table(messages), f"catalog:{table}")
    with pytest.raises(Exception):
        write_table(build_word_table(messages), f"catalog:{table}")
    write_table(build_word_table(messages), f"catalog:{table}", mode="overwrite")
    assert read_table(spark, f"catalog:{table}").count() == 4
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_raw_files_give_the_same_lines_and_reasons(spark, scratch, data_root):
    import pandas as pd

    table = pd.read_parquet(data_root / "sf0.001" / "sms_lines.parquet")
    table = table.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    root = scratch / "delivered"
    for name, group in table.groupby("file_name"):
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            for value in group.value:
                out.write(value + "\n")
    lines = read_lines(spark, str(root) + "/inbox/*/*/*/*/*")
    got = sorted((r.file_name.split("/delivered/", 1)[1], r.line_no, r.value) for r in lines.collect())
    want = sorted(zip(table.file_name, table.line_no, table.value))
    assert got == want

    stored = read_table(spark, str(data_root / "sf0.001" / "message_store.parquet"))
    from_files = validate_lines(parse_lines(lines), stored)
    from_table = validate_lines(
        parse_lines(spark.createDataFrame(table[["file_name", "line_no", "value"]])), stored
    )
    def reasons(df):
        return sorted((r.line_no, r.value, r.reject_reason) for r in df.collect())

    assert reasons(from_files) == reasons(from_table)
