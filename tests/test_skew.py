"""Inputs where one key holds a third of all rows: results stay exact and whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from msgstats.operators import joins
from msgstats.operators.parse import parse_lines, validate_lines
from msgstats.operators.segment import segment_with_lexicon
from msgstats.operators.stats import word_stats

ROWS = 3000


def _lines(spark):
    # Made up for the test: a third of the lines repeat id 42 with one bulk text, a
    # third have no id at all, the rest are distinct.
    rows = []
    for i in range(ROWS):
        if i % 3 == 0:
            value = "42\t1\t免费领取大奖 call now"
        elif i % 3 == 1:
            value = "header\tline\twithout id"
        else:
            value = f"{1000 + i}\t0\tmessage {i} 明天开会"
        rows.append(("f", i + 1, value))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_hot_id_and_id_less_lines(spark):
    lines = _lines(spark)
    stored = spark.createDataFrame([(1001,)], "id bigint")
    for n in (1, 7):
        got = validate_lines(parse_lines(lines.repartition(n)), stored)
        counts = {r.reject_reason: r["count"] for r in got.groupBy("reject_reason").count().collect()}
        assert counts == {"duplicate_id": ROWS // 3, "null_id": ROWS // 3, None: ROWS // 3}


def test_hot_word_and_hot_text(spark):
    lines = _lines(spark)
    parsed = parse_lines(lines).where(F.col("id").isNotNull())
    messages = parsed.select(
        "id", F.lit(1).alias("is_train"), F.col("label").alias("true_label"), "content"
    )
    stats = {r.word: (r.true_pos_num, r.true_neg_num) for r in word_stats(messages).collect()}
    assert stats["免"] == (ROWS // 3, 0)
    assert stats["message"] == (0, ROWS // 3)
    lexicon = spark.createDataFrame([("免费",), ("领取",), ("大奖",), ("明天",), ("开会",)], "word string")
    segmented = segment_with_lexicon(messages, lexicon, 2)
    hot = segmented.where(F.col("id") == 42).select("tokens").distinct().collect()
    assert [r.tokens for r in hot] == [["免费", "领取", "大奖", " ", "call", " ", "now"]]
    assert segmented.count() == messages.count()


def test_join_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    left = spark.range(4000).select("id", (F.col("id") % 1000).alias("key"))
    right = spark.range(1000).select(F.col("id").alias("key"), F.lit(4).alias("rows"), (F.col("id") * 2).alias("value"))
    joined = joins.join_hot_keys(left, right, ["key"], "rows")
    tasks = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") == F.col("key") * 2).alias("right")).collect()
    assert sum(task["n"] for task in tasks) == sum(task["right"] for task in tasks) == 4000
    assert max(task["n"] for task in tasks) < 200
