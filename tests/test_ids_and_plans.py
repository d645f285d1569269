"""Word ids do not depend on partitioning; flagship plans keep one shuffle and stay in the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from msgstats.operators.ids import assign_word_ids
from msgstats.operators.stats import word_stats
from msgstats.sources.tables import read_table


def test_ids_follow_code_point_order_for_any_partitioning(spark):
    words = ["b", "a", "é", "Z", "中", "😀", "a b", "", "ab", "\n"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    want = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8")))}
    for n in (1, 3, 8):
        got = {r.word: r.id for r in assign_word_ids(df.repartition(n), num_partitions=n).collect()}
        assert got == want
    offset = {r.word: r.id for r in assign_word_ids(df, first_id=101).collect()}
    assert offset == {w: i + 100 for w, i in want.items()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_stats_plan(spark, data_root):
    messages = spark.read.parquet(str(data_root / "sf0.001" / "message_store.parquet"))
    plan = _plan(word_stats(messages))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(is_train), EqualTo(is_train,1)]" in plan
    assert "ReadSchema: struct<is_train:int,true_label:int,content:string>" in plan


def test_spread_reads_single_row_group_files_with_every_core(spark, data_root):
    messages = read_table(spark, str(data_root / "sf0.01" / "message_store.parquet"))
    assert messages.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    plan = _plan(word_stats(messages))
    assert "PushedFilters: [IsNotNull(is_train), EqualTo(is_train,1)]" in plan


def test_held_out_rows_change_nothing(spark, data_root):
    messages = read_table(spark, str(data_root / "sf0.001" / "message_store.parquet"))
    base = sorted(tuple(r) for r in word_stats(messages).collect())
    scrambled = messages.withColumn(
        "content", F.when(F.col("is_train") == 0, F.lit("something else entirely")).otherwise(F.col("content"))
    )
    assert sorted(tuple(r) for r in word_stats(scrambled).collect()) == base


def _scans(plan: str) -> list[str]:
    return [line.strip() for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_training_export_prunes_and_pushes_down(spark, data_root):
    from msgstats.plans import jobs

    plan = _plan(jobs.training_export(spark, str(data_root / "sf0.001")))
    scans = _scans(plan)
    assert len(scans) == 1
    assert "ReadSchema: struct<id:bigint,is_train:int,true_label:int,split_result_string:string>" in scans[0]
    assert "EqualTo(is_train,1)" in scans[0]


def test_validation_reads_only_the_columns_it_needs(spark, data_root):
    from msgstats.plans import jobs

    plan = _plan(jobs.validate_lines(spark, str(data_root / "sf0.001")))
    for scan in _scans(plan):
        if "message_store" in scan:
            assert "ReadSchema: struct<id:bigint>" in scan
        else:
            assert "file_time" not in scan.split("ReadSchema:")[1]


def test_segmentation_reads_id_and_content_only(spark, data_root):
    from msgstats.plans import jobs

    plan = _plan(jobs.segment_with_lexicon(spark, str(data_root / "sf0.001")))
    for scan in _scans(plan):
        if "message_store" in scan:
            schema = scan.split("ReadSchema:")[1]
            assert "split_result_string" not in schema and "keyword1" not in schema


def test_top_words_take_a_partial_top_k_before_the_shuffle(spark, data_root):
    from msgstats.operators.stats import top_words_per_class

    messages = spark.read.parquet(str(data_root / "sf0.001" / "message_store.parquet"))
    plan = _plan(top_words_per_class(messages, 5))
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan and "Final" in plan


def test_validation_does_not_parse_lines_in_the_scan(spark, data_root):
    from msgstats.plans import jobs

    plan = _plan(jobs.validate_lines(spark, str(data_root / "sf0.001")))
    for line in plan.splitlines():
        if "sms_lines" in line and "FileScan" in line:
            assert "DataFilters: []" in line
        assert not ("Filter" in line and "split(trim(" in line)


def test_texts_are_tokenized_once(spark, data_root, monkeypatch):
    """Across a query's plan and the tables it checkpoints on the way, one step cuts texts into tokens."""
    from pyspark.sql.classic.dataframe import DataFrame

    from msgstats.plans import jobs

    plans, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args: (plans.append(_plan(df)), checkpoint(df, *args))[1])
    for query in (jobs.message_keywords, jobs.merge_word_table, jobs.word_key_conflicts, jobs.word_topics):
        plans.clear()
        plans.append(_plan(query(spark, str(data_root / "sf0.001"))))
        cuts = sum(plan.count("regexp_extract_all") for plan in plans)
        assert cuts == (2 if query is jobs.word_topics else 1), query.__name__
