"""Filling computed columns back into stored tables, and storing the spam model."""

from __future__ import annotations
from msgstats.operators.stopwords import message_keywords
from msgstats.plans import fill
from msgstats.plans.word_table import build_word_table
from msgstats.sources.tables import read_table, write_table


def test_fill_columns_round_trip(spark, scratch, data_root):
    tables = data_root / "sf0.001"
    target = str(scratch / "messages")
    write_table(read_table(spark, str(tables / "message_store.parquet")), target)
    stop = read_table(spark, str(tables / "stopwords.parquet"))
    source = read_table(spark, str(tables / "message_store.parquet"))
    want = {r.id: (r.keyword1, r.keyword2, r.keyword3) for r in message_keywords(source, stop).collect()}
    rest = sorted(map(tuple, source.drop("keyword1", "keyword2", "keyword3").collect()))
    fill.fill_keywords(spark, target, stop)
    after = read_table(spark, target)
    assert after.columns == source.columns
    got = {r.id: (r.keyword1, r.keyword2, r.keyword3) for r in after.collect()}
    assert got == want
    assert sorted(map(tuple, after.drop("keyword1", "keyword2", "keyword3").collect())) == rest


def test_word_table_gets_topics_and_flags(spark, scratch, data_root):
    tables, target = data_root / "sf0.001", str(scratch / "words")
    messages, stop = str(tables / "message_store.parquet"), read_table(spark, str(tables / "stopwords.parquet"))
    write_table(build_word_table(read_table(spark, messages)), target)
    fill.fill_topics(spark, messages, target, k=3)
    fill.fill_word_flags(spark, target, stop)
    words = read_table(spark, target).collect()
    assert {r.topic for r in words if any(c.isalnum() for c in r.word)} == {"topic_0", "topic_1", "topic_2"}
    assert {r.is_stopword for r in words} == {0, 1}
    assert all(r.word_length == len(r.word) and r.all_num == r.true_pos_num + r.true_neg_num for r in words)


def test_all_message_columns_in_one_step(spark, odd_tables, scratch):
    """Each column equals its own query's, and filling a filled table changes nothing."""
    from msgstats.plans import jobs

    tables, target = str(odd_tables), str(scratch / "messages")
    before = jobs.table(spark, tables, "message_store")
    write_table(before, target)
    for _ in range(2):
        fill.fill_message_table(spark, target, jobs.table(spark, tables, "stopwords"))
        after = read_table(spark, target)
        assert after.schema.simpleString() == before.schema.simpleString() and after.count() == before.count()
        kept = ["id", "is_train", "true_label", "message_length", "content", "split_result_string", "split_result_num"]
        assert after.select(kept).exceptAll(before.select(kept)).isEmpty()
        for name in ("message_keywords", "clean_tokens", "stopword_counts", "message_word_vectors"):
            own = getattr(jobs, name)(spark, tables)
            assert after.select(own.columns).exceptAll(own).isEmpty(), name
        predicted = {r["id"]: (r["predicted_label"], round(r["is_spam_prob"], 9)) for r in jobs.predict_spam(spark, tables).collect()}
        found = {r["id"]: (r["predicted_label"], r["is_spam_prob"] and round(r["is_spam_prob"], 9)) for r in after.collect()}
        assert found == {i: predicted.get(i, (None, None)) for i in found}
