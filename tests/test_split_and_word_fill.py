"""A new held-out split and the filled word table: what must hold whatever the clusters or topics."""

from __future__ import annotations

import pytest
from msgstats.plans import jobs
from msgstats.plans.fill import fill_training_split, fill_word_table
from msgstats.sources.tables import read_table, write_table


def test_split_is_written_into_the_message_table(spark, odd_tables, scratch):
    target = str(scratch / "messages")
    before = jobs.table(spark, str(odd_tables), "message_store")
    write_table(before, target)
    fill_training_split(spark, target)
    after = read_table(spark, target)
    assert after.columns == before.columns
    assert after.drop("is_train").exceptAll(before.drop("is_train")).count() == 0
    assert after.select("id", "is_train").exceptAll(jobs.split_held_out_messages(spark, str(odd_tables))).count() == 0


def test_filled_word_table(spark, odd_tables, scratch):
    tables = str(odd_tables)
    words, messages = str(scratch / "words"), str(odd_tables / "message_store.parquet")
    stored = jobs.table(spark, tables, "word_store")
    write_table(stored, words)
    fill_word_table(spark, messages, words, jobs.table(spark, tables, "stopwords"), topics=4)
    found = {r["id"]: r for r in read_table(spark, words).collect()}
    stop = {w for r in jobs.table(spark, tables, "stopwords").collect() if (w := (r["word"] or "").strip())}
    training = jobs.table(spark, tables, "message_store").where("is_train = 1").collect()
    used = {token for r in training if r["split_result_string"] is not None for token in r["split_result_string"].split("///")}
    rows = stored.collect()
    assert len(found) == len(rows)
    for r in rows:
        new = found[r["id"]]
        assert all(new[c] == r[c] for c in ("word", "true_pos_num", "true_neg_num", "true_neg_pro", "predicted_pos_num", "predicted_neg_num"))
        assert (new["is_stopword"], new["word_length"], new["all_num"]) == (r["word"] in stop, len(r["word"]), r["true_pos_num"] + r["true_neg_num"])
        assert (new["topic"] is not None) == (r["word"] in used)
    assert 1 < len({r["topic"] for r in found.values()} - {None}) <= 4
