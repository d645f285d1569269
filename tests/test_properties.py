"""Properties of the word statistics, and the lexicon queries against a brute-force walk."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from msgstats.operators.stats import token_count_by_label, word_stats
from msgstats.plans import jobs
from msgstats.sources.tables import read_table
from tests.test_segment import brute_force_segment

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_class_counts_sum_to_non_space_tokens(spark, data_root):
    messages = read_table(spark, str(data_root / "sf0.01" / "message_store.parquet"))
    sums = word_stats(messages).agg(F.sum("true_pos_num"), F.sum("true_neg_num")).first()
    per_label = {r.true_label: r.nonspace_tokens for r in token_count_by_label(messages).collect()}
    assert (sums[0], sums[1]) == (per_label[1], per_label[0])


def test_word_stats_do_not_depend_on_partitioning(spark, data_root):
    messages = spark.read.parquet(str(data_root / "sf0.01" / "message_store.parquet"))
    results = []
    for n in (1, 5, 13):
        results.append(sorted(tuple(r) for r in word_stats(messages.repartition(n)).collect()))
    assert results[0] == results[1] == results[2]


def _brute_force_lexicon_counts(tables, max_len):
    words = {w.strip(WS) for w in pd.read_parquet(tables / "lexicon.parquet").word.dropna()} - {""}
    pdf = pd.read_parquet(tables / "message_store.parquet", columns=["is_train", "true_label", "content"])
    counts = {}
    for r in pdf[pdf.is_train == 1].itertuples():
        for tok in brute_force_segment(r.content or "", words, max_len):
            if tok == " ":
                continue
            pos, neg = counts.get(tok, (0, 0))
            counts[tok] = (pos + (r.true_label == 1), neg + (r.true_label == 0))
    return counts, words


def test_word_stats_lexicon_against_brute_force(spark, data_root):
    tables = data_root / "sf0.001"
    want, _ = _brute_force_lexicon_counts(tables, 4)
    got = {r.word: (r.true_pos_num, r.true_neg_num) for r in jobs.word_stats_lexicon(spark, str(tables), 4).collect()}
    assert got == want


def test_ingest_messages_lexicon_tokens(spark, data_root):
    tables = data_root / "sf0.001"
    _, words = _brute_force_lexicon_counts(tables, 4)
    rows = jobs.ingest_messages_lexicon(spark, str(tables), 4).collect()
    plain = {r.id: r for r in jobs.ingest_messages(spark, str(tables)).collect()}
    assert set(plain) == {r.id for r in rows}
    for r in rows:
        assert r.tokens == brute_force_segment(r.content, words, 4)
        assert r.split_result_string == "///".join(r.tokens) and r.split_result_num == len(r.tokens)
        assert (r.message_length, r.true_label, r.content) == (
            plain[r.id].message_length, plain[r.id].true_label, plain[r.id].content,
        )
    assert Counter(len(r.tokens) <= plain[r.id].split_result_num for r in rows)[False] == 0
