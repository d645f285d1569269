"""Audits, fold keys, lexicon coverage and candidates against plain Python versions."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pandas as pd
import pytest
import regex

from msgstats.operators import stopwords as stop_ops
from msgstats.operators.quality import audit_message_store, audit_word_table, word_key_conflicts
from msgstats.operators.segment import lexicon_candidates, lexicon_coverage, segment_with_lexicon
from msgstats.sources.tables import read_lines, read_table

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def fold(w):
    decomposed = unicodedata.normalize("NFD", w)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").casefold().rstrip(" ")


def test_word_key_conflicts_on_stored_words(spark, data_root):
    path = data_root / "sf0.01" / "word_store.parquet"
    words = read_table(spark, str(path)).select("word")
    got = sorted(tuple(r) for r in word_key_conflicts(words).collect())
    pdf = pd.read_parquet(path, columns=["word"])
    keys = Counter(fold(w) for w in pdf.word)
    want = sorted(
        [(w, "too_long", None, None) for w in pdf.word if len(w) > 100]
        + [(w, "case_accent", fold(w), keys[fold(w)]) for w in pdf.word if keys[fold(w)] >= 2]
    )
    assert got == want


def test_audit_word_table_made_up_rows(spark):
    # Made up for the test: one row per kind of violation, plus a clean row.
    rows = [
        (1, "ok", 1, 3, 0.75),
        (2, "Dup", 1, 1, 0.5),
        (2, "dup", 0, 2, 1.0),
        (None, "nullid", 1, 0, 0.0),
        (4, None, 1, 0, 0.0),
        (5, "zero", 0, 0, None),
        (6, "neg", -1, 2, 2.0),
        (7, "bad share", 1, 1, 0.25),
        (8, "nullshare", 1, 1, None),
        (9, "x" * 101, 1, 0, 0.0),
        (10, "same", 1, 0, 0.0),
        (11, "same", 1, 0, 0.0),
    ]
    df = spark.createDataFrame(
        rows, "id bigint, word string, true_pos_num bigint, true_neg_num bigint, true_neg_pro double"
    )
    got = sorted((r.id or -1, r.word or "", r.check_name) for r in audit_word_table(df).collect())
    want = sorted(
        [
            (2, "Dup", "duplicate_id"), (2, "dup", "duplicate_id"),
            (2, "Dup", "case_accent_conflict"), (2, "dup", "case_accent_conflict"),
            (-1, "nullid", "null_id"), (4, "", "null_word"),
            (5, "zero", "zero_counts"), (6, "neg", "negative_count"),
            (7, "bad share", "share_mismatch"), (8, "nullshare", "share_mismatch"),
            (9, "x" * 101, "too_long"),
            (10, "same", "duplicate_word"), (11, "same", "duplicate_word"),
            (10, "same", "case_accent_conflict"), (11, "same", "case_accent_conflict"),
        ]
    )
    assert got == want


def test_audit_message_store_made_up_rows(spark):
    # Made up for the test.
    rows = [
        (1, 1, 1, 6, "hi", "hi", 1),
        (1, 1, 0, 6, "yo", "yo", 1),
        (None, 1, 0, 5, "a", "a", 1),
        (3, 2, 5, 99, None, "", 0),
        (4, 0, None, 3, "abc", "a///b", 3),
    ]
    df = spark.createDataFrame(
        rows,
        "id bigint, is_train int, true_label int, message_length int, content string, "
        "split_result_string string, split_result_num int",
    )
    got = sorted((r.id or -1, r.check_name) for r in audit_message_store(df).collect())
    assert got == sorted(
        [
            (1, "duplicate_id"), (1, "duplicate_id"), (-1, "null_id"),
            (3, "null_content"), (3, "bad_is_train"), (3, "bad_label"),
            (4, "bad_label"), (4, "token_count_mismatch"),
        ]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lexicon_coverage_and_candidates(spark, data_root, scale):
    tables = data_root / scale
    if not tables.exists():
        pytest.skip("no such tables")
    messages = read_table(spark, str(tables / "message_store.parquet"))
    lexicon = read_table(spark, str(tables / "lexicon.parquet"))
    segmented = segment_with_lexicon(messages.select("true_label", "content"), lexicon, 4)
    got = {r.true_label: (r.han_chars, r.covered_chars, r.words) for r in lexicon_coverage(segmented).collect()}
    rows = segmented.collect()
    want = {}
    for r in rows:
        han = len(regex.findall(r"\p{Han}", r.content or ""))
        multi = [t for t in (r.tokens or []) if len(t) >= 2 and regex.match(r"\p{Han}", t)]
        h, c, w = want.get(r.true_label, (0, 0, 0))
        want[r.true_label] = (h + han, c + sum(map(len, multi)), w + len(multi))
    assert got == want

    pdf = pd.read_parquet(tables / "message_store.parquet", columns=["id", "true_label", "content"])
    words = {w.strip(WS) for w in pd.read_parquet(tables / "lexicon.parquet").word.dropna()}
    occ, msgs, spam = Counter(), Counter(), Counter()
    for r in pdf.itertuples():
        seen = set()
        text = r.content or ""
        for i in range(len(text) - 1):
            pair = text[i : i + 2]
            if regex.fullmatch(r"\p{Han}{2}", pair):
                occ[pair] += 1
                spam[pair] += r.true_label == 1
                seen.add(pair)
        for pair in seen:
            msgs[pair] += 1
    want_c = {p: (n, msgs[p], spam[p]) for p, n in occ.items() if n >= 2 and p not in words}
    got_c = {r.bigram: (r.occurrences, r.messages, r.spam_occurrences) for r in lexicon_candidates(messages, lexicon, 2).collect()}
    assert got_c == want_c


def test_stopword_join_path_equals_inline_path(spark, data_root, monkeypatch):
    tables = data_root / "sf0.001"
    messages = read_table(spark, str(tables / "message_store.parquet"))
    stops = read_table(spark, str(tables / "stopwords.parquet"))
    inline_counts = sorted(tuple(r) for r in stop_ops.stopword_counts(messages, stops).collect())
    inline_clean = sorted(tuple(r) for r in stop_ops.clean_tokens(messages, stops).collect())
    monkeypatch.setattr(stop_ops, "MAX_INLINE_STOPWORDS", 0)
    monkeypatch.setattr(stop_ops, "inline_stopwords", lambda df, limit=0: None)
    assert sorted(tuple(r) for r in stop_ops.stopword_counts(messages, stops).collect()) == inline_counts
    assert sorted(tuple(r) for r in stop_ops.clean_tokens(messages, stops).collect()) == inline_clean


def test_line_numbers_survive_split_files(spark, scratch):
    lines = [f"{i}\t0\tline number {i} " + "x" * (i % 50) for i in range(1, 3001)]
    (scratch / "big.tsv").write_text("".join(l + "\n" for l in lines), encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_lines(spark, str(scratch / "big.tsv"))
        assert df.rdd.getNumPartitions() > 4
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, v) for i, v in enumerate(lines)]


def test_word_topics_label_model_words(spark, data_root):
    from msgstats.operators.topics import word_topics

    messages = read_table(spark, str(data_root / "sf0.001" / "message_store.parquet"))
    topics = word_topics(messages, k=4, max_iter=5).collect()
    assert topics and all(r.topic in {f"topic_{i}" for i in range(4)} for r in topics)
    assert all(regex.search(r"[\p{L}\p{Nd}]", r.word) for r in topics)
    assert len({r.word for r in topics}) == len(topics)


def _brute_force_word_audit(pdf):
    def rows_with_repeats(column):
        counts = Counter(v for v in pdf[column] if v is not None and v == v)
        return {v for v, n in counts.items() if n >= 2}

    dup_ids = rows_with_repeats("id")
    dup_words = rows_with_repeats("word")
    folds = Counter(fold(w) for w in pdf.word if isinstance(w, str))
    out = []
    for r in pdf.itertuples():
        word = r.word if isinstance(r.word, str) else None
        ident = None if r.id != r.id or r.id is None else int(r.id)
        pos, neg, share = r.true_pos_num, r.true_neg_num, r.true_neg_pro
        checks = []
        if ident is None:
            checks.append("null_id")
        if ident is not None and ident in dup_ids:
            checks.append("duplicate_id")
        if word is None:
            checks.append("null_word")
        if word is not None and word in dup_words:
            checks.append("duplicate_word")
        if word is not None and folds[fold(word)] >= 2:
            checks.append("case_accent_conflict")
        if word is not None and len(word) > 100:
            checks.append("too_long")
        if pos < 0 or neg < 0:
            checks.append("negative_count")
        if pos == 0 and neg == 0:
            checks.append("zero_counts")
        else:
            expected = neg / (pos + neg) if pos + neg != 0 else None
            if share is None or share != share or expected is None or abs(share - expected) > 1e-6:
                checks.append("share_mismatch")
        out.extend((ident, word, c) for c in checks)
    return sorted(out, key=repr)


def test_audit_word_table_on_odd_rows(spark, odd_tables):
    path = odd_tables / "word_store.parquet"
    pdf = pd.read_parquet(path, columns=["id", "word", "true_pos_num", "true_neg_num", "true_neg_pro"])
    got = sorted(((r.id, r.word, r.check_name) for r in audit_word_table(read_table(spark, str(path))).collect()), key=repr)
    assert got == _brute_force_word_audit(pdf)


def test_word_key_conflicts_on_odd_training_words(spark, odd_tables):
    from msgstats.operators.stats import word_stats

    messages = read_table(spark, str(odd_tables / "message_store.parquet"))
    words = [r.word for r in word_stats(messages).select("word").collect()]
    keys = Counter(fold(w) for w in words)
    want = sorted(
        [(w, "too_long", None, None) for w in words if len(w) > 100]
        + [(w, "case_accent", fold(w), keys[fold(w)]) for w in words if keys[fold(w)] >= 2],
        key=repr,
    )
    got = sorted((tuple(r) for r in word_key_conflicts(word_stats(messages).select("word")).collect()), key=repr)
    assert got == want
