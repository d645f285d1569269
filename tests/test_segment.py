"""Lexicon segmentation against a brute-force walk, and caller-supplied segmenters."""

from __future__ import annotations

import random
import time

import pandas as pd
import pytest
import regex

from msgstats.operators import segment
from msgstats.operators.segment import segment_with_lexicon, split_at_spaces, tokenize_with
from msgstats.sources.tables import read_table

LEXICON = ["免费", "领取", "大奖", "明天", "开会", "研究", "研究生", "生命"]

_PIECE = regex.compile(r"\p{Han}+|[\p{L}\p{M}\p{Nd}--\p{Han}]+|.", regex.V1 | regex.S)


def brute_force_segment(text: str, words: set[str], max_len: int) -> list[str]:
    out = []
    for piece in _PIECE.findall(text):
        if not regex.match(r"\p{Han}", piece):
            out.append(piece)
            continue
        i = 0
        while i < len(piece):
            for n in range(min(max_len, len(piece) - i), 0, -1):
                if n == 1 or piece[i : i + n] in words:
                    out.append(piece[i : i + n])
                    i += n
                    break
    return out


def test_lexicon_examples(spark):
    lexicon = spark.createDataFrame([(w,) for w in LEXICON] + [(" 免费　",), (None,), ("",)], "word string")
    texts = ["免费领取大奖", "明天去开会", "研究生命", "", None, "Win 免费!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, content string")
    got = {r.id: r.tokens for r in segment_with_lexicon(df, lexicon, 3).collect()}
    assert got == {
        0: ["免费", "领取", "大奖"], 1: ["明天", "去", "开会"], 2: ["研究生", "命"],
        3: [], 4: None, 5: ["Win", " ", "免费", "!"],
    }


def test_matches_brute_force_on_test_tables(spark, data_root):
    tables = data_root / "sf0.001"
    lexicon = read_table(spark, str(tables / "lexicon.parquet"))
    messages = read_table(spark, str(tables / "message_store.parquet")).select("id", "content")
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    words = {w.strip(ws) for w in pd.read_parquet(tables / "lexicon.parquet").word.dropna()} - {""}
    for max_len in (1, 2, 4):
        got = {r.id: r.tokens for r in segment_with_lexicon(messages, lexicon, max_len).collect()}
        want = {
            r.id: None if r.content is None else brute_force_segment(r.content, words, max_len)
            for r in messages.collect()
        }
        assert got == want


@pytest.mark.parametrize("held", [500_000, 0])
def test_long_han_texts(spark, monkeypatch, held):
    """Texts of 16,000 characters take seconds, with the lexicon held by tasks or joined."""
    monkeypatch.setattr(segment, "MAX_HELD_WORDS", held)
    random.seed(5)
    texts = ["".join(random.choices("免费领取大奖明天开会研究生命", k=n)) for n in [16_000] * 8 + [1, 2, 3]]
    texts += ["x免费 领，取大奖9", "", None]
    lexicon = spark.createDataFrame([(w,) for w in LEXICON], "word string")
    df = spark.createDataFrame(list(enumerate(texts)), "id int, content string")
    start = time.monotonic()
    got = {r.id: r.tokens for r in segment_with_lexicon(df, lexicon, 3).collect()}
    assert time.monotonic() - start < 60
    assert got == {i: None if t is None else brute_force_segment(t, set(LEXICON), 3) for i, t in enumerate(texts)}


def test_repeated_texts_share_one_segmentation(spark):
    lexicon = spark.createDataFrame([("免费",)], "word string")
    df = spark.createDataFrame([(i, "免费送") for i in range(50)], "id int, content string")
    rows = segment_with_lexicon(df, lexicon, 2).collect()
    assert len(rows) == 50 and all(r.tokens == ["免费", "送"] for r in rows)


def test_tokenize_with_applies_the_function_per_text(spark):
    texts = ["a b  c", "", None, "one"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, content string").repartition(3)
    got = {r.id: r.tokens for r in tokenize_with(df, split_at_spaces).collect()}
    assert got == {0: ["a", "b", "", "c"], 1: [""], 2: None, 3: ["one"]}


def test_tokenize_with_builds_the_segmenter_once_per_task(spark):
    def counting_factory():
        calls = {"n": 0}

        def segment(text):
            calls["n"] += 1
            return [text, str(calls["n"])]

        return segment

    df = spark.createDataFrame([(i, "x") for i in range(20)], "id int, content string").coalesce(1)
    counts = sorted(int(r.tokens[1]) for r in tokenize_with(df, counting_factory).collect())
    assert counts == list(range(1, 21))


def test_segmented_tokens_concatenate_to_content(spark, odd_tables):
    tables = odd_tables
    lexicon = read_table(spark, str(tables / "lexicon.parquet"))
    messages = read_table(spark, str(tables / "message_store.parquet")).select("id", "content")
    for r in segment_with_lexicon(messages, lexicon, 4).collect():
        if r.content is None:
            assert r.tokens is None
        else:
            assert "".join(r.tokens) == r.content and all(r.tokens)
