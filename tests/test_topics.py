"""Topics of words, with the frequencies held by every task and by joins."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from msgstats.operators import topics


@pytest.mark.parametrize("held", [topics.HELD_WORDS, 0])
def test_words_used_together_share_a_topic(spark, monkeypatch, held):
    """Made-up messages, each from one of two vocabularies."""
    monkeypatch.setattr(topics, "HELD_WORDS", held)
    if held:  # no round may send the messages' words again
        monkeypatch.setattr(topics, "_log_frequencies", None)
    draw = random.Random(1)
    sides = [[f"{side}{c}" for c in "abcdefgh"] for side in ("left", "right")]
    rows = [(1, " ".join(draw.choices(sides[i % 2], k=12))) for i in range(200)] + [(1, ""), (1, "..."), (0, "heldout")]
    messages = spark.createDataFrame(rows, "is_train int, content string")
    found = {r["word"]: r["topic"] for r in topics.word_topics(messages, k=2).collect()}
    assert set(found) == {*sides[0], *sides[1]}
    assert [len({found[w] for w in side}) for side in sides] == [1, 1] and len(set(found.values())) == 2


def test_stored_tokens_get_topics_without_sending_messages(spark, monkeypatch):
    """Made-up stored tokens: rare ones, punctuation, spaces and empty ones all get a topic."""
    monkeypatch.setattr(topics, "_log_frequencies", None)
    rows = [(1, "win/// ///now///!"), (1, "see/// ///you///?"), (1, "rare"), (1, ""), (0, "heldout")]
    messages = spark.createDataFrame(rows, "is_train int, split_result_string string")
    tokens = F.split("split_result_string", "///")
    found = {r["word"]: r["topic"] for r in topics.word_topics(messages, k=3, tokens=tokens, every_word=True).collect()}
    assert set(found) == {"win", " ", "now", "!", "see", "you", "?", "rare", ""}
    assert None not in found.values() and len(set(found.values())) <= 3
