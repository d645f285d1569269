"""Operators accept empty inputs and return empty results instead of failing."""

from __future__ import annotations
from msgstats.operators.ids import assign_word_ids
from msgstats.operators.parse import parse_lines, validate_files, validate_lines
from msgstats.operators.segment import segment_with_lexicon
from msgstats.operators.stats import word_stats
from msgstats.plans.word_table import build_word_table

MESSAGES = "id bigint, is_train int, true_label int, message_length int, content string"
LINES = "file_name string, line_no bigint, file_time timestamp, value string"


def test_empty_lines(spark):
    lines = spark.createDataFrame([], LINES)
    stored = spark.createDataFrame([], "id bigint")
    assert validate_lines(parse_lines(lines), stored).count() == 0
    assert validate_files(parse_lines(lines), stored).count() == 0
