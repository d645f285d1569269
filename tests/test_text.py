"""Text expressions: stripping, integer parsing, the built-in tokenizer and the '///' format."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from msgstats.functions.text import (
    WHITESPACE,
    decode_tokens,
    encode_tokens,
    is_blank,
    parse_integer,
    strip_space,
    tokenize,
)


def test_whitespace_is_exactly_python_isspace():
    assert WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_strip_matches_python_strip(spark):
    values = ["  10\t0\thi  \r\n", "11\t0\t你好　", "\x85x\x1f", "   ", "", "a​b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_space("v")).collect()]
    assert got == [v.strip() for v in values]


def test_parse_integer_is_strict(spark):
    cases = {
        "5": 5, "05": 5, "-0": 0, " 5": None, "5 ": None, "12\n": None, "+5": None,
        "12.0": None, "１２": None, "": None, "-": None,
        "9223372036854775807": 9223372036854775807, "9223372036854775808": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", parse_integer("s", 64)).collect()}
    assert got == cases
    small = spark.createDataFrame([("2147483647",), ("2147483648",)], "s string")
    assert [r[0] for r in small.select(parse_integer("s", 32)).collect()] == [2147483647, None]


def test_tokenizer_examples(spark):
    df = spark.createDataFrame(
        [("Win 100元, café_x\n😀",), ("",), (None,), ('"a\\',), ("😀",), (" hi",)], "c string"
    )
    got = [r[0] for r in df.select(tokenize("c")).collect()]
    assert got == [
        ["Win", " ", "100", "元", ",", " ", "café", "_", "x", "\n", "😀"],
        [],
        None,
        ['"', "a", "\\"],
        ["😀"],
        [" ", "hi"],
    ]


def test_stored_format_round_trip(spark):
    cases = [
        (["a", "b"], "a///b", ["a", "b"]),
        (["a", " ", "b"], "a/// ///b", ["a", " ", "b"]),
        (["a", "/"], "a////", ["a", "/"]),
        (["a", "/", "b"], "a///////b", ["a", "", "/b"]),
        (["/", "a"], "////a", ["", "/a"]),
        ([], "", [""]),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t array<string>")
    rows = df.select(encode_tokens("t").alias("e")).select("e", decode_tokens("e")).collect()
    assert [(r[0], r[1]) for r in rows] == [(c[1], c[2]) for c in cases]


def test_is_blank(spark):
    df = spark.createDataFrame([(" ",), ("　",), ("\n",), ("a",), (" a",), ("",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, True, False, False, False]


_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40
)


@settings(max_examples=30, deadline=None)
@given(st.lists(_text, min_size=1, max_size=20))
def test_tokens_concatenate_to_the_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    for text, tokens in df.select("c", tokenize("c")).collect():
        assert "".join(tokens) == text
        assert all(tok for tok in tokens)


_line_chars = st.sampled_from(list("ab1-0\t 　\xa0\x85\x1f\r\n/,中😀"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=_line_chars, max_size=12), min_size=1, max_size=30))
def test_strip_and_integer_parsing_match_python(spark, values):
    import re

    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", strip_space("v").alias("s"), parse_integer("v", 64).alias("i")).collect()
    for r in rows:
        assert r.s == r.v.strip()
        expected = int(r.v) if re.fullmatch(r"-?[0-9]+", r.v, re.ASCII) else None
        assert r.i == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.text(alphabet="a/ b", min_size=1, max_size=3), max_size=6), min_size=1, max_size=20))
def test_stored_format_round_trip_property(spark, token_lists):
    df = spark.createDataFrame([(t,) for t in token_lists], "t array<string>")
    rows = df.select("t", decode_tokens(encode_tokens("t")).alias("d")).collect()
    for r in rows:
        survives = r.d == r.t
        if all("/" not in tok for tok in r.t) and r.t:
            assert survives
        assert "".join(r.d).replace("/", "") == "".join(r.t).replace("/", "")


_mixed = st.sampled_from(
    list("aZé")
    + ["é", "é", "ß", "ǅ"]
    + list("0١９")
    + list("中文字")
    + list("Жжω")
    + ["😀", "❤️", "́"]
    + list(" \t\n　\xa0 ,.!?，。/\\\"'_-")
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(_mixed, max_size=25).map("".join), min_size=1, max_size=15))
def test_tokens_match_python_regex(spark, texts):
    import regex

    pattern = regex.compile(r"[\p{L}\p{M}\p{Nd}--\p{Han}]+|.", regex.V1 | regex.S)
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    for text, tokens in df.select("c", tokenize("c")).collect():
        assert tokens == pattern.findall(text)
