"""Text expressions that run inside the JVM as built-in Spark SQL functions.

All of them keep work in whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true, in code-point order:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Built-in tokenizer: a maximal run of letters, marks and decimal digits outside
# Han script is one token; every other code point (each Han character, white
# space, punctuation, emoji) is a token on its own.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}&&[^\p{IsHan}]]+|[\s\S]"

# Pieces for dictionary segmentation: whole Han runs, then the built-in tokens.
HAN_PIECE_PATTERN = r"\p{IsHan}+|[\p{L}\p{M}\p{Nd}&&[^\p{IsHan}]]+|[\s\S]"

# Separator of the stored token string; it is not escaped.
TOKEN_SEPARATOR = "///"

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove every str.isspace character from both ends (plain ``trim`` only removes U+0020)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def tokenize(c: Column | str) -> Column:
    """Ordered token array of a text column; '' gives [] and NULL gives NULL.

    Tokens concatenate back to the text; no case folding or stopword removal.
    """
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def encode_tokens(c: Column | str) -> Column:
    """Stored token string: the tokens joined with '///', without escaping."""
    return F.array_join(_col(c), TOKEN_SEPARATOR)


def decode_tokens(c: Column | str) -> Column:
    """Split a stored token string at every '///' from left to right, keeping empty pieces."""
    return F.split(_col(c), TOKEN_SEPARATOR, -1)


def parse_integer(c: Column | str, bits: int = 64) -> Column:
    """An optional '-' and ASCII digits that fit in ``bits`` bits, else NULL.

    Leading zeros are allowed; white space, '+', decimals and non-ASCII digits are not.
    ``try_cast`` alone would accept ' 5' and '12\\n', so the shape is checked first.
    """
    target = {64: "bigint", 32: "int"}[bits]
    c = _col(c)
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast(target))


def is_blank(c: Column | str) -> Column:
    """True when a non-empty string consists only of str.isspace characters."""
    return _col(c).rlike(r"\A" + _WS_CLASS + r"+\z")
