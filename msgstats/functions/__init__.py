"""Column expressions shared by the operators: stripping, parsing and tokenizing text."""

from msgstats.functions.text import (
    HAN_PIECE_PATTERN,
    TOKEN_PATTERN,
    TOKEN_SEPARATOR,
    WHITESPACE,
    decode_tokens,
    encode_tokens,
    is_blank,
    parse_integer,
    strip_space,
    tokenize,
)

__all__ = [
    "HAN_PIECE_PATTERN",
    "TOKEN_PATTERN",
    "TOKEN_SEPARATOR",
    "WHITESPACE",
    "decode_tokens",
    "encode_tokens",
    "is_blank",
    "parse_integer",
    "strip_space",
    "tokenize",
]
