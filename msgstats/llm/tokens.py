"""Token ids of whole texts from a ``tokenizers`` file, without encoding a repeated word twice.

The tokenizer must lower-case, drop white space, keep runs of letters together and
spell them in a byte alphabet, as ``word_bpe_49k.json`` does. No piece then crosses
white space, and a text's ids are its words' ids one after another. Each distinct
word then goes through the tokenizer once per worker process instead of once per
occurrence.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from msgstats.llm.words import SPACED, Words, split_words

#: Words one worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"

#: Letters whose lower case is one letter and which no following letter combines with.
_LATIN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(
    chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()
)
_LATIN_WORD = re.compile(f"[{_LATIN}]+").fullmatch

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes batches of texts; keeps the ids of words it has met."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): split(c.lower())[0][0] for c in _LATIN}
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # word hashes, ascending
        self.at = np.zeros(0, np.int64)  # where each word's ids start in self.ids
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offsets of each text in them; a null text has none."""
        words = _pieces(column)
        hashes = words.hashes()
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(words, distinct, first)
        row = np.searchsorted(self.known, distinct)[which]
        size, start = self.size[row], self.at[row]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        take = np.arange(total) + np.repeat(start - (ends - size), size)
        return self.ids[take], np.concatenate([[0], ends])[words.bounds]

    def _learn(self, words: Words, distinct: np.ndarray, first: np.ndarray) -> None:
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if not new.any():
            return
        body = words.data.tobytes()
        starts, ends = words.starts[first[new]], words.ends[first[new]]
        texts = [body[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        ids = self._encode_words(texts)
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))])
        known = np.concatenate([self.known, distinct[new]])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.at = np.concatenate([self.at, at])[order]
        self.size = np.concatenate([self.size, size])[order]


    def _encode_words(self, texts: list[str]) -> list[list[int]]:
        """Ids of single words. Those of Latin letters alone skip the general splitting steps,
        which would only lower-case them and spell them in the model's byte alphabet."""
        merge, spell = self.tokenizer.model.tokenize, self.spelling
        ids: list = [None] * len(texts)
        other = []
        for i, text in enumerate(texts):
            if _LATIN_WORD(text):
                ids[i] = [t.id for t in merge(text.translate(spell))]
            else:
                other.append(i)
        encoded = self.tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False)
        for i, e in zip(other, encoded, strict=True):
            ids[i] = e.ids
        return ids


def _pieces(column: pa.Array) -> Words:
    """Words between white space, with a comma or full stop after a letter split off.

    The tokenizer lower-cases and parts letters from marks itself; doing so here only
    makes more words alike. Case is left alone where a special token may stand,
    because those are matched before lower-casing.
    """
    words = split_words(column, SPACED, lower=False)
    if b"|>" not in words.data.tobytes():
        words = split_words(column, SPACED, lower=True)
    data, starts, ends = words.data, words.starts, words.ends
    last = data[ends - 1]
    marked = ((last == 0x2C) | (last == 0x2E)) & (ends - starts > 1)
    marked &= _LETTER[data[np.maximum(ends - 2, 0)]]
    cut = np.flatnonzero(marked)
    place = np.arange(len(starts)) + np.cumsum(marked) - marked  # of each word once the marks are their own
    out_starts = np.empty(len(starts) + len(cut), np.int64)
    out_ends = np.empty_like(out_starts)
    out_starts[place], out_ends[place] = starts, ends - marked
    out_starts[place[cut] + 1], out_ends[place[cut] + 1] = ends[cut] - 1, ends[cut]
    bounds = words.bounds + np.concatenate([[0], np.cumsum(marked)])[words.bounds]
    return Words(data, words.offsets, out_starts, out_ends, bounds)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    return WordEncoder(tokenizer_json)
