"""Benchmark decontamination with a generalised suffix automaton over the test items' words.

The automaton has a state for every set of word sequences that end at the same
places of the items. Reading a document word by word, it tracks the longest
sequence ending here that any item contains; once that is as long as a window, the
window is contamination, and the state tells which items hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from msgstats.llm.shared import prepare_workers, stored, without
from msgstats.llm.words import ALPHANUMERIC, Words, chunks, split_words

#: Item words in one automaton, which is broadcast: about 300 bytes a word.
BLOCK_WORDS = 200_000

FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("item_ids", ArrayType(LongType())),
        StructField("spans", ArrayType(ArrayType(LongType()))),
    ]
)


class ItemAutomaton:
    """Generalised suffix automaton of items given as lists of word numbers."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.shortest = window  # words of the shortest window
        self.whole: dict[int, dict[int, set[int]]] = {}  # state: words of a short item: its ids
        self.holding: dict[int, set[int]] = {}  # state of a window: ids of the items with it
        self._items: list[tuple[int | None, list[int]]] = []

    def _extend(self, last: int, word: int) -> int:
        following = self.next[last].get(word)
        if following is not None:
            return following if self.length[following] == self.length[last] + 1 else self._clone(last, word, following)
        new = self._state({}, self.length[last] + 1)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p < 0:
            self.link[new] = 0
        else:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._clone(p, word, q)
        return new

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _clone(self, p: int, word: int, q: int) -> int:
        """Part the sequences of q that are no longer than one word after p from the longer ones."""
        copy = self._state(dict(self.next[q]), self.length[p] + 1)
        self.link[copy], self.link[q] = self.link[q], copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, item_id: int | None, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)
        if words:
            self._items.append((item_id, words))

    def finish(self) -> ItemAutomaton:
        """Note at the states which windows end there and whose they are."""
        for item_id, words in self._items:
            size = min(self.window, len(words))
            self.shortest = min(self.shortest, size)
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    home = self._home(state, size)
                    owners = (
                        self.holding.setdefault(home, set())
                        if size == self.window
                        else self.whole.setdefault(home, {}).setdefault(size, set())
                    )
                    if item_id is not None:
                        owners.add(item_id)
        self._items = []
        # From each state, the nearest one on its chain of suffixes at which a short item ends.
        self.near = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.whole else self.near[self.link[state]]
        return self

    def _home(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the sequences at ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words [from, to) covered by windows, in order of their ends, and the items' ids."""
        spans, items, state, matched = [], set(), 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                spans.append((i + 1 - self.window, i + 1))
                items |= self.holding.get(self._home(state, self.window), set())
            short = self.near[state] if self.whole else -1
            while short > 0:
                for size, owners in self.whole[short].items():
                    if size <= matched:
                        spans.append((i + 1 - size, i + 1))
                        items |= owners
                short = self.near[self.link[short]]
        return spans, items


class Matcher:
    """One automaton with the vocabulary of its items, applied to batches of texts."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        words = split_words(pa.array([t for _, t in items], pa.large_string()), ALPHANUMERIC, lower=True)
        self.vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        self.automaton = ItemAutomaton(window)
        for i, (item_id, _) in enumerate(items):
            self.automaton.add(item_id, numbers[words.bounds[i] : words.bounds[i + 1]].tolist())
        self.automaton.finish()

    def find(self, words: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words are hit, and for each text with a hit the ids of the items found."""
        hit, found = np.zeros(len(words.starts), bool), {}
        if not len(self.vocabulary) or not len(hit):
            return hit, found
        hashes = words.hashes()
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        # A word that no item has sends the automaton to its start, so only runs of known
        # words that are long enough for some window need to be read.
        edge = np.diff(np.concatenate([[0], known.view(np.int8), [0]]))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        cuts = words.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(known))]
        cuts = cuts[known[cuts] & known[cuts - 1]]
        starts, ends = np.union1d(starts, cuts), np.union1d(ends, cuts)
        long = ends - starts >= self.automaton.shortest
        for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            spans, items = self.automaton.scan(number[a:b].tolist())
            for x, y in spans:
                hit[a + x : a + y] = True
            if spans:
                text = int(np.searchsorted(words.bounds, a, side="right")) - 1
                found.setdefault(text, set()).update(items)
        return hit, found


def _hit_spans(words: Words, hit: np.ndarray, text: int) -> list[tuple[int, int]]:
    """Byte ranges within the text of its hit words; neighbouring words share a range."""
    a, b = words.bounds[text], words.bounds[text + 1]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].view(np.int8), [0]])))
    starts, ends = words.starts[a + edge[::2]], words.ends[a + edge[1::2] - 1]
    return list(zip((starts - words.offsets[text]).tolist(), (ends - words.offsets[text]).tolist(), strict=True))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Items in groups of about BLOCK_WORDS words, one at least; the driver holds one group at a time."""
    block, size, any_given = [], 0, False
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"]) // 5 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size, any_given = [], 0, True
    if block or not any_given:
        yield block


def _match_all(documents: DataFrame, items: DataFrame, window: int, step) -> tuple[DataFrame, int]:
    """Run ``step(matcher)``, a function on Arrow batches, over all documents for each block of items.

    Also returns the number of blocks.

    A block's automaton is broadcast. With more than one block the table is written
    between them, so memory does not depend on the number of items.
    """
    prepare_workers(documents.sparkSession)
    for k, block in enumerate(_blocks(items)):
        if k:
            documents = stored(documents, "decontamination")
        matcher = documents.sparkSession.sparkContext.broadcast(Matcher(block, window))
        documents = documents.mapInArrow(step(matcher), documents.schema)
    return documents, k + 1


def find_contamination(documents: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """Add ``found``: the words of every document that lie in a window of a test item.

    Words are runs of digits, letters a-z and non-ASCII characters, after lower-casing
    A-Z. A window is ``window`` consecutive words of one item; an item with fewer words
    is one window, an item without words none. ``found`` has n_words, n_hit, item_ids
    (each once, ascending; an item with a NULL item_id counts as hit but has no id to
    list) and spans (byte ranges of hit words). A NULL text has no words, an empty
    table of items finds nothing, and a column called found is replaced.
    """

    def step(matcher):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, text):
                words = split_words(batch.column(text), ALPHANUMERIC, lower=True)
                hit, items_of = matcher.value.find(words)
                rows = batch.column("found").to_pylist()
                for i, n in enumerate(words.counts().tolist()):
                    rows[i] = rows[i] or {"n_words": n, "n_hit": 0, "item_ids": [], "spans": []}
                for i, ids in items_of.items():
                    a, b = words.bounds[i], words.bounds[i + 1]
                    for x, y in rows[i]["spans"]:  # of earlier blocks of items
                        begins = words.starts[a:b] - words.offsets[i]
                        hit[a:b] |= (begins >= x) & (begins < y)
                    rows[i] |= {
                        "n_hit": int(hit[a:b].sum()),
                        "item_ids": sorted({*rows[i]["item_ids"], *ids}),
                        "spans": _hit_spans(words, hit, i),
                    }
                yield _replaced(batch, found=rows)

        return find

    start = without(documents, "found").withColumn("found", F.lit(None).cast(FOUND))
    return _match_all(start, items, window, step)[0]


def _replaced(batch: pa.RecordBatch, **columns: list) -> pa.RecordBatch:
    """The batch with these columns' values, types unchanged."""
    arrays = [
        pa.array(columns[f.name], f.type) if f.name in columns else batch.column(i)
        for i, f in enumerate(batch.schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


def remove_contamination(
    documents: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5, text: str = "text"
) -> DataFrame:
    """Documents without the test items' windows, in the same columns.

    Windows are those of ``find_contamination``. Their words are cut out of the text, a
    line break taking their place; where words that now follow each other form a window
    again, that is cut too, whichever item it is from. A document that loses more than
    ``most_covered`` of its words goes altogether. Documents without a hit keep their text
    byte for byte. Other columns stay, whatever their names. An empty table of items removes
    nothing, and an empty table of documents gives an empty result.
    """
    lost_share, changed = (_free_name(documents, name) for name in ("_cut", "_changed"))

    def step(matcher):
        def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, text):
                words = split_words(batch.column(text), ALPHANUMERIC, lower=True)
                hit, dirty = matcher.value.find(words)
                if not dirty:
                    yield batch
                    continue
                texts, cut = batch.column(text).to_pylist(), batch.column(lost_share).to_pylist()
                touched = batch.column(changed).to_pylist()
                for i in dirty:
                    body, a, b = texts[i].encode(), words.bounds[i], words.bounds[i + 1]
                    spans, lost = _hit_spans(words, hit, i), int(hit[a:b].sum())
                    while spans:
                        ends = [0, *(y for _, y in spans)]
                        body = b"\n".join([body[y:x] for y, (x, _) in zip(ends, spans, strict=False)] + [body[ends[-1] :]])
                        rest = split_words(pa.array([body.decode()]), ALPHANUMERIC, lower=True)
                        again, _ = matcher.value.find(rest)
                        spans, lost = _hit_spans(rest, again, 0), lost + int(again.sum())
                    texts[i] = body.decode()
                    cut[i] = 1 - (1 - cut[i]) * (1 - lost / int(b - a))
                    touched[i] = True
                yield _replaced(batch, **{text: texts, lost_share: cut, changed: touched})

        return remove

    todo, done = documents.withColumn(lost_share, F.lit(0.0)), None
    while True:
        todo, blocks = _match_all(todo.withColumn(changed, F.lit(False)), items, window, step)
        if blocks == 1:
            done = todo
            break
        # What one block cut may have joined the halves of another block's window.
        todo = stored(todo, "decontamination")
        settled = todo.where(~F.col(changed))
        done = settled if done is None else done.unionByName(settled)
        todo = todo.where(F.col(changed))
        if todo.isEmpty():
            break
    return done.where(F.col(lost_share) <= most_covered).select(documents.columns)


def _free_name(documents: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name in {c.lower() for c in documents.columns}:
        name += "_"
    return name
