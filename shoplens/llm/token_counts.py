"""Token counts of texts by a tokenizer compiled into finite-state machines that count instead of writing tokens.

The tokenizer is a BPE over the bytes of lower-cased words, whose last byte
carries a word-end mark.  Two deterministic machines take its place:

* The cutter reads characters and marks where words start.  It has so few
  states that the map from entry to exit state of a chunk is computed for all of
  them.  The maps of all chunks are composed by a parallel prefix scan, which
  gives each chunk its true entry state, and all chunks are then cut at once.
* The merger reads the bytes of a word.  Each of its transitions carries the
  change in the number of tokens, so a word's count is the sum along its path.
  It starts afresh at each word, so all words run side by side.

A merger state holds, for each suffix of what was read that may still grow into
a token, that suffix and the token before it.  Of the tokens that end at a byte
just one stays apart from its left neighbour under the merge order, which fixes
the next state.  States are made when a text first leads to them, and a worker
forgets them when there are too many.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import LETTER, NUMBER, OTHER, SPACE, character_kinds, read_ranks
from shoplens.llm.corpus import read_table
from shoplens.llm.wordhash import pieces, spans

CHUNK = 64                  # characters of one chunk of the cutter
WORDS_AT_ONCE = 1 << 18     # bytes of the words that the merger reads side by side
LONG_WORD = 256             # longer words are read one by one
MOST_STATES = 1 << 17       # of the merger, before they are forgotten
WORD_END = 256              # added to the last byte of a word

# --- the cutter -----------------------------------------------------------

#: Character classes beyond the four kinds: the quote and the letters of 's 't 'm 'd 're 've 'll.
QUOTE, SHORT, R, V, L, E = range(4, 10)
#: Between matches, in letters, in other characters, and after ' 'r 'v 'l, which may begin a contraction.
GAP, LETTERS, OTHERS, AFTER_QUOTE, AFTER_R, AFTER_V, AFTER_L = range(7)
STARTS_HERE, STARTS_BEFORE = 1, 2
CLOSING = {AFTER_R: E, AFTER_V: E, AFTER_L: L}


def _cut(state: int, kind: int) -> tuple[int, int]:
    """(next state, flags) of the cutter."""
    letter = kind in (LETTER, SHORT, R, V, L, E)
    if state in CLOSING:
        if kind == CLOSING[state]:
            return GAP, 0
        following, flags = _cut(LETTERS, kind)  # the quote stands alone, and letters began after it
        return following, flags | STARTS_BEFORE
    if state == AFTER_QUOTE and kind == SHORT:
        return GAP, 0
    if state == AFTER_QUOTE and kind in (R, V, L):
        return {R: AFTER_R, V: AFTER_V, L: AFTER_L}[kind], 0
    if (state == LETTERS and letter) or (state in (OTHERS, AFTER_QUOTE) and kind in (OTHER, QUOTE)):
        return (LETTERS if letter else OTHERS), 0
    if kind == SPACE:
        return GAP, 0
    return (LETTERS if letter else {NUMBER: GAP, OTHER: OTHERS, QUOTE: AFTER_QUOTE}[kind]), STARTS_HERE


#: The next state and the flags of each (class, state), in one row: the entry of class c and state s is c * STATES + s.
STATES = 7
_NEXT, _FLAGS = np.array([_cut(state, kind) for kind in range(10) for state in range(STATES)]).T.copy()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The place of each character's class in the tables of moves."""
    classes = character_kinds().copy()
    for text, kind in (("'", QUOTE), ("stmd", SHORT), ("r", R), ("v", V), ("l", L), ("e", E)):
        classes[[ord(c) for c in text]] = kind
    return classes * np.uint8(STATES)


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the words among the characters ``codes``, the last of which is white space."""
    rows = -(-len(codes) // CHUNK)
    kinds = np.full(rows * CHUNK, SPACE * STATES, np.uint8)
    kinds[:len(codes)] = _classes()[codes]
    by_step = np.ascontiguousarray(kinds.reshape(rows, CHUNK).T)
    maps = np.repeat(np.arange(STATES)[:, None], rows, axis=1)
    for kind in by_step:
        maps = _NEXT.take(maps + kind)
    maps = maps.T
    reach = 1
    while reach < rows:  # afterwards, maps[k] leads from the first chunk's entry to the exit of chunk k
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(GAP, maps[:-1, GAP])
    flags = np.empty((CHUNK, rows), np.int8)
    for step, kind in enumerate(by_step):
        move = state + kind
        flags[step], state = _FLAGS.take(move), _NEXT.take(move)
    flags = flags.T.reshape(-1)
    starts = (flags & STARTS_HERE) > 0
    starts[:-1] |= (flags[1:] & STARTS_BEFORE) > 0
    word = kinds != SPACE * STATES
    ends = word[:-1] & (starts[1:] | ~word[1:])
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


# --- the merger -----------------------------------------------------------

def _byte_of_character() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for: printable ones themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Merger:
    """The BPE of a tokenizer file as a transducer from a word's bytes to its number of tokens."""

    def __init__(self, tokenizer_file: bytes):
        model = json.loads(tokenizer_file)["model"]
        mark, byte = model["end_of_word_suffix"], _byte_of_character()

        def symbols(token: str) -> tuple[int, ...]:
            own = [byte[c] for c in token.removesuffix(mark)]
            return (*own[:-1], own[-1] + WORD_END * token.endswith(mark))

        merges = [tuple(map(symbols, pair)) for pair in model["merges"]]
        number = {(s,): s for s in range(2 * WORD_END)}
        for left, right in merges:
            number.setdefault(left + right, len(number))
        self.rank = {(number[a], number[b]): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {number[a + b]: (number[a], number[b], rank) for rank, (a, b) in enumerate(merges)}
        # A tree over the tokens' symbols; its nodes are numbered, 0 is the root.
        self.child, self.token, self.inner = {}, {}, set()
        for token, name in number.items():
            node = 0
            for s in token:
                self.inner.add(node)
                node = self.child.setdefault((node, s), len(self.child) + 1)
            self.token[node] = name
        self.apart = lru_cache(maxsize=1 << 16)(self._apart)
        self.start = ((0, -1, 0),)
        self.forget()

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across them comes before those inside them."""
        part, until = left, math.inf  # ``part`` ends the left token until the merge of rank ``until``
        while True:
            other, by = right, math.inf
            while True:
                rank = self.rank.get((part, other), math.inf)
                if rank < until and rank <= by and rank < math.inf:
                    return False
                if other not in self.halves:
                    break
                other, _, by = self.halves[other]
            if part not in self.halves:
                return True
            _, part, until = self.halves[part]

    def step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """(next state, change in the number of tokens); a state's entries are (node, token before, tokens since)."""
        grown, last, change = [], -1, 0
        for node, before, since in state:
            node = self.child.get((node, symbol))
            if node is None:
                continue
            token = self.token.get(node)
            if last < 0 and token is not None and (before < 0 or self.apart(before, token)):
                last, change = token, 1 - since
            if node in self.inner:
                grown.append((node, before, since))
        return (*((node, before, since + change) for node, before, since in grown), (0, last, 0)), change

    def forget(self) -> None:
        self.states, self.number = [self.start], {self.start: 0}
        self._resize(1 << 16)

    def _resize(self, slots: int) -> None:
        """Empty open-addressing arrays: the transition of (state, symbol) is in the first free slot from its own on."""
        self.keys, self.used = np.full(slots, -1), 0
        self.next, self.change = np.zeros(slots, np.int32), np.zeros(slots, np.int8)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mask = len(self.keys) - 1
        slot = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) & mask
        there = self.keys.take(slot)
        waiting = np.flatnonzero((there != keys) & (there >= 0))
        while len(waiting):
            slot[waiting] = (slot[waiting] + 1) & mask
            there = self.keys[slot[waiting]]
            waiting = waiting[(there != keys[waiting]) & (there >= 0)]
        return slot

    def _add(self, keys: np.ndarray, following: np.ndarray, change: np.ndarray) -> None:
        if 2 * (self.used + len(keys)) > len(self.keys):
            old = self.keys >= 0
            keys, following, change = (np.concatenate(pair) for pair in (
                (self.keys[old], keys), (self.next[old], following), (self.change[old], change)))
            self._resize(max(2 * len(self.keys), 1 << (4 * len(keys)).bit_length()))
        self.used += len(keys)
        while len(keys):  # of several keys for one free slot the last stays, the others try again
            slot = self._slots(keys)
            self.keys[slot] = keys
            put = self.keys[slot] == keys
            self.next[slot[put]], self.change[slot[put]] = following[put], change[put]
            keys, following, change = keys[~put], following[~put], change[~put]

    def _learn(self, keys: np.ndarray) -> None:
        following, changes = [], []
        for key in keys.tolist():
            state, change = self.step(self.states[key >> 9], key & 511)
            if key & WORD_END:
                state = self.start
            if state not in self.number:
                self.number[state] = len(self.states)
                self.states.append(state)
            following.append(self.number[state])
            changes.append(change)
        self._add(keys, np.array(following, np.int32), np.array(changes, np.int8))

    def _side_by_side(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each word symbols[starts:starts + sizes]; longer words come first."""
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        open_words = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left")
        for step, count in enumerate(open_words.tolist()):
            keys = (state[:count] << 9) + symbols.take(starts[:count] + step)
            slot = self._slots(keys)
            missing = self.keys[slot] != keys
            if missing.any():
                self._learn(np.unique(keys[missing]))
                slot = self._slots(keys)
            state[:count] = self.next.take(slot)
            total[:count] += self.change.take(slot)
        return total

    def counts(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each word."""
        total = np.zeros(len(starts), np.int64)
        for k in np.flatnonzero(sizes > LONG_WORD).tolist():
            state = self.start
            for symbol in symbols[starts[k]:starts[k] + sizes[k]].tolist():
                state, change = self.step(state, symbol)
                total[k] += change
        short = np.flatnonzero(sizes <= LONG_WORD)
        part = np.cumsum(sizes[short]) // WORDS_AT_ONCE
        for words in np.split(short, np.flatnonzero(np.diff(part)) + 1):
            if len(words):
                if len(self.states) > MOST_STATES:
                    self.forget()
                words = words[np.argsort(-sizes[words], kind="stable")]
                total[words] = self._side_by_side(symbols, starts[words], sizes[words])
        return total


def _normal(text: str) -> str:
    """Composed and lower-cased character by character, so that a sigma ends a word like any other."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Counter:
    """Counts tokens as the library does for a file, special strings in a text included."""

    def __init__(self, tokenizer_file: bytes):
        self.merger = Merger(tokenizer_file)
        special = [t["content"] for t in json.loads(tokenizer_file)["added_tokens"]]
        self.special = "|".join(r"\Q" + s + r"\E" for s in special) or r"[^\x00-\x{10FFFF}]"

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; NULL has none."""
        parts = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), self.special)
        first = parts.offsets.to_numpy()
        first = first - first[0]
        strings = [_normal(s) for s in parts.flatten().to_pylist()]
        begin = np.concatenate(([0], np.cumsum([len(s) + 1 for s in strings], dtype=np.int64)))
        whole = "\n".join([*strings, ""])
        data = np.frombuffer(whole.encode(), np.uint8)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        starts, ends = word_spans(codes)
        before = np.searchsorted(starts, begin[first])
        at = np.flatnonzero((data & 0xC0) != 0x80)
        starts, ends = at[starts], at[ends]
        symbols = data.astype(np.int64)
        symbols[ends - 1] += WORD_END
        total = np.concatenate(([0], np.cumsum(self.merger.counts(symbols, starts, ends - starts))))
        return total[before[1:]] - total[before[:-1]] + np.diff(first) - 1


@lru_cache(maxsize=1)
def counter(tokenizer_file: bytes) -> Counter:
    """The worker's counter for this file."""
    return Counter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: bytes, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of ``docs`` (doc_id, text); other columns are ignored.

    ``n_bytes`` is the text's length in UTF-8, and ``over_limit`` tells whether
    it has more than ``limit`` tokens.  NULL and empty texts have none.  A special
    string in a text is one token.  Repeated rows and NULL ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                     pa.array(counter(shared.value).counts(batch.column("text")), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of ``documents``, and which of them exceed 2,048 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_ranks(name="word_bpe_49k.json"))
