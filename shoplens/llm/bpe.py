"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

A text is first cut into pretokens (words with their leading blank, numbers,
punctuation, white space).  Within a pretoken, a segment tree over its byte
positions holds the leftmost pair of smallest rank; each merge takes the pair
at the root and updates three leaves: the merged token, the position it used
up, and its left neighbour.  A merge costs a logarithmic number of steps, so a
pretoken of any length is encoded in n log n.

Pretokens of one size are merged together, a tree per row of an array.  Most
of a corpus repeats a few pretokens, so each worker keeps the ids of the first
ones it meets; the rest are encoded again each time.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table
from shoplens.llm.wordhash import pieces, span_hashes, spans, utf8

KEPT_SLOTS = 1 << 21        # a worker keeps the ids of one pretoken in each slot
TREES_AT_ONCE = 1 << 19     # leaves of the trees that are merged together
SINGLE_TREE = 512           # longer pretokens are merged one by one
NO_PAIR = np.int64(1 << 62)
LETTER, NUMBER, OTHER, SPACE = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Contractions that are pretokens of their own.
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, first): where each pretoken starts in ``data``, and the first pretoken of each text.

    A pretoken is a contraction, or a run of letters, of numbers or of other
    visible characters, each with one blank before it, or white space; of
    white space before a visible character, the last character stands apart.
    """
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(codes)
    kind = character_kinds()[codes]
    first = np.zeros(n + 1, bool)  # first character of a text
    first[np.searchsorted(at, offsets)] = True
    ahead = ~first[1:]             # the next character is of the same text
    follower = np.append(kind[1:], SPACE)
    starts = first[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    before_visible = (kind == SPACE) & ahead & (follower != SPACE)
    starts |= before_visible
    joined = np.flatnonzero(before_visible & (codes == 32)) + 1
    starts[joined] = False
    for i in np.flatnonzero(starts & (codes == ord("'")) & ahead & (follower == LETTER)).tolist():
        for text in CONTRACTIONS:
            end = i + len(text)
            if end <= n and not first[i + 1:end].any() and codes[i + 1:end].tolist() == [ord(c) for c in text[1:]]:
                starts[i + 1] = False
                if end < n:
                    starts[end] = True
                break
    starts = at[starts]
    return starts, np.searchsorted(starts, offsets)


def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The rank of each token of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class Decoder:
    """The bytes of all tokens of a ``.tiktoken`` file, one after the other."""

    def __init__(self, rank_file: bytes):
        by_rank = sorted((rank, token) for token, rank in token_ranks(rank_file).items())
        sizes = np.zeros(by_rank[-1][0] + 1, np.int64)
        sizes[[rank for rank, _ in by_rank]] = [len(token) for _, token in by_rank]
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(token for _, token in by_rank), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, ends): the bytes of all tokens, and where each token's bytes end."""
        sizes = self.sizes[ids]
        return self.bytes[spans(self.starts[ids], sizes)], np.cumsum(sizes)


class Encoder:
    """Encodes texts by the ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes):
        self.ranks = token_ranks(rank_file)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(self.ranks[token[:k]] << 32) + self.ranks[token[k:]]: rank
                 for token, rank in self.ranks.items() for k in range(1, len(token))
                 if token[:k] in self.ranks and token[k:] in self.ranks}
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        byte = np.arange(256)
        self.byte_pairs = self._ranks_of(self.of_byte[np.repeat(byte, 256)], self.of_byte[np.tile(byte, 256)])
        self.kept = np.zeros(KEPT_SLOTS, np.uint64)
        self.kept_starts, self.kept_sizes = np.zeros(KEPT_SLOTS, np.int32), np.zeros(KEPT_SLOTS, np.int32)
        self.kept_ids = np.empty(0, np.uint32)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def _merge_rows(self, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, counts) of pretokens of ``sizes`` bytes; each row of ``text`` has a power of two of places."""
        count, width = text.shape
        place = np.arange(width)
        tree = np.full((count, 2 * width), NO_PAIR)
        ranks = self.byte_pairs[text[:, :-1].astype(np.int64) * 256 + text[:, 1:]]
        # A leaf is rank * width + place, so that the smallest is the leftmost of the smallest rank.
        tree[:, width:-1] = np.where((ranks < NO_PAIR) & (place[1:] < sizes[:, None]), ranks * width + place[:-1], NO_PAIR)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        # From here on, arrays are flat: row r has its places from r * width on and its nodes from r * 2 * width on.
        tree, tokens = tree.reshape(-1), self.of_byte[text].reshape(-1)
        following = np.tile(place + 1, count)
        preceding = following - 2
        alive = (place < sizes[:, None]).reshape(-1)
        rows = np.arange(count)
        while True:
            top = tree[rows * (2 * width) + 1]
            open_rows = top < NO_PAIR
            rows, top = rows[open_rows], top[open_rows]
            if not len(rows):
                return tokens[alive].astype(np.uint32), alive.reshape(count, width).sum(axis=1)
            base, size = rows * width, sizes[rows]
            rank, here = top // width, top % width
            used = following[base + here]
            after, before = following[base + used], preceding[base + here]
            tokens[base + here], alive[base + used], following[base + here] = rank, False, after
            has_after, has_before = after < size, before >= 0
            preceding[(base + after)[has_after]] = here[has_after]
            right = self._ranks_of(rank, tokens[base + np.where(has_after, after, 0)])
            left = self._ranks_of(tokens[base + np.where(has_before, before, 0)], rank)
            right = np.where(has_after & (right < NO_PAIR), right * width + here, NO_PAIR)
            left = np.where(has_before & (left < NO_PAIR), left * width + before, NO_PAIR)
            nodes = np.stack([used, here, np.where(has_before, before, used)]) + width
            root = rows * (2 * width)
            for node, leaf in zip(nodes, (np.full(len(rows), NO_PAIR), right, left)):
                tree[root + node] = leaf
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                pair = root + 2 * nodes
                tree[root + nodes] = np.minimum(tree[pair], tree[pair + 1])

    def _merge_one(self, tokens: array) -> np.ndarray:
        """As ``_merge_rows`` for one long pretoken, without the cost of array calls for each merge."""
        size, none, pairs = len(tokens), int(NO_PAIR), self.pairs
        width = 1 << (size - 1).bit_length()
        tree = array("q", [none]) * (2 * width)
        for i in range(size - 1):
            if (rank := pairs.get((tokens[i] << 32) + tokens[i + 1])) is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        following, preceding = array("q", range(1, size + 1)), array("q", range(-1, size - 1))

        def put(i: int, left: int, right: int) -> None:
            rank = pairs.get((tokens[left] << 32) + tokens[right]) if left >= 0 and right < size else None
            node = width + i
            tree[node] = none if rank is None else rank * width + i
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < none:
            rank, here = divmod(tree[1], width)
            used = following[here]
            after = following[here] = following[used]
            tokens[here] = rank
            if after < size:
                preceding[after] = here
            put(used, -1, 0)
            put(here, here, after)
            if preceding[here] >= 0:
                put(preceding[here], preceding[here], here)
        out, at = array("I"), 0
        while at < size:
            out.append(tokens[at])
            at = following[at]
        return np.array(out, np.uint32)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """(ids, begin, counts): the ids of each pretoken data[starts:ends], ``counts`` of them from ``begin`` on."""
        whole, sizes = data.tobytes(), ends - starts
        begin, counts = np.zeros(len(starts), np.int64), np.ones(len(starts), np.int64)
        known = np.array([self.ranks.get(whole[a:b], -1) for a, b in zip(starts.tolist(), ends.tolist())], np.int64)
        found, total = [known[known >= 0].astype(np.uint32)], int((known >= 0).sum())
        begin[known >= 0] = np.arange(total)
        for k in np.flatnonzero((known < 0) & (sizes > SINGLE_TREE)).tolist():
            found.append(self._merge_one(array("q", self.of_byte[data[starts[k]:ends[k]]].tobytes())))
            begin[k], counts[k] = total, len(found[-1])
            total += counts[k]
        for power in range(1, SINGLE_TREE.bit_length()):
            width = 1 << power
            same = np.flatnonzero((known < 0) & (sizes <= width) & (sizes > width // 2))
            for at in range(0, len(same), TREES_AT_ONCE // width):
                rows = same[at:at + TREES_AT_ONCE // width]
                text = np.zeros((len(rows), width), np.uint8)
                text[np.arange(width) < sizes[rows, None]] = data[spans(starts[rows], sizes[rows])]
                ids, each = self._merge_rows(text, sizes[rows])
                found.append(ids)
                begin[rows], counts[rows] = total + np.cumsum(each) - each, each
                total += len(ids)
        return np.concatenate(found), begin, counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the ids of all texts; text i has ids first[i] to first[i + 1]."""
        starts, first = pretokens(data, offsets)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        names = span_hashes(data, starts, ends) | np.uint64(1)
        slot = (names & np.uint64(KEPT_SLOTS * 2 - 1)).astype(np.int64) >> 1
        begin, counts = self.kept_starts[slot].astype(np.int64), self.kept_sizes[slot].astype(np.int64)
        missing = np.flatnonzero(self.kept[slot] != names)
        ids = self.kept_ids
        if len(missing):
            _, example, which = np.unique(names[missing], return_index=True, return_inverse=True)
            example = missing[example]
            new_ids, new_begin, new_counts = self._encode_new(data, starts[example], ends[example])
            new_begin += len(ids)
            begin[missing], counts[missing] = new_begin[which], new_counts[which]
            ids = np.concatenate([ids, new_ids])
            free = (self.kept[slot[example]] == 0) & (new_counts <= SINGLE_TREE)
            at, size = slot[example[free]], new_counts[free]
            self.kept[at], self.kept_sizes[at] = names[example[free]], size
            self.kept_starts[at] = len(self.kept_ids) + np.cumsum(size) - size
            # Of two new pretokens for one slot the last one written stays; its name, size and start all agree.
            self.kept_ids = np.concatenate([self.kept_ids, ids[spans(new_begin[free], size)]])
        total = np.concatenate(([0], np.cumsum(counts)))
        return ids[spans(begin, counts)], total[first]


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Encoder:
    """The worker's encoder for these ranks."""
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def decoder(rank_file: bytes) -> Decoder:
    """The worker's decoder for these ranks."""
    return Decoder(rank_file)


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file ``name`` of the folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def binary_column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of consecutive slices of ``data``; ``ends`` has their ends in bytes, from 0 on."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def encode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, ids) of ``docs`` (doc_id, text): the token ids as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids.  Strings that look like special tokens
    are ordinary text.  Repeated rows and NULL ids are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                ids, first = encoder(shared.value).encode(*utf8(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), binary_column(ids.astype("<u4"), first * 4)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column decoded: the UTF-8 bytes of the text."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "ids"):
                column = batch.column("ids").cast(pa.large_binary())
                raw, offsets = binary_values(column)
                data, ends = decoder(shared.value).decode(raw.view("<u4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("ids"),
                     binary_column(data, np.concatenate(([0], ends))[offsets // 4])], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def binary_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary column without NULLs."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of ``documents``: number of tokens and digests of the ids and of the decoded bytes."""
    ranks = read_ranks()
    both = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
