"""N-gram Jaccard join by vertical partitioning: groups of documents whose shingle sets are nearly equal.

The global order of all n-grams is the order of their 64-bit hashes.  It is
cut into fragments, and both steps of the join work fragment by fragment:

1. Candidates.  Two sets that reach the threshold differ in at most D shingles
   (D follows from their sizes).  Cut the order into more than D fragments and
   at least one of them holds the same shingles in both sets.  So each set
   emits one signature per fragment, and only sets that share a signature can
   link.  Sets that share one only because of a common passage are told apart
   by their profiles, the number of shingles in each of some coarse fragments:
   those counts differ by no more than the sets do.  Larger sets have more of
   them, as different sets would look alike with many shingles in each.
2. Overlaps.  Sets connected through signatures are compared: the partial
   overlap of each pair is counted in each fragment of the order separately
   and summed per pair, and the exact test is made on the sum.

Equal sets are one set from the start, so a group of copies costs one row per
document whatever its size.  Of the links found among different sets only a
spanning forest leaves a task: no pair is needed twice to join a group.
Candidate groups larger than one task's share are dealt out as pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table
from shoplens.llm.wordhash import mix, pieces, word_hashes
from shoplens.operators.components import component_labels
from shoplens.session import stored

CLASS_GROWTH = 1.5          # sizes of one class differ by less than this factor
BLOCK_SETS = 1024           # sets of one block of a large candidate group
BLOCK_SHINGLES = 1 << 20    # and their shingles
PROFILE = 256               # fewest coarse fragments of a profile; a power of two
PER_COUNT = 4               # most shingles that a fragment of a larger profile holds on average
FRAGMENT_WIDTH = 2048       # n-grams of one fragment when overlaps are counted
LISTED_SLOTS = 1 << 17      # slots of 64 bits that tell which texts to compare
REMEMBERED = 1 << 16        # sets that a task knows it has signed
RARE = 16                   # n-grams in at most so many sets of a block are counted pair by pair

_FACTORS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words than ``width`` has one shingle."""
    hashes, first = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        rolled += hashes[k:k + len(rolled)] * _FACTORS[k]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            s = np.sort(rolled[a:b - width + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif b > a:
            yield mix((hashes[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


@lru_cache(maxsize=4096)
def _fragments(size_class: int, percent: int) -> tuple[int, int]:
    """(fragments, empty fragments allowed for) of pairs whose larger set is in ``size_class``.

    With n' <= n < top and 100 |x & y| >= percent |x | y|, the difference of x
    and y is at most (100 - percent) / (100 + percent) * (n + n') shingles.
    """
    bottom, top = CLASS_GROWTH ** size_class, math.ceil(CLASS_GROWTH ** (size_class + 1))
    differ = (100 - percent) * 2 * (top - 1) // (100 + percent)
    spare = 0
    while True:  # room for the fragments that happen to be empty in a set
        n = differ + 1 + spare
        expected = n * math.exp(-bottom * percent / 100 / n)
        if spare >= expected + 3 * math.sqrt(expected) or n > bottom:
            return n, spare
        spare += 1


def _size_class(n: float) -> int:
    k = int(math.log(n) / math.log(CLASS_GROWTH))
    return k + 1 if CLASS_GROWTH ** (k + 1) <= n else k - 1 if CLASS_GROWTH ** k > n else k


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One signature per fragment that holds a shingle, for each size class a partner's class may set."""
    n, out = len(shingles), []
    if not n:
        return np.empty(0, np.uint64)
    own = _size_class(n)
    for size_class in range(own, _size_class(n * 100 // percent) + 1):
        count, spare = _fragments(size_class, percent)
        fragment = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
        filled = fragment[start]
        key = np.uint64(size_class * 1_000_003)
        out.append(mix(np.add.reduceat(mix(shingles + np.uint64(1)), start) + (filled + key) * _FACTORS[0]))
        if count - len(start) > spare:  # then all that two sets have in common may be empty fragments
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), filled)
            out.append(mix((empty + key) * _FACTORS[1]))
    return np.concatenate(out)


def _set_id(shingles: np.ndarray) -> np.uint64:
    """One number for the whole set; 0 if it is empty."""
    if not len(shingles):
        return np.uint64(0)
    return mix(np.bitwise_xor.reduce(mix(shingles ^ _FACTORS[2]), keepdims=True) + shingles.sum(keepdims=True))[0]


def _profile(shingles: np.ndarray) -> bytes:
    """The number of shingles, 15 at most, in each coarse fragment; two fragments share a byte."""
    width = max(PROFILE, 1 << (max(1, len(shingles) - 1) // PER_COUNT).bit_length())
    counts = np.bincount((shingles >> np.uint64(65 - width.bit_length())).view(np.int64), minlength=width)
    counts = np.minimum(counts, 15).astype(np.uint8)
    return (counts[0::2] | counts[1::2] << 4).tobytes()


def _unpacked(profile: pa.BinaryScalar) -> np.ndarray:
    packed = np.frombuffer(profile.as_buffer(), np.uint8)
    return np.stack([packed & 15, packed >> 4], axis=1).ravel().astype(np.int16)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            sizes, ids, profiles = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                ids.append(_set_id(s))
                profiles.append(_profile(s))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(profiles, pa.binary()),
            ], ["doc_id", "text_hash", "n_shingles", "set_id", "profile"])


def _signatures(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(set_id, signature) rows; the latest ``REMEMBERED`` sets are not signed again."""
    signed: dict[int, None] = {}
    for whole in batches:
        for batch in pieces(whole, "text", 1 << 20):
            names, found = [], []
            for s in shingle_sets(batch.column("text"), width):
                name = int(_set_id(s))
                if name and name not in signed:
                    signed[name] = None
                    names.append(name)
                    found.append(signatures(s, percent))
            while len(signed) > REMEMBERED:
                del signed[next(iter(signed))]
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.array(names, np.uint64), [len(x) for x in found]).view(np.int64)),
                    pa.array(np.concatenate(found).view(np.int64))], ["set_id", "signature"])


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Edges among the sets of each signature that connect all pairs of them that may link.

    Rows come by signature, then size, so the first profile of a signature is the
    narrowest; fragments of the others are added up to its width.

    Profiles are compared by the sum of their differences, which is at most
    |x - y| + |y - x|, so c * (|x| + |y|) for sets that link.  A set near a
    leader joins it.  Any other becomes a leader, and is connected with those
    leaders whose followers may link with its own: by the triangle inequality
    their profiles differ by no more than ``apart`` * (sum of the sizes).
    """
    c = (100 - percent) / (100 + percent)
    near = c / 2
    apart = near + c * (1 + near)
    signature, used = None, 0
    profiles, sizes, names, labels = np.zeros((16, PROFILE), np.int16), np.zeros(16), np.zeros(16, np.int64), np.zeros(16, np.int64)
    for batch in batches:
        ids, counts = batch.column("set_id").to_numpy(), batch.column("n_shingles").to_numpy()
        left, right = [], []
        for k, (key, profile) in enumerate(zip(batch.column("signature").to_pylist(), batch.column("profile"))):
            own = _unpacked(profile)
            if key != signature:
                signature, used = key, 0
                if profiles.shape[1] != len(own):
                    profiles = np.zeros((len(sizes), len(own)), np.int16)
            own = own.reshape(profiles.shape[1], -1).sum(axis=1)
            gap = np.maximum(np.abs(profiles[:used] - own).sum(axis=1), np.abs(sizes[:used] - counts[k]))
            joined = np.flatnonzero(gap <= near * sizes[:used])
            if len(joined):
                left.append(ids[k])
                right.append(names[joined[0]])
                continue
            if used == len(sizes):
                profiles, sizes, names, labels = (np.concatenate([a, np.zeros_like(a)]) for a in (profiles, sizes, names, labels))
            profiles[used], sizes[used], names[used], labels[used] = own, counts[k], ids[k], used
            close = np.flatnonzero(gap <= apart * (sizes[:used] + counts[k]))
            for label in np.unique(labels[close]):
                left.append(ids[k])
                right.append(names[label])
                labels[:used][labels[:used] == label] = used
            used += 1
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def _shared_by_pair(ngram: np.ndarray, held_by: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (smaller * count + larger) of sets that share n-grams of one fragment, and how many."""
    pairs = [np.empty(0, np.int64)]
    for lag in range(1, RARE):
        same = ngram[lag:] == ngram[:-lag]
        if not same.any():
            break
        a, b = held_by[:-lag][same], held_by[lag:][same]
        pairs.append(np.minimum(a, b) * count + np.maximum(a, b))
    return np.unique(np.concatenate(pairs), return_counts=True)


def _overlaps(shingles: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """|x & y| of all pairs of ``count`` sets: partial counts by fragment of the n-gram order, summed per pair."""
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    holders = np.diff(np.append(start, len(shingles)))

    def fragments(chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(n-gram, set) of the chosen n-grams, fragment by fragment; n-grams are numbered within theirs."""
        chosen = np.flatnonzero(chosen)
        for at in range(0, len(chosen), FRAGMENT_WIDTH):
            part = chosen[at:at + FRAGMENT_WIDTH]
            times = holders[part]
            inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            yield np.repeat(np.arange(len(part)), times), owner[np.repeat(start[part], times) + inner]

    total = np.zeros((count, count), np.float32)
    for ngram, held_by in fragments((holders > 1) & (holders <= RARE)):
        pair, times = _shared_by_pair(ngram, held_by, count)
        total.reshape(-1)[pair] += times
    total += total.T
    for ngram, held_by in fragments(holders > RARE):
        held = np.zeros((count, ngram[-1] + 1), np.float32)
        held[held_by, ngram] = 1
        total += held @ held.T
    return total


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest of the graph with adjacency matrix ``linked``."""
    open_nodes = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not open_nodes[root]:
            continue
        open_nodes[root], queue = False, [root]
        while queue:
            node = queue.pop()
            near = np.flatnonzero(linked[node] & open_nodes)
            open_nodes[near] = False
            for other in near.tolist():
                yield node, other
            queue.extend(near.tolist())


def _links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """A spanning forest of the links among the sets of one block pair."""
    sets: dict[int, np.ndarray] = {}
    wanted = table.column("set_id").to_pylist()
    done = 0
    for batch in table.select(["text"]).combine_chunks().to_batches():
        for part in pieces(batch, "text"):
            for s in shingle_sets(part.column("text"), width):
                sets.setdefault(wanted[done], s)
                done += 1
    names = np.array(list(sets), np.int64)
    sizes = np.array([len(s) for s in sets.values()], np.int64)
    owner = np.repeat(np.arange(len(names)), sizes)
    both = np.rint(_overlaps(np.concatenate(list(sets.values())), owner, len(names))).astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    edges = [(names[a], names[b]) for a, b in _forest(linked)]
    a, b = zip(*edges) if edges else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _blocks(members: DataFrame) -> DataFrame:
    """(row, group, i, j): each set goes to all pairs of blocks (i <= j) that its own block belongs to."""
    sizes = members.groupBy("component_id").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (members.join(sizes, "component_id").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
            .drop("own", "other", "blocks"))


def _listed(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` whose text_hash is in ``members``, and a few others, found without sending a text anywhere.

    One bit of a table of fixed size stands for each hash.  With very many members
    more of the others stay, so the rows still have to be joined.
    """
    slot = F.pmod(F.xxhash64("text_hash"), F.lit(LISTED_SLOTS)).alias("slot")
    bit = F.expr("shiftleft(1L, cast(text_hash & 63 as int))")
    bits = members.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    return (rows.withColumn("slot", slot).join(F.broadcast(bits), "slot")
            .filter(F.col("bits").bitwiseAND(bit) != 0).drop("slot", "bits"))


def _signed_sets(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_id, signature) of each different set: once, however many documents have the set.

    The texts are read a second time for it, as their signatures would take several times the room of all else stored.
    """
    signed = rows.select("text").mapInArrow(lambda batches: _signatures(batches, width, percent), "set_id long, signature long")
    # Rows meet by signature, as they are needed later, so they are shuffled only once.
    return signed.repartition("signature").distinct()


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_group, smallest): the group of near copies of each document.

    ``set_group`` tells groups apart whatever their documents' ids are, and is
    NULL for texts without words; ``smallest`` is the group's smallest doc_id.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sketch = stored(rows.mapInArrow(
        lambda batches: _sketches(batches, width),
        "doc_id long, text_hash long, n_shingles long, set_id long, profile binary"), "shingle-sketches")
    # One text stands for all documents with the same set.
    sets = (sketch.filter("n_shingles > 0").groupBy("set_id")
            .agg(F.min(F.struct("text_hash", "doc_id")).alias("first"), F.min("doc_id").alias("smallest"),
                 F.max("n_shingles").alias("n_shingles")))
    # Near copies share many signatures; those with the same sets are one group.
    same = Window.partitionBy("signature")
    shared = (_signed_sets(rows, width, percent)
              .select("set_id", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"),
                      F.count("set_id").over(same).alias("n"), F.bit_xor(F.xxhash64("set_id")).over(same).alias("all"))
              .filter("low <> high").select(F.xxhash64("low", "high", "n", "all").alias("signature"), "set_id").distinct())
    # Signatures take more room than the texts, and most have one set: they leave the disks before the next step.
    shared = stored(shared, "shingle-signatures", tidy=True)
    profiles = (sketch.filter("n_shingles > 0").groupBy("set_id")
                .agg(F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile")))
    edges = (shared.join(profiles, "set_id").repartition("signature").sortWithinPartitions("signature", "n_shingles")
             .mapInArrow(lambda batches: _candidates(batches, percent), "a long, b long"))
    candidates = component_labels(stored(edges, "shingle-edges", tidy=True), "a", "b").withColumnRenamed("node", "set_id")
    members = stored(candidates.join(sets, "set_id")
                     .select("set_id", "component_id", "n_shingles", F.col("first.text_hash").alias("text_hash"),
                             F.col("first.doc_id").alias("doc_id")), "shingle-candidates", tidy=True)
    # Few texts are near any other; the rest stay where they are.
    listed = _listed(rows, members)
    texts = listed.join(members, listed.text_hash.eqNullSafe(members.text_hash) & listed.doc_id.eqNullSafe(members.doc_id)) \
        .select("set_id", "component_id", "n_shingles", "text")
    links = (_blocks(texts).select("component_id", "i", "j", "set_id", "text")
             .groupBy("component_id", "i", "j")
             .applyInArrow(lambda table: _links(table, width, percent), "a long, b long"))
    groups = component_labels(links, "a", "b").withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "smallest").join(groups, "set_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "set_id"))
    names = named.groupBy("component_id").agg(F.min("smallest").alias("name"))
    by_set = (named.join(names, "component_id")
              .select("set_id", F.col("component_id").alias("set_group"), F.col("name").alias("smallest")))
    return (sketch.select("doc_id", "text_hash", "n_shingles", F.expr("if(n_shingles > 0, set_id, null)").alias("set_id"))
            .join(by_set, "set_id", "left").drop("set_id"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id): the group of near copies of each document.

    ``docs`` has doc_id (long) and text; other columns are ignored.  A
    document's set is its distinct ``width``-word shingles, A-Z lower-cased, or
    all of its words as one shingle if it has fewer.  Two documents link when
    100 * |x & y| >= percent * |x | y|; a group is what links connect, and
    ``component_id`` its smallest doc_id.  NULL and blank texts have no set and
    stand alone.  Repeated rows stay and share a group; a NULL doc_id never
    names a group unless nothing else is in it.
    """
    return _grouped(docs, width, percent).select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``documents``: 3-word shingles, similarity of 0.9 or more."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest doc_id.

    All columns of ``docs`` stay as they are.  Groups are told apart by their
    texts, so documents without an id, or with an id that others have too, are
    only dropped for a near copy.  Texts without words have none.  Rows repeated
    with the same id and text count as copies, so one of them stays.
    """
    row = F.xxhash64("doc_id", "text_hash")
    kept = (_grouped(docs, width, percent)
            .groupBy(F.col("set_group").isNull(), F.coalesce("set_group", row))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
            .select(F.xxhash64("first.doc_id", "first.text_hash").alias("_row")))
    rows = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
