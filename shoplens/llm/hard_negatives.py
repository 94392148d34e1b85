"""Hard negatives for contrastive training, by exact scores from tables of subset sums.

Components are small integers, so a score is an integer inner product.  For
each group of eight dimensions an anchor gets a table of the sums of all 256
subsets of its components.  A candidate is stored as bit planes, packed so that
a byte holds one bit of each of eight dimensions: that byte is the place in the
table.  The looked-up sums of a plane add up over the groups, and the planes add
up by shifting, to the full score.  No dimension or bit is left out.

The work is done twice over different pairs.  First each anchor meets the
vectors of its own label, for its positives; their scores then set the range in
which it looks for negatives among all vectors.  Vectors are dealt to shards of
bounded size, so a label that holds most rows is many shards, and only the best
few of each shard and anchor leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

SHARD_ROWS = 32_768         # vectors of one shard, on average
ROWS_AT_ONCE = 2_048        # candidates and anchors that are scored together
ANCHORS_AT_ONCE = 64
SCALE = 256                 # a component x counts as floor(SCALE * x)


def scaled(vectors: pa.Array) -> np.ndarray:
    """The integer components of a list column, a row per vector; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    whole = np.zeros((len(vectors), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole[np.arange(whole.shape[1]) < sizes[:, None]] = np.floor(SCALE * values)
    return whole


class Planes:
    """Candidate vectors as packed bit planes, from the sign plane down."""

    def __init__(self, vectors: np.ndarray):
        self.largest = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1)
        bits = self.largest.bit_length() + 1
        self.bytes = np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little").T
                               for k in range(bits - 1, -1, -1)]).astype(np.intp)

    def scores(self, anchors: np.ndarray, rows: slice) -> np.ndarray:
        """The inner products of the candidates ``rows`` with each anchor, a column per anchor."""
        most = int(np.abs(anchors).sum(axis=1).max())
        narrow = np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64
        wide = np.int32 if most * (self.largest + 1) < 1 << 30 else np.int64
        total = None
        tables = subset_sums(anchors).astype(narrow)
        for plane in self.bytes[:, :, rows]:
            sums = tables[0].take(plane[0], axis=0)
            for table, places in zip(tables[1:], plane[1:]):
                sums += table.take(places, axis=0)
            if total is None:  # the sign plane counts negative
                total = -sums.astype(wide)
            else:
                total <<= 1
                total += sums
        return total


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """[group, subset, anchor]: the sum of each subset of the anchor's components in each group of eight."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + groups[:, k, None]
    return sums


class Shard:
    """One shard's candidates, and the best of them for each question."""

    def __init__(self) -> None:
        self.parts, self.planes = [], None

    def add(self, part: pa.RecordBatch) -> None:
        self.parts.append((part.column("vec_id").to_numpy(), part.column("label").to_numpy(), scaled(part.column("embedding"))))

    def _close(self) -> None:
        ids, labels, vectors = zip(*self.parts)
        width = max(v.shape[1] for v in vectors)
        self.ids, self.labels = np.concatenate(ids), np.concatenate(labels)
        self.planes = Planes(np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors]))
        self.parts = None

    def best(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
             same_label: bool, k: int) -> tuple[np.ndarray, ...]:
        """(anchor, range, id, score): the ``k`` best candidates of each anchor with a score in each of its ranges.

        ``low`` and ``high`` have a row per anchor and a column per range.  Ties go to the smaller id.
        """
        ranges = low.shape[1]
        question, found, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        low = low.copy()  # rises to the k-th best score found so far
        for at in range(0, len(self.ids), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            total = self.planes.scores(anchors, rows)
            for j in range(ranges):
                row, anchor = np.nonzero((total >= low[:, j]) & (total <= high[:, j]))
                allowed = (self.labels[rows][row] == labels[anchor]) == same_label
                allowed &= self.ids[rows][row] != ids[anchor]
                row, anchor = row[allowed], anchor[allowed]
                question = np.append(question, anchor * ranges + j)
                found, scores = np.append(found, self.ids[rows][row]), np.append(scores, total[row, anchor])
            order = np.lexsort((found, -scores, question))
            question, found, scores = question[order], found[order], scores[order]
            place = np.arange(len(question)) - np.searchsorted(question, question)
            full = question[place == k - 1]
            low[full // ranges, full % ranges] = scores[place == k - 1]
            question, found, scores = (values[place < k] for values in (question, found, scores))
        return question // ranges, question % ranges, found, scores

    def answers(self, asks: pa.RecordBatch, same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
        if self.planes is None and self.parts:
            self._close()
        for at in range(0, asks.num_rows if self.planes else 0, ANCHORS_AT_ONCE):
            part = asks.slice(at, ANCHORS_AT_ONCE)
            ids, anchors = part.column("vec_id").to_numpy(), scaled(part.column("embedding"))
            sizes = np.diff(part.column("low").offsets.to_numpy())
            low, high = np.ones((len(ids), sizes.max()), np.int64), np.zeros((len(ids), sizes.max()), np.int64)
            given = np.arange(sizes.max()) < sizes[:, None]
            low[given], high[given] = part.column("low").flatten().to_numpy(), part.column("high").flatten().to_numpy()
            anchor, place, found, scores = self.best(ids, part.column("label").to_numpy(), anchors, low, high, same_label, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[anchor]), pa.array(place, pa.int32()), pa.array(found), pa.array(scores, pa.int64())],
                ["anchor_id", "place", "found_id", "score"])


def _best_of_shards(vectors: DataFrame, asks: DataFrame, tasks: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, place, found_id, score, rank): the ``k`` best of all shards for each range of each anchor.

    ``vectors`` (shard, vec_id, label, embedding) meet the ``asks`` of their shard, which also have the bounds
    low and high of each range.  The vectors of a shard sort first, so the asks stream past them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, Shard()
        for batch in batches:
            names, ask = batch.column("shard").to_numpy(), batch.column("low").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((names[1:] != names[:-1]) | (ask[1:] != ask[:-1])) + 1
            for at, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if end == at:
                    continue
                if names[at] != name:
                    name, shard = names[at], Shard()
                part = batch.slice(at, end - at)
                if ask[at]:
                    yield from shard.answers(part, same_label, k)
                else:
                    shard.add(part)

    columns = ["shard", "vec_id", "label", "embedding", "low", "high"]
    none = F.lit(None).cast("array<long>")
    both = vectors.withColumns({"low": none, "high": none}).select(*columns).unionAll(asks.select(*columns))
    found = (both.repartition(tasks, "shard").sortWithinPartitions("shard", F.col("low").isNotNull())
             .mapInArrow(run, "anchor_id long, place int, found_id long, score long"))
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training triplets.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.  An
    anchor's positives are the ``positives`` other vectors of its label with the
    highest scores.  For each of them, the result has the ``negatives`` best
    vectors of other labels whose score is at most the positive's and at least
    ``least_percent`` percent of it, which leaves out likely unlabelled
    positives.  Ties go to the smaller vec_id.

    Rows without an id, a label or a vector, or with a NULL or non-finite
    component, take no part.  Of rows with the same id one counts, that with the
    smallest label, then vector.  Vectors of different length are compared as if
    the shorter ended in zeros.  Scores are exact as long as they fit 64 bits.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("anchor")) \
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                & F.forall("embedding", finite))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    anchors, parts = rows.filter("anchor"), max(1, -(-rows.count() // SHARD_ROWS))
    place = F.xxhash64("vec_id")

    of_label = rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("parts"))
    own = anchors.join(of_label, "label").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    found = _best_of_shards(
        rows.join(of_label, "label").withColumn("shard", F.xxhash64("label", F.pmod(place, "parts"))),
        own.withColumns({"shard": F.xxhash64("label", "part"), "low": F.array(F.lit(-1 << 63)), "high": F.array(F.lit((1 << 63) - 1))}),
        2 * parts, True, positives)
    found = stored(found.select("anchor_id", "rank", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
                   "positives")

    low = F.ceil(F.col("positive_score").cast("decimal(38,0)") * least_percent / 100).cast("long")
    ranges = (found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), F.col("positive_score").alias("high"))))
                                             .alias("ranges")).withColumnRenamed("anchor_id", "vec_id"))
    asks = (anchors.join(ranges, "vec_id").withColumns({"low": F.col("ranges.low"), "high": F.col("ranges.high")})
            .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    hard = _best_of_shards(rows.withColumn("shard", F.pmod(place, F.lit(parts))), asks, 2 * parts, False, negatives)
    return (hard.select("anchor_id", (F.col("place") + 1).alias("positive_rank"), F.col("found_id").alias("negative_id"),
                        F.col("score").alias("negative_score"), F.col("rank").cast("int").alias("rank"))
            .join(found.withColumnRenamed("rank", "positive_rank"), ["anchor_id", "positive_rank"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
