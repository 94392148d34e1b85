"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages; only the whole document has a label.  Every
passage is encoded from its characters, their pairs and the share of its words
that are new.  A gated attention layer learns from the document labels which
passages matter, and the score comes from the passages weighted by it.

The features of all passages of a batch are counted together by numpy.  The
model is a few thousand numbers, fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import held_out, read_table
from shoplens.llm.wordhash import pieces, span_hashes, utf8, words

PASSAGE_BYTES = 512
PAIR_BUCKETS = 64           # divides 256, so pairs are numbered in bytes
COUNTED_AT_ONCE = 1 << 17   # bytes whose places in a table of counts are in memory together
#: Characters counted one by one; the other bytes are counted by kind.
MARKS = b"\n .,;:!?'\"()[]{}|#$%&*<>=+/\\_-@~^`"


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)          # control characters
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 1, 2, 3, 4
    for k, mark in enumerate(MARKS):
        kinds[mark] = 5 + k
    return kinds


KINDS = _byte_kinds()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS + PAIR_BUCKETS + 3


def _counts(passage: np.ndarray, kind: np.ndarray, kinds: int, passages: int) -> np.ndarray:
    """How often each passage has each of ``kinds`` kinds; ``passage`` ascends."""
    counts = np.zeros(passages * kinds, np.int64)
    for at in range(0, len(kind), COUNTED_AT_ONCE):
        own = passage[at:at + COUNTED_AT_ONCE]
        part = np.bincount((own[:len(kind) - at] - own[0]) * kinds + kind[at:at + COUNTED_AT_ONCE])
        counts[own[0] * kinds:own[0] * kinds + len(part)] += part
    return counts.reshape(-1, kinds)


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features, first): a row per passage; text i has passages first[i] to first[i + 1], one at least."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(counts)))
    inner = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    start = np.repeat(offsets[:-1], counts) + inner * PASSAGE_BYTES
    length = np.minimum(np.repeat(offsets[1:], counts) - start, PASSAGE_BYTES)
    passage = np.repeat(np.arange(first[-1]), length)
    of_kind = _counts(passage, KINDS[data], N_KINDS, first[-1])
    bucket = (data[:-1] * np.uint8(167) + data[1:] * np.uint8(59)) % np.uint8(PAIR_BUCKETS)
    pairs = _counts(passage, bucket, PAIR_BUCKETS, first[-1])
    begin, end, _ = words(data, offsets)
    home = passage[begin] if len(begin) else begin
    del passage
    n_words = np.bincount(home, minlength=first[-1])
    seen = np.unique(span_hashes(data, begin, end) ^ (home.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    new = np.bincount(home[seen], minlength=first[-1])
    size = np.maximum(length, 1)[:, None]
    rest = np.stack([n_words / size[:, 0] * 5, new / np.maximum(n_words, 1), np.log1p(length) / 6], axis=1)
    return np.concatenate([np.sqrt(of_kind / size), np.sqrt(pairs / size), rest], axis=1).astype(np.float32), first


class QualityModel(NamedTuple):
    """Weights of the encoder, the attention and its gate, and the output; ``prior`` alone if nothing was learned."""

    prior: float
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: tuple[np.ndarray, ...] = ()

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(first) - 1, self.prior)
        return _forward(self.weights, (features - self.mean) / self.scale, first)[0]


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    encode, attend, gate, choose, out = weights
    h = np.tanh(x @ encode[:-1] + encode[-1])
    t, g = np.tanh(h @ attend), 1 / (1 + np.exp(-(h @ gate)))
    logits = (t * g) @ choose
    bags, counts = first[:-1], np.diff(first)
    a = np.exp(logits - np.repeat(np.maximum.reduceat(logits, bags), counts))
    a /= np.repeat(np.add.reduceat(a, bags), counts)
    z = np.add.reduceat(h * a[:, None], bags, axis=0)
    p = 1 / (1 + np.exp(-np.clip(z @ out[:-1] + out[-1], -30, 30)))
    return p, h, t, g, a, z


def _gradients(weights: tuple[np.ndarray, ...], x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    _, attend, gate, choose, out = weights
    p, h, t, g, a, z = _forward(weights, x, first)
    counts = np.diff(first)
    error = (p - labels) / len(labels)
    to_z = np.repeat(error[:, None] * out[:-1], counts, axis=0)
    to_a = (to_z * h).sum(axis=1)
    to_logit = a * (to_a - np.repeat(np.add.reduceat(a * to_a, first[:-1]), counts))
    to_t = to_logit[:, None] * choose * g * (1 - t * t)
    to_g = to_logit[:, None] * choose * t * g * (1 - g)
    to_h = (to_z * a[:, None] + to_t @ attend.T + to_g @ gate.T) * (1 - h * h)
    return [np.concatenate([x.T @ to_h, to_h.sum(axis=0, keepdims=True)]), h.T @ to_t, h.T @ to_g,
            (t * g).T @ to_logit, np.append(z.T @ error, error.sum())]


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300, width: int = 16,
          attention: int = 8, rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Fit the network to bags of passages by Adam; labels of one kind, or none, give a constant score."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(float(labels.mean()) if len(labels) else 0.5)
    rnd = np.random.default_rng(7)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 0.02
    x = (features - mean) / scale
    shapes = [(N_FEATURES + 1, width), (width, attention), (width, attention), (attention,), (width + 1,)]
    weights = [rnd.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for s in shapes]
    first_moment, second_moment = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for k, gradient in enumerate(_gradients(tuple(weights), x, first, labels)):
            gradient = gradient + decay * weights[k]
            first_moment[k] += 0.1 * (gradient - first_moment[k])
            second_moment[k] += 0.001 * (gradient * gradient - second_moment[k])
            slope = first_moment[k] / (1 - 0.9 ** step) / (np.sqrt(second_moment[k] / (1 - 0.999 ** step)) + 1e-8)
            weights[k] = (weights[k] - rate * slope).astype(np.float32)
    return QualityModel(float(labels.mean()), mean, scale, tuple(weights))


def fit_quality_model(docs: DataFrame, labels: DataFrame, docs_per_label: int = 2000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``docs_per_label`` labelled ids of each kind are used, always the
    same ones.  Rows without an id or a label don't count; an id with both
    labels counts as 0.
    """
    known = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .withColumn("place", F.xxhash64("doc_id")))
    chosen = [known.filter(F.col("quality") == k).orderBy("place", "doc_id").limit(docs_per_label) for k in (0, 1)]
    chosen = chosen[0].union(chosen[1]).select("doc_id", "quality")

    def features(batches):
        for whole in batches:
            for batch in pieces(whole, "text"):
                x, first = passage_features(*utf8(batch.column("text")))
                rows = [x[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "passages"])

    # The ids chosen are bounded by docs_per_label, so they can go to every task.
    bags = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("quality").cast("int"), "text").mapInArrow(features, "quality int, passages binary").toArrow())
    labels = bags.column("quality").to_numpy().astype(np.float32)
    x = [np.frombuffer(b.as_py(), np.float32).reshape(-1, N_FEATURES) for b in bags.column("passages")]
    first = np.concatenate(([0], np.cumsum([len(b) for b in x]))).astype(np.int64)
    return train(np.concatenate(x) if x else np.empty((0, N_FEATURES), np.float32), first, labels)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The score of a text column, 0 to 1; NULL and empty texts are one empty passage and get a score too."""

    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([model.score(*passage_features(*utf8(part.column(0)))) for part in pieces(batch, "text")]
                                       or [np.empty(0)]), pa.float64())

    return F.arrow_udf(score, "double")(F.col(text))


THRESHOLD = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the labels of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with their columns unchanged."""
    model = fit_quality_model(docs, labels.filter(~held_out()))
    return docs.filter(quality_score(model) >= threshold)
