"""Text quality scores from random-indexing word vectors and a small neural network.

Tokens (runs of letters and digits, and runs of punctuation) fall into
``BUCKETS`` hash buckets.  Every bucket has a sparse random index vector; its
word vector is the sum of the index vectors of its neighbours over all
documents.  A document is described by the mean of its word vectors and the
mean product of adjacent ones, which tells repetition from running text.  A
two-layer network trained in numpy scores that description, and a temperature
fitted on texts kept out of the training calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from daybatch.llm import texts

BUCKETS = 1 << 13
SIZE = 16
SLABS = 256  # the vector table travels in this many pieces, so that their sums spread over tasks
REACH = 2
HIDDEN = 24

_PUNCTUATION = texts.byte_table(lambda b: 0x21 <= b < 0x7F and not chr(b).isalnum())
_LETTERS = texts.byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token of a slice of texts, in order, and the documents' offsets in tokens."""
    spans = [texts.word_spans(data, offsets, table)[:2] for table in (_LETTERS, _PUNCTUATION)]
    starts, ends = (np.concatenate(x) for x in zip(*spans, strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    buckets = texts.word_hashes(data, starts, ends) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.searchsorted(starts, offsets)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The two non-zero places of each bucket's index vector, and their signs."""
    rng = np.random.default_rng(5)
    places = np.column_stack([rng.integers(0, SIZE // 2, BUCKETS), rng.integers(SIZE // 2, SIZE, BUCKETS)])
    return places, rng.choice([-1.0, 1.0], (BUCKETS, 2))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Context vectors of all buckets over all documents, scaled to length 1.

    Each task adds up its own table of fixed size; only those tables are
    shuffled, and their sum is a table of the same size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        table = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for _, _, data, offsets in texts.slices(batch.column(0)):
                bucket, bounds = tokens(data, offsets)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
                for step in range(1, REACH + 1):
                    near = np.flatnonzero(row[step:] == row[:-step])
                    for one, other in ((near, near + step), (near + step, near)):
                        for k in range(2):
                            slot = bucket[one] * SIZE + places[bucket[other], k]
                            table += np.bincount(slot, signs[bucket[other], k], minlength=len(table))
        slabs = table.reshape(SLABS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SLABS)), pa.array([s.astype("<f8").tobytes() for s in slabs], pa.binary())],
            names=["slab", "sums"],
        )

    def add(key: tuple, group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<f8") for x in group.column("sums"))
        return pa.table({"slab": [key[0].as_py()], "sums": pa.array([total.tobytes()], pa.binary())})

    partial = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "slab long, sums binary")
    table = np.zeros((SLABS, BUCKETS * SIZE // SLABS))
    for r in partial.groupBy("slab").applyInArrow(add, "slab long, sums binary").collect():
        table[r["slab"]] = np.frombuffer(r["sums"], "<f8")
    table = table.reshape(BUCKETS, SIZE)
    return (table / np.linalg.norm(table, axis=1, keepdims=True).clip(1e-9)).astype(np.float32)


def describe(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The pooled description of each text of a slice; zeros without a token."""
    bucket, bounds = tokens(data, offsets)
    pooled = np.zeros((len(offsets) - 1, 2 * SIZE), np.float32)
    used = np.flatnonzero(np.diff(bounds))
    if len(used):
        each = np.take(vectors, bucket, axis=0)
        pooled[used, :SIZE] = np.add.reduceat(each, bounds[used], axis=0)
        each[:-1] *= each[1:]
        each[bounds[used + 1] - 1] = 0
        pooled[used, SIZE:] = np.add.reduceat(each, bounds[used], axis=0)
        pooled[used] /= np.diff(bounds)[used, None]
    return pooled


class Scorer:
    """Two-layer network over pooled word vectors, with a calibrated temperature."""

    def __init__(self, vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray):
        self.vectors = vectors
        self.centre, self.spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-4
        rng = np.random.default_rng(3)
        self.weights = [rng.normal(0, 0.2, (2 * SIZE, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        keep_out = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
        inputs = (pooled - self.centre) / self.spread
        self._fit(inputs[~keep_out], labels[~keep_out].astype(float), rng)
        if keep_out.any():
            logits, truth = self._logits(inputs[keep_out])[1], labels[keep_out]
            loss = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in TEMPERATURES]
            self.temperature = float(TEMPERATURES[int(np.argmin(loss))])

    def _logits(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, shift, second, bias = self.weights
        hidden = np.tanh(inputs @ first + shift)
        return hidden, hidden @ second + bias

    def _fit(self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 40) -> None:
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), 128):
                some = order[at : at + 128]
                step += 1
                hidden, logits = self._logits(inputs[some])
                wrong = (1 / (1 + np.exp(-logits.clip(-50, 50))) - labels[some]) / len(some)
                back = np.outer(wrong, self.weights[2]) * (1 - hidden**2)
                slopes = [inputs[some].T @ back, back.sum(axis=0), hidden.T @ wrong, wrong.sum(keepdims=True)]
                for weight, slope, (mean, square) in zip(self.weights, slopes, moments, strict=True):
                    slope = slope + 1e-4 * weight
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    scale = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    weight -= 0.005 * scale * mean / (np.sqrt(square) + 1e-8)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = self._logits((pooled - self.centre) / self.spread)[1] / self.temperature
        return 1 / (1 + np.exp(-logits.clip(-50, 50)))


TEMPERATURES = np.geomspace(0.25, 8, 61)


def train(documents: DataFrame, labels: DataFrame, sample: int = 8000) -> Scorer | None:
    """Word vectors over all ``documents``, and a network fitted on ``labels`` (doc_id, quality 0 or 1).

    ``sample`` bounds the number of labelled documents, taken in the order of a
    hash of their id.  NULL ids and labels are ignored; an id that is repeated
    counts once, with its lowest label and one of its texts.  Without any labelled document there is
    no scorer.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    vectors = word_vectors(documents)

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [describe(data, offsets, vectors) for _, _, data, offsets in texts.slices(column)]
        return [pa.array(list(np.concatenate(parts)) if parts else [], pa.list_(pa.float32()))]

    some = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` ids
    some = some.groupBy("doc_id", "quality").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    rows = texts.annotate(some, compute, StructType([StructField("pooled", ArrayType(FloatType()))]), ["doc_id", "quality"])
    rows = rows.select("document.*", "pooled").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["pooled"]))
    order = np.random.default_rng(1).permutation(len(rows))
    pooled, quality = np.array([r["pooled"] for r in rows]), np.array([r["quality"] for r in rows])
    return Scorer(vectors, pooled[order], quality[order])


def score(documents: DataFrame, scorer: Scorer | None, carry: list[str]) -> DataFrame:
    """``document`` (the columns in ``carry``) and ``score``, the probability of good quality.

    NULL and empty texts have no tokens and get the score of an empty
    description.  Without a scorer every text gets 0.5.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        out = np.full(len(column), 0.5)
        for first, last, data, offsets in texts.slices(column) if scorer else []:
            out[first:last] = scorer.probabilities(describe(data, offsets, scorer.vectors))
        return [pa.array(out)]

    return texts.annotate(documents, compute, StructType([StructField("score", DoubleType())]), carry)
