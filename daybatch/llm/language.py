"""Language identification with a byte-level convolutional network.

Whole texts are cut into windows of ``WINDOW`` bytes.  Each byte has a small
learned vector; filters of several widths slide over the window, the largest
response of each filter is kept, and a softmax over the languages follows.  A
text's prediction combines the log-probabilities of all its windows.

The network is trained in numpy on one random window from each of a bounded,
hash-ordered sample of different labelled texts, in which every language has a
share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from daybatch.llm import texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
STRIDE = 2  # filters start at every second byte, so each byte is still seen by every filter of width 2 or more
RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
UNDETERMINED = "und"
LEAST_TEXTS = 100  # each language may have so many texts in the sample, however many languages there are
SLICES = 16  # a language's texts are ordered in so many tasks


def _padded(windows: np.ndarray) -> np.ndarray:
    """Windows with room for a filter that starts at their last place."""
    padded = np.zeros((len(windows), WINDOW + max(WIDTHS) - STRIDE), np.uint8)
    padded[:, :WINDOW] = windows
    return padded


def _highest(responses: np.ndarray) -> np.ndarray:
    """Maximum over the places of a window, by halves, which keeps memory access in order."""
    while responses.shape[1] > 1:
        half = responses.shape[1] // 2
        responses = np.maximum(responses[:, :half], responses[:, half:])
    return responses[:, 0]


class ByteNetwork:
    """Multi-width convolution over bytes, max pooling, softmax."""

    def __init__(self, classes: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes = classes
        span, count = max(WIDTHS), FILTERS * len(WIDTHS)
        self.vectors = rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.vectors[0] = 0  # pads the last window of a text
        # one matrix holds all filters; a narrower filter has zeros beyond its width
        self.mask = np.concatenate(
            [np.repeat(np.arange(span)[:, None] < w, FILTERS, axis=1) for w in WIDTHS], axis=1
        ).repeat(EMBEDDING, axis=0).astype(np.float32)
        self.filters = rng.normal(0, 0.3, (span * EMBEDDING, count)).astype(np.float32) * self.mask
        self.shift = np.zeros(count, np.float32)
        self.output = rng.normal(0, 0.1, (count, len(classes))).astype(np.float32)
        self.bias = np.zeros(len(classes), np.float32)

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        """The vectors of every ``max(WIDTHS)`` consecutive bytes side by side."""
        span = max(WIDTHS)
        padded = _padded(windows)
        vectors = np.take(self.vectors, padded, axis=0).reshape(len(windows), -1)
        view = np.lib.stride_tricks.sliding_window_view(vectors, span * EMBEDDING, axis=1)[:, :: STRIDE * EMBEDDING]
        return np.ascontiguousarray(view).reshape(-1, span * EMBEDDING)

    def _responses(self, windows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return (columns @ self.filters).reshape(len(windows), windows.shape[1] // STRIDE, -1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.classes)), np.float32)
        for at in range(0, len(windows), 32):  # small steps stay in the CPU's cache
            some = windows[at : at + 32]
            pooled = np.maximum(_highest(self._responses(some, self._columns(some))) + self.shift, 0)
            logits = pooled @ self.output + self.bias
            logits -= logits.max(axis=1, keepdims=True)
            out[at : at + 32] = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> None:
        """Adam on the cross entropy; every language weighs the same."""
        rng = np.random.default_rng(11)
        weight = (len(labels) / len(self.classes) / np.bincount(labels, minlength=len(self.classes)).clip(1)).astype(
            np.float32
        )
        names = ("filters", "shift", "output", "bias", "vectors")
        moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in names}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), 64):
                some = order[at : at + 64]
                step += 1
                for name, slope in zip(names, self._slopes(windows[some], labels[some], weight), strict=True):
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    scale = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    getattr(self, name)[...] -= rate * scale * mean / (np.sqrt(square) + 1e-7)
                self.filters *= self.mask
                self.vectors[0] = 0

    def _slopes(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        columns = self._columns(windows)
        response = self._responses(windows, columns)
        best = response.argmax(axis=1)
        pooled = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + self.shift
        active = np.maximum(pooled, 0)
        logits = active @ self.output + self.bias
        wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(labels)), labels] -= 1
        wrong *= weight[labels][:, None] / len(labels)
        back = (wrong @ self.output.T) * (pooled > 0)
        chosen = columns.reshape(len(windows), windows.shape[1] // STRIDE, -1)[np.arange(len(windows))[:, None], best]
        filters = np.einsum("nfk,nf->kf", chosen, back)
        to_columns = (back[:, :, None] * self.filters.T[None]).reshape(-1, EMBEDDING)
        span = max(WIDTHS)
        padded = _padded(windows)
        places = (best[:, :, None] * STRIDE + np.arange(span)).reshape(len(windows), -1)
        vectors = np.zeros_like(self.vectors)
        np.add.at(vectors, np.take_along_axis(padded, places, axis=1).ravel(), to_columns)
        return [filters, back.sum(axis=0), active.T @ wrong, wrong.sum(axis=0), vectors]


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a slice as zero-padded windows, and the text of each window."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), count)
    windows = np.zeros((len(row), WINDOW), np.uint8)
    first = np.cumsum(count) - count
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - first * WINDOW, sizes)
    windows.ravel()[place] = data
    return windows, row


def _texts_each(counts: list[int], sample: int) -> int:
    """Texts per language so that all make up ``sample``, where rare languages leave their room to the others."""
    left = sample
    for k, count in enumerate(sorted(counts)):
        even = left // (len(counts) - k)
        if count > even:
            return max(even, LEAST_TEXTS)
        left -= count
    return sample * SLICES


def train(labelled: DataFrame, sample: int = 8000) -> ByteNetwork | None:
    """Fit the network on ``text`` and ``lang``; None without any labelled text.

    About ``sample`` texts count, copies once.  Each language gives its first
    ones in the order of a hash, up to about the same number; as texts are dealt
    over slices that give equally many, rare languages give nearly all they have.  One window from a random place of each text counts.
    """
    known = labelled.where("text <> '' and lang is not null").select("text", "lang")
    order = F.xxhash64("text", "lang")
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    window = F.substring("text", (F.pmod(F.xxhash64("text"), room) + 1).cast("int"), F.lit(WINDOW))
    counts = known.groupBy("lang").agg(F.approx_count_distinct(order).alias("n")).collect()
    each = _texts_each([r["n"] for r in counts], sample)
    within = Window.partitionBy("lang", F.pmod("o", F.lit(SLICES))).orderBy("o")
    different = known.select(order.alias("o"), window.alias("text"), "lang").dropDuplicates(["o", "lang"])
    first = different.withColumn("place", F.row_number().over(within)).where(F.col("place") <= -(-each // SLICES))
    rows = sorted(first.select("o", "text", "lang").collect(), key=lambda r: (r["o"], r["lang"]))
    if not rows:
        return None
    classes = sorted({r["lang"] for r in rows})
    data, offsets = texts.flat(pa.array([r["text"].encode()[:WINDOW].decode(errors="ignore") for r in rows]))
    windows, row = cut_windows(data, offsets)
    network = ByteNetwork(classes)
    network.fit(windows, np.array([classes.index(r["lang"]) for r in rows])[row])
    return network


def identify(documents: DataFrame, network: ByteNetwork | None, carry: list[str]) -> DataFrame:
    """``document`` (the columns in ``carry``), ``lang_pred`` and ``score`` of every row.

    ``score`` is the probability of the predicted language, from 0 to 1.  Texts
    that are NULL or have no letter get ``und`` with score 0, and so do all texts
    when there was nothing to learn from.
    """
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def compute(column: pa.Array) -> list[pa.Array]:
        labels = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        for first, last, data, offsets in texts.slices(column) if network else []:
            windows, row = cut_windows(data, offsets)
            share = np.count_nonzero(windows, axis=1) / WINDOW
            total = np.zeros((last - first, len(network.classes)))
            np.add.at(total, row, network.log_probabilities(windows) * share[:, None])
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            some = np.diff(offsets) > 0
            labels[first:last][some] = np.array(network.classes, object)[total.argmax(axis=1)][some]
            scores[first:last][some] = (odds.max(axis=1) / odds.sum(axis=1))[some]
        return [pa.array(labels, pa.string()), pa.array(scores)]

    lettered = documents.withColumn("text", F.when(has_letter, F.col("text")))
    return texts.annotate(lettered, compute, RESULT, carry)
