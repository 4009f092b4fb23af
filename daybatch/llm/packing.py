"""Packing of tokenised documents into sequences of fixed capacity.

Documents become token ids once, and only pieces' lengths matter from then on.
How many pieces there are of each length is a table of at most ``capacity``
rows.  From it a plan is made: which lengths share a sequence, and how often.
The longest length left opens a sequence; one, two or three lengths that fill
the gap exactly are looked up by their sum, and the combination is used as
often as its lengths last.  Where no exact complement is left, the longest
length that fits is added.  Each entry of the plan then covers a range of ranks
among the pieces of one length, so a join gives every piece its place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from math import ceil
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybatch.llm import texts
from daybatch.session import reliable_checkpoint

CAPACITY = 2048
SEPARATOR = 0
RANK_ROWS = 20_000
CACHE_SLOTS = 1 << 20
CACHE_IDS = 1 << 23


def _kind(byte: int) -> int:
    if byte in texts.SPACE_BYTES:
        return 0
    if byte < 0x80 and chr(byte).isalpha():
        return 1
    return 2 if 0x21 <= byte < 0x7F and chr(byte) not in "0123456789'<>|" else 3


#: 0 white space, 1 ASCII letters, 2 marks that never join a letter in a token, 3 all else.
KINDS = np.array([_kind(b) for b in range(256)], np.int8)


def run_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that can be tokenised apart: words, cut also between a letter and a mark."""
    kinds = KINDS[data]
    first = kinds > 0
    last = first.copy()
    edge = (kinds[1:] + kinds[:-1] == 3) | (kinds[:-1] == 0)
    first[1:] &= edge
    last[:-1] &= (kinds[1:] == 0) | edge
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = kinds[heads] > 0
    last[heads[1:] - 1] = kinds[heads[1:] - 1] > 0
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


class WordTokenizer:
    """Token ids of whole texts from a byte-level tokenizer that never looks across white space.

    Each distinct run of characters is encoded once and remembered in a table of
    fixed size; texts are then put together from the runs' ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        # byte-level models spell bytes as characters: printable ones as themselves, the others from 256 on
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(256, 512))
        self._spelling = {b: b if b in plain else next(others) for b in range(256)}
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(CACHE_SLOTS, np.uint64)
        self._place = np.zeros((CACHE_SLOTS, 2), np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode_runs(self, runs: list[str]) -> list[list[int]]:
        """Ids of each run.  Lower-case letters alone go straight to the model, which gives the same ids."""
        model, spelling = self._tokenizer.model, self._spelling
        out: list = [None] * len(runs)
        rest = []
        for i, run in enumerate(runs):
            if run.isascii() and run.isalpha() and run.islower():
                out[i] = [t.id for t in model.tokenize(run)]
            elif run.isalpha() and run == run.lower() and is_normalized("NFC", run):
                out[i] = [t.id for t in model.tokenize(run.encode().decode("latin-1").translate(spelling))]
            else:
                rest.append(i)
        for i, e in zip(rest, self._tokenizer.encode_batch_fast([runs[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = e.ids
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the texts' offsets in ids."""
        if len(self._ids) > CACHE_IDS:
            self._forget()
        raw = data.tobytes()
        if b"<|" not in raw:  # else upper case could turn into a special token
            data = texts.lower_ascii(data)
            raw = data.tobytes()
        starts, ends, bounds = run_spans(data, offsets)
        hashes = texts.word_hashes(data, starts, ends)
        slots = (hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        place = self._place[slots]
        new = np.flatnonzero(self._keys[slots] != hashes)
        if len(new):
            keys, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            encoded = self._encode_runs([raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            count = np.fromiter(map(len, encoded), np.int64, len(encoded))
            learned = np.column_stack([len(self._ids) + np.cumsum(count) - count, count])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32, count.sum())])
            place[new] = learned[back]
            self._keys[slots[at]], self._place[slots[at]] = keys, learned
        total = np.concatenate([[0], np.cumsum(place[:, 1])])
        ids = self._ids[np.repeat(place[:, 0] - total[:-1], place[:, 1]) + np.arange(total[-1])]
        return ids, total[bounds]


@cache
def _encoder(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, with all the runs that it has learned."""
    return WordTokenizer(path)


def tokenize(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its ids followed by the separator; one longer than
    ``capacity`` is cut into pieces of that length, the last of which may be
    shorter.  A NULL or empty text is the separator alone.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer)  # the file travels with the job to every executor
    name = os.path.basename(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            for first, last, data, offsets in texts.slices(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                for row in range(last - first):
                    own = np.append(ids[bounds[row] : bounds[row + 1]], np.uint32(SEPARATOR)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        some = own[start : start + capacity]
                        rows.append(first + row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(some))
                        sums.append(zlib.crc32(some.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), *map(pa.array, (starts, lengths, sums))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Complements:
    """Lengths still to be had that add up to a given gap, indexed by their sum."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self._pairs: dict[int, tuple[int, int]] = {}

    def _pair(self, total: int) -> tuple[int, int] | None:
        known = self._pairs.get(total)
        if known and self._there(known):
            return known
        low = self.left[: total // 2 + 1]
        both = np.minimum(low, self.left[total - total // 2 : total + 1][::-1])
        if total % 2 == 0:
            both[-1] = low[-1] // 2
        if total < 2 or not both.any():
            return None
        one = int(both.argmax())
        self._pairs[total] = (one, total - one)
        return self._pairs[total]

    def _there(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[n] >= lengths.count(n) for n in lengths)

    def find(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that fill the gap exactly; empty if there are none."""
        if self.left[gap]:
            return (gap,)
        pair = self._pair(gap)
        if pair:
            return pair
        for third in np.flatnonzero(self.left[:gap])[::-1].tolist():
            pair = self._pair(gap - third)
            if pair and self._there((third, *pair)):
                return (third, *pair)
        return ()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that share a sequence, and how many sequences use each.

    Together they use up all counts.  Every step takes a combination as often
    as its lengths last, so the plan's size follows the number of different
    lengths and not the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    complements = _Complements(left)
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                exact = complements.find(gap)
                fitting = np.flatnonzero(left[: gap + 1])
                added = exact or tuple(fitting[-1:].tolist())
                if not added:
                    break
                for length in added:
                    left[length] -= 1
                chosen += added
                gap -= sum(added)
            sizes, need = np.unique(chosen, return_counts=True)
            more = int((left[sizes] // need).min())
            left[sizes] -= more * need
            plan.append((tuple(chosen), 1 + more))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where pieces of a length go, rank by rank."""
    rows, taken, sequence = [], {}, 0
    for chosen, times in plan:
        offset = 0
        for length in chosen:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in parts of bounded size however common a length is."""
    parts = F.lit(max(1, ceil(pieces.count() / RANK_ROWS)))
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), parts))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = parted.groupBy("length", "part").count().withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = parted.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(base.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base"))


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place all pieces of all documents into sequences of at most ``capacity`` tokens.

    Returns the columns of ``tokenize`` with ``sequence_id`` and ``offset``.
    Pieces follow each other in a sequence without gaps from 0.  Repeated rows
    are packed as often as they occur, and no documents give no sequences.
    """
    pieces = reliable_checkpoint(tokenize(documents, tokenizer, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = _slots(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            if batch.num_rows:
                rank = batch.column(5).to_numpy()
                entry = np.searchsorted(keys, batch.column(3).to_numpy() << 44 | rank, side="right") - 1
                sequence = slots[entry, 2] + rank - slots[entry, 1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:5], pa.array(sequence), pa.array(slots[entry, 3])], names=names
                )

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return _ranked(pieces).select(*pieces.columns, "rank").mapInArrow(place, schema)
