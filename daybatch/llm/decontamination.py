"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is looked for through its windows of ``window`` consecutive
words; an item of fewer words is one window.  Only a document that holds all
words of a window can contain it, so one word of each window, its prefix, is
enough to find the candidates.  Words are ordered by how often all documents
use them, and the rarest one becomes the prefix.  A candidate must leave room
for the whole window around that word (length and position), and its words
must then equal the window's.

The benchmark side is read in parts of ``PART_WINDOWS`` windows.  Each part is one
more step in the same narrow scan of the documents, so no document is shuffled.
Each part also adds a pass over the documents to count its words, and a table to
the memory of every task, so this suits benchmarks of up to some million windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from daybatch.llm import texts
from daybatch.session import reliable_checkpoint

#: Lower-case letters, digits and all characters beyond ASCII make up words.
TERM_BYTES = texts.byte_table(lambda b: b >= 0x80 or chr(b).isdigit() or 0x61 <= b <= 0x7A)

PART_WINDOWS = 200_000
FILTER_BITS = 20

WINDOWS = StructType(
    [
        StructField("item", StringType()),
        StructField("length", LongType()),
        StructField("print", LongType()),
        StructField("words", ArrayType(LongType())),
    ]
)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice of texts, and the documents' offsets in words."""
    data = texts.lower_ascii(data)
    starts, ends, bounds = texts.word_spans(data, offsets, TERM_BYTES)
    return texts.word_hashes(data, starts, ends), bounds


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per item and distinct window: its length, fingerprint and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in texts.slices(batch.column(1)):
                words, bounds = terms(data, offsets)
                prints = texts.Sequence(words)
                for row in range(last - first):
                    low, high = bounds[row], bounds[row + 1]
                    size = min(window, high - low)
                    if not size:
                        continue
                    starts = np.arange(low, high - size + 1)
                    found, at = np.unique(prints.spans(starts, starts + size), return_index=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([batch.column(0)[first + row].as_py()] * len(at), pa.string()),
                            pa.array(np.full(len(at), size)),
                            pa.array(found.view(np.int64)),
                            pa.array([words[s : s + size].view(np.int64) for s in starts[at]], pa.list_(pa.int64())),
                        ],
                        names=WINDOWS.names,
                    )

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    return items.where("item is not null and text is not null").mapInArrow(run, WINDOWS)


def word_counts(documents: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often all documents together use each word of a bounded vocabulary."""
    member = _Members(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(member.keys), np.int64)
        for batch in batches:
            for _, _, data, offsets in texts.slices(batch.column(0)):
                _, slots = member.find(terms(data, offsets)[0])
                counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(member.keys[used].view(np.int64)), pa.array(counts[used])], names=["word", "n"]
        )

    counted = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word long, n long")
    return {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class _Members:
    """Positions of hashes that belong to a set: a bit table first, then a search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self.bits = np.zeros(1 << FILTER_BITS, bool)
        self.bits[self.keys & np.uint64((1 << FILTER_BITS) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.bits[hashes & np.uint64((1 << FILTER_BITS) - 1)])
        slots = np.searchsorted(self.keys, hashes[at])
        same = slots < len(self.keys)
        same[same] = self.keys[slots[same]] == hashes[at[same]]
        return at[same], slots[same]


class _Index:
    """The windows of one part of the benchmark by their rarest word."""

    def __init__(self, rows: list, counts: dict[int, int]):
        by_print: dict[tuple[int, int], list] = {}
        for r in rows:
            by_print.setdefault((r["length"], r["print"]), [r["words"], []])[1].append(r["item"])
        entries = []
        for number, ((length, code), (words, _)) in enumerate(by_print.items()):
            offset = min(range(length), key=lambda i: (counts.get(words[i], 0), words[i], i))
            entries.append((words[offset], offset, length, code, number))
        table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
        # numpy sorts the keys as unsigned numbers, so the entries follow that order too
        table = table[np.argsort(table[:, 0].astype(np.uint64), kind="stable")]
        self.tokens = _Members(table[:, 0].astype(np.uint64))
        self.first = np.searchsorted(table[:, 0].astype(np.uint64), self.tokens.keys)
        self.count = np.diff(np.append(self.first, len(table)))
        self.offset, self.length, self.number = table[:, 1], table[:, 2], table[:, 4]
        self.code = table[:, 3].astype(np.uint64)
        self.items = [items for _, items in by_print.values()]

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, first word and entry of every window that occurs in the documents."""
        at, slots = self.tokens.find(words)
        repeat = self.count[slots]
        place = np.repeat(at, repeat)
        entry = np.repeat(self.first[slots] - np.cumsum(repeat) + repeat, repeat) + np.arange(len(place))
        row = np.searchsorted(bounds, place, side="right") - 1
        start = place - self.offset[entry]
        end = start + self.length[entry]
        fits = (start >= bounds[row]) & (end <= bounds[row + 1])
        row, start, end, entry = row[fits], start[fits], end[fits], entry[fits]
        same = texts.Sequence(words).spans(start, end) == self.code[entry]
        return row[same], start[same], entry[same]


def _merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping or touching spans joined, flattened to start, end, start, end ..."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return np.column_stack([starts[new], reach[last]]).ravel()


def _search(frame: DataFrame, index: _Index, last_part: bool) -> DataFrame:
    """Add the occurrences of one part of the benchmark to what earlier parts found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, spans, items = batch.column(1), batch.column(3).to_pylist(), batch.column(4).to_pylist()
            n_words = np.zeros(len(text), np.int64)
            for first, last, data, offsets in texts.slices(text):
                words, bounds = terms(data, offsets)
                n_words[first:last] = np.diff(bounds)
                rows, starts, entries = index.occurrences(words, bounds)
                order = np.argsort(rows, kind="stable")
                rows, starts, entries = rows[order], starts[order], entries[order]
                cuts = np.flatnonzero(np.diff(rows)) + 1
                for some in np.split(np.arange(len(rows)), cuts) if len(rows) else []:
                    row, low = first + rows[some[0]], bounds[rows[some[0]]]
                    old = np.array(spans[row], np.int64)
                    begin = np.concatenate([starts[some] - low, old[0::2]])
                    end = np.concatenate([starts[some] - low + index.length[entries[some]], old[1::2]])
                    spans[row] = _merged(begin, end)
                    numbers = np.unique(index.number[entries[some]])
                    items[row] = sorted({*items[row], *(i for n in numbers for i in index.items[n])})
            kept = pa.nulls(len(text), text.type) if last_part else text
            columns = [batch.column(0), kept, pa.array(n_words), pa.array(spans, pa.list_(pa.int64())),
                       pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return frame.mapInArrow(run, frame.schema)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, carry: list[str], window: int = 13) -> DataFrame:
    """Mark the words of each document that belong to an occurrence of a benchmark window.

    Returns one row per input row: ``document`` (the columns in ``carry``),
    ``n_words``, ``n_hit``, ``spans`` (word positions hit, as start, end, start,
    end ...), ``item_ids`` (distinct, sorted as strings) and ``contaminated``:
    words were hit, and they are 5 % of the document or more.  A NULL or empty
    text has no words and is clean.  Benchmark rows without an id or text are
    ignored, repeated rows count once, and without any benchmark rows every
    document is clean.
    """
    windows = reliable_checkpoint(item_windows(benchmark, window))
    parts = max(1, ceil(windows.count() / PART_WINDOWS))
    frame = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"),
        F.col("text").cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    for part in range(parts):
        # a part holds PART_WINDOWS rows on average, whatever the benchmark's size
        rows = windows.where(F.pmod(F.xxhash64("length", "print"), F.lit(parts)) == part).collect()
        vocabulary = np.array(sorted({w for r in rows for w in r["words"]}), dtype=np.int64).astype(np.uint64)
        counts = word_counts(documents, vocabulary) if rows else {}
        frame = _search(frame, _Index(rows, counts), last_part=part == parts - 1)
    n_hit = F.expr("aggregate(spans, 0L, (n, place) -> place - n)")  # ends less starts: an alternating sum
    return (
        frame.drop("text")
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )
