"""Vectorised text helpers for tasks: slices of whole texts, word spans, and rolling hashes.

Texts reach Python as Arrow string columns.  They are worked on as flat byte
arrays with document offsets, in slices of bounded size that never cut a
document, so memory follows the longest text and not the batch.

A sequence of symbols is fingerprinted by a polynomial over 64-bit integers.
With prefix sums ``P`` and an odd base ``c``, the symbols ``[s, e)`` have the
fingerprint ``(P[e] - P[s]) * c**-s``, which depends on the symbols alone and
costs the same for any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 21
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    out = values ^ (values >> np.uint64(32))
    out *= _MIX
    out ^= out >> np.uint64(29)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def _power_table(base: int, length: int) -> np.ndarray:
    """``base**0 .. base**(length-1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base % 2**64, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:length]


class Sequence:
    """Fingerprints of any stretch of a symbol sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._inverse = _power_table(pow(_BASE, -1, 2**64), self.size + 1)
        self._prefix = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(symbols * _power_table(_BASE, self.size), out=self._prefix[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` symbols from every position on."""
        count = max(0, self.size - length + 1)
        return mix((self._prefix[length : length + count] - self._prefix[:count]) * self._inverse[:count])


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as its UTF-8 bytes and ``rows + 1`` offsets; NULL is empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(filled):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = filled.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole rows ``[first, last)`` of about ``limit`` bytes: (first, last, bytes, offsets)."""
    data, offsets = flat(texts)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_table(inside: Callable[[int], bool]) -> np.ndarray:
    return np.array([inside(b) for b in range(256)])


#: Bytes of words: everything but space, tab and the line and page breaks.
WORD_BYTES = byte_table(lambda b: b not in SPACE_BYTES)


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, ...]:
    """Start and end byte of every word, and the ``rows + 1`` offsets of documents in words."""
    inside = table[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return Sequence(BYTE_SYMBOLS[data]).spans(starts, ends)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def with_document(source: DataFrame, fields: str) -> StructType:
    """Schema of the input's ``document`` followed by further fields, whatever characters its columns' names have."""
    return StructType([source.schema["document"], *StructType.fromDDL(fields).fields])


def annotate(
    documents: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], result: StructType, carry: list[str]
) -> DataFrame:
    """Add columns that follow from each whole text alone, without moving rows.

    The columns in ``carry`` travel inside the struct ``document``, so no column
    name of the input can clash with those of ``result``.
    """
    source = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"), F.col("text").cast("string").alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *compute(batch.column(1))], names=["document", *result.names]
            )

    return source.mapInArrow(run, StructType([StructField("document", source.schema["document"].dataType), *result]))
