"""Removal of repeated byte strings by distributed prefix doubling.

A suffix is known by a name for its first bytes, and two names side by side name
a prefix of twice the length.  The first round names half a window at the
places that the texts' own content selects, and all suffixes with a name of
their own are out.  For those left, the next round doubles the length: Spark
sorts the pairs of names at offset 0 and at the offset of the second half, and
neighbours with equal pairs share the whole window.  That is past the
threshold, so the doubling ends there.

Names are fingerprints rather than ranks: only equality matters, and a name can
be had at any offset without another join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybatch.llm import copies, texts

GATHERED = 1 << 21
PAIRS = "first long, second long, doc long, block int, at long, copied binary"


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return texts.BYTE_SYMBOLS[data], offsets


def repeated_pairs(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """From pairs in order, the places whose pair also belongs to an earlier document.

    Places are gathered over many batches and then sent by block.
    """
    first = second = least = None
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        passed = batch.filter(batch.column("copied").is_valid())
        if passed.num_rows:
            yield passed.select(["block", "copied"])
        rows = batch.filter(batch.column("copied").is_null())
        if not rows.num_rows:
            continue
        one, two, doc = (rows.column(c).to_numpy() for c in ("first", "second", "doc"))
        head = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
        lowest = doc[np.flatnonzero(head)]  # each pair's documents come in order
        if (one[0], two[0]) == (first, second):
            lowest[0] = least
        first, second, least = one[-1], two[-1], lowest[-1]
        later = doc > lowest[np.cumsum(head) - 1]
        found.append((rows.column("block").to_numpy()[later], rows.column("at").to_numpy()[later]))
        if sum(len(f[0]) for f in found) > GATHERED:
            yield _by_block(found, blocks)
            found = []
    if found:
        yield _by_block(found, blocks)


def _by_block(found: list[tuple[np.ndarray, np.ndarray]], blocks: int) -> pa.RecordBatch:
    block, at = (np.concatenate(x) for x in zip(*found, strict=True))
    cut = copies.by_part(block.astype(np.uint64), blocks)
    spans = [copies.spans(at[some], np.ones(len(some))) for _, some in cut]
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in cut], pa.int32()), pa.array(spans, pa.binary())], names=["block", "copied"]
    )


def remove_repeats(documents: DataFrame, carry: list[str], window: int = 100) -> DataFrame:
    """Drop every byte covered by a ``window``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one.  Strings are judged on the texts as given, in UTF-8, and never reach
    from one document into the next.  Returns one row per input row:
    ``document`` (the columns in ``carry``), ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches removed) and ``kept``, the remaining bytes.  A NULL
    text is empty.  Documents without an id come last; rows with the same id
    never count as earlier than each other.
    """
    half = (window + 1) // 2
    measure = copies.Measure(read_bytes, window, half, own=True)
    blocks = copies.count_blocks(documents)
    dealt = copies.in_blocks(documents, carry, blocks)

    def double(block: pa.Table, found: pa.Table) -> pa.Table:
        number = found.column("block")[0].as_py()
        done, parts = copies.open_windows(block, found, measure)
        columns: list[list] = [[np.array([number])], [np.array([0])], [np.array([0])], [np.array([0])]]
        for part, at in parts:
            names = texts.Sequence(part.values)
            pair = [names.spans(at + step, at + step + half).view(np.int64) for step in (0, window - half)]
            for column, values in zip(columns, [*pair, part.docs[part.row_of(at)], part.base + at], strict=True):
                column.append(values)
        one, two, doc, at = map(np.concatenate, columns)
        copied = pa.array([done, *[None] * (len(at) - 1)], pa.binary())
        return pa.table([one, two, doc, np.full(len(at), number, np.int32), at, copied], names=PAIR_NAMES)

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        block, _ = copies.read_block(block, copies.ORDER_ONLY)
        data, offsets = texts.flat(block.column("text").combine_chunks())
        gone = copies.covered(found, len(data), window)
        total = np.concatenate([[0], np.cumsum(gone)])
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        head[starts] = gone[starts]
        stretches = np.concatenate([[0], np.cumsum(head)])
        left = offsets - total[offsets]
        kept = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone].tobytes())]
        )
        counts = [np.diff(x) for x in (offsets, total[offsets], stretches[offsets])]
        return pa.table([block.column("document"), *map(pa.array, counts), kept], names=names)

    found = copies.find_runs(dealt, measure, blocks)
    pairs = dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(double, PAIRS)
    ordered = pairs.repartition("first").sortWithinPartitions("first", "second", "doc")
    repeats = ordered.mapInArrow(lambda batches: repeated_pairs(batches, blocks), "block int, copied binary")
    names = ["document", "n_bytes", "n_removed", "n_spans", "kept"]
    schema = texts.with_document(dealt, "n_bytes long, n_removed long, n_spans long, kept binary")
    return dealt.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(cut, schema)


PAIR_NAMES = [field.split()[0] for field in PAIRS.split(", ")]
