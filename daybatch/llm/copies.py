"""Finding where stretches of text repeat, without a row for every position.

Every window of ``window`` symbols picks the least hash among the shorter grams
inside it.  Equal windows pick equal hashes, so only windows under the same hash
need comparing, and neighbouring windows mostly share theirs: they form a run.

Documents are dealt into blocks of bounded size.  A block sends one record per
different run to the run's hash.  There, a run whose whole content also occurs
in an earlier document is a copy, and a run that shares its hash only with
other contents is open: some of its windows may repeat.  The blocks then send
the single windows of open runs, which an operator compares in its own way.

What repeats inside one block is settled there, so a passage that a third of
all documents share sends one record per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybatch.llm import texts

BLOCK_BYTES = 1 << 21
LAST_ID = np.iinfo(np.int64).max  # documents without an id come after all others

RUN = np.dtype([("key", "<u4"), ("code", "<u8"), ("doc", "<i8"), ("at", "<u4"), ("n", "<u4"), ("loops", "u1")])
SPAN = np.dtype([("at", "<u4"), ("n", "<u4")])
FOUND = "block int, copied binary, open binary"


@dataclass
class Symbols:
    """A slice of a block's documents as one sequence: ``bounds`` has the documents' offsets in it."""

    values: np.ndarray
    bounds: np.ndarray
    docs: np.ndarray
    base: int

    def row_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, at, side="right") - 1


Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Measure:
    """What a window is: ``read`` turns texts into symbols and offsets; ``own`` counts repeats within a document."""

    read: Reader
    window: int
    gram: int
    own: bool


#: For steps that need the rows' order but no symbols.
ORDER_ONLY = Measure(lambda data, offsets: (data[:0], offsets[:0]), 1, 1, own=False)


def read_block(block: pa.Table, measure: Measure) -> tuple[pa.Table, list[Symbols]]:
    """The block's rows in a fixed order, and their symbols slice by slice."""
    if not block.num_rows:
        return block, []
    block = block.take(pc.sort_indices(block, [("doc_id", "ascending"), ("text", "ascending")])).combine_chunks()
    ids = pc.fill_null(block.column("doc_id"), int(LAST_ID)).to_numpy()
    text = block.column("text").combine_chunks()
    out, base = [], 0
    for first, last, data, offsets in texts.slices(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text):
        values, bounds = measure.read(data, offsets)
        out.append(Symbols(values, bounds, ids[first:last], base))
        base += len(values)
    return block, out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    count, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:count], values[width - reach : width - reach + count])


def runs_of(part: Symbols, measure: Measure) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, records and rows of the runs of windows that pick the same hash."""
    window, none = measure.window, np.empty(0, np.int64)
    if len(part.values) < window:
        return none.astype(np.uint64), np.empty(0, RUN), none
    prints = texts.Sequence(part.values)
    grams = prints.windows(measure.gram)
    width = window - measure.gram + 1
    least = _sliding_min(grams, width)
    inside = np.zeros(len(least), bool)
    sizes = np.diff(part.bounds)
    for low, size in zip(part.bounds[:-1][sizes >= window], sizes[sizes >= window], strict=True):
        inside[low : low + size - window + 1] = True
    same = np.zeros(len(least), bool)  # as the window before
    same[1:] = (least[1:] == least[:-1]) & inside[1:] & inside[:-1]
    starts = np.flatnonzero(inside & ~same)
    if not len(starts):
        return none.astype(np.uint64), np.empty(0, RUN), none
    # a gram that comes or goes while the least hash stays the same occurs twice in the run
    again = np.zeros(len(least), bool)
    again[1:] = same[1:] & ((grams[width : width + len(least) - 1] == least[1:]) | (grams[: len(least) - 1] == least[1:]))
    loops = np.logical_or.reduceat(again, starts)
    last = np.flatnonzero(inside & ~np.append(same[1:], False))
    stops = last + 1
    row = part.row_of(starts)
    out = np.empty(len(starts), RUN)
    size = (stops - starts).astype(np.uint64)
    out["code"] = texts.mix(prints.spans(starts, stops + window - 1) + size)
    out["doc"], out["at"], out["n"], out["loops"] = part.docs[row], part.base + starts, size, loops
    keys = texts.mix(least[starts])
    out["key"] = keys >> np.uint64(32)
    return keys, out, row


def settle(codes: np.ndarray, docs: np.ndarray, order_in: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Which entries repeat the code of an entry of a smaller document, or, given ``rows``, of their own row."""
    copied = np.zeros(len(codes), bool)
    if len(codes):
        order = np.lexsort((order_in, docs, codes))
        code, doc = codes[order], docs[order]
        head = np.append(True, code[1:] != code[:-1])
        least = doc[np.flatnonzero(head)][np.cumsum(head) - 1]
        later = doc > least
        if rows is not None:
            row = rows[order]
            later[1:] |= ~head[1:] & (row[1:] == row[:-1])
        copied[order] = later
    return copied


def spans(at: np.ndarray, n: np.ndarray) -> bytes:
    """Places and lengths as bytes, with touching and overlapping ones joined."""
    order = np.argsort(at, kind="stable")
    at, n = at[order].astype(np.int64), n[order].astype(np.int64)
    end = np.maximum.accumulate(at + n)
    head = np.append(True, at[1:] > end[:-1])[: len(at)]
    out = np.empty(int(head.sum()), SPAN)
    if len(at):
        first = np.flatnonzero(head)
        out["at"], out["n"] = at[first], end[np.append(first[1:], len(at)) - 1] - at[first]
    return pack(out)


def pack(records: np.ndarray) -> bytes:
    """Records byte by byte of their fields, so that the many equal bytes lie together and compress."""
    return np.ascontiguousarray(records.view(np.uint8).reshape(len(records), records.itemsize).T).tobytes()


def unpack(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The records of all packed values of a column, one after another."""
    raw = [np.frombuffer(b.as_py(), np.uint8).reshape(dtype.itemsize, -1).T for b in column if b.is_valid]
    return np.concatenate([np.empty((0, dtype.itemsize), np.uint8), *raw]).view(dtype).ravel()


def by_part(keys: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    """Positions of the keys by their part."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return [(int(part[some[0]]), some) for some in np.split(order, cuts) if len(some)]


def count_blocks(documents: DataFrame) -> int:
    """Blocks of about ``BLOCK_BYTES``, and enough of them to occupy all tasks."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(size / BLOCK_BYTES))


def in_blocks(documents: DataFrame, carry: list[str], blocks: int) -> DataFrame:
    """Documents dealt evenly; ``document`` holds the columns in ``carry``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.pmod(F.xxhash64(F.col("doc_id").cast("long"), text), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"),
    )


def find_runs(dealt: DataFrame, measure: Measure, blocks: int) -> DataFrame:
    """Per block, the runs that are copies and those that are open, as ``FOUND``."""

    def send(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        found = [runs_of(part, measure) for part in read_block(block, measure)[1]]
        keys, runs = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        rows = np.repeat(np.arange(len(found)), [len(f[2]) for f in found]) << 32 | np.concatenate([f[2] for f in found])
        copied = settle(runs["code"], runs["doc"], runs["at"], rows if measure.own else None)
        out = [(number % blocks, number, None, spans(runs["at"][copied], runs["n"][copied]))]
        keys, runs = keys[~copied], runs[~copied]
        out += [(part, number, pack(runs[some]), None) for part, some in by_part(keys, blocks)]
        return table(out, [("part", pa.int32()), ("block", pa.int32()), ("runs", pa.binary()), ("copied", pa.binary())])

    def compare(part: pa.Table) -> pa.Table:
        sent = part.filter(pc.is_valid(part.column("runs")))
        runs = unpack(sent.column("runs"), RUN)
        count = pc.binary_length(sent.column("runs")).to_numpy() // RUN.itemsize
        block = np.repeat(sent.column("block").to_numpy(), count)
        copied = settle(runs["code"], runs["doc"], runs["at"])
        order = np.lexsort((runs["code"], runs["key"]))
        key, code = runs["key"][order], runs["code"][order]
        head = np.append(True, key[1:] != key[:-1])[: len(key)]
        mixed = np.zeros(len(key), bool)
        if len(key):
            differs = np.append(False, (code[1:] != code[:-1]) & ~head[1:])
            mixed[order] = np.logical_or.reduceat(differs, np.flatnonzero(head))[np.cumsum(head) - 1]
        is_open = ~copied & (mixed | (runs["loops"] > 0))
        passed = part.filter(pc.is_valid(part.column("copied")))
        out = [(b.as_py(), c.as_py(), None) for b, c in zip(passed.column("block"), passed.column("copied"), strict=True)]
        for which, place in ((copied, 1), (is_open, 2)):
            at = np.flatnonzero(which)
            for number, some in by_part(block[at].astype(np.uint64), blocks):
                row = [number, None, None]
                row[place] = plain_spans(runs["at"][at[some]], runs["n"][at[some]])
                out.append(tuple(row))
        return table(out, [("block", pa.int32()), ("copied", pa.binary()), ("open", pa.binary())])

    sent = dealt.groupBy("block").applyInArrow(send, "part int, block int, runs binary, copied binary")
    return sent.groupBy("part").applyInArrow(compare, FOUND)


def plain_spans(at: np.ndarray, n: np.ndarray) -> bytes:
    out = np.empty(len(at), SPAN)
    out["at"], out["n"] = at, n
    return pack(out)


def table(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def open_windows(block: pa.Table, found: pa.Table, measure: Measure) -> tuple[bytes, list[tuple[Symbols, np.ndarray]]]:
    """Copied spans of a block so far, and the single windows of its open runs that still need comparing."""
    copied, opened = unpack(found.column("copied"), SPAN), unpack(found.column("open"), SPAN)
    parts = read_block(block, measure)[1] if len(opened) else []
    n = opened["n"].astype(np.int64)
    at = np.sort(np.repeat(opened["at"] - np.cumsum(n) + n, n) + np.arange(n.sum()))
    each = [at[np.searchsorted(at, p.base) : np.searchsorted(at, p.base + len(p.values))] - p.base for p in parts]
    codes = [texts.Sequence(p.values).spans(a, a + measure.window) for p, a in zip(parts, each, strict=True)]
    rows = [p.row_of(a) for p, a in zip(parts, each, strict=True)]
    if parts:
        number = np.repeat(np.arange(len(parts)), [len(a) for a in each]) << 32 | np.concatenate(rows)
        docs = np.concatenate([p.docs[r] for p, r in zip(parts, rows, strict=True)])
        repeated = settle(np.concatenate(codes), docs, at, number if measure.own else None)
    else:
        repeated = np.zeros(len(at), bool)
    places = np.concatenate([copied["at"], at[repeated]])
    left = np.split(~repeated, np.cumsum([len(a) for a in each])[:-1]) if parts else []
    done = spans(places, np.concatenate([copied["n"], np.ones(int(repeated.sum()), np.uint32)]))
    return done, [(p, a[k]) for p, a, k in zip(parts, each, left, strict=True)]


def covered(found: pa.Table, size: int, window: int) -> np.ndarray:
    """Symbols of a block that lie in a copied window."""
    copied = unpack(found.column("copied"), SPAN)
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, copied["at"].astype(np.int64), 1)
    np.add.at(steps, copied["at"].astype(np.int64) + copied["n"] + window - 1, -1)
    return np.cumsum(steps[:-1]) > 0
