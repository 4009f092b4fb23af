"""Removal of repeated word sequences with prefix-partitioned suffix trees.

A sequence of ``window`` words that also starts in an earlier document is cut
out.  Suffixes that may repeat are dealt out by a prefix of variable length,
which ends at the first word whose hash marks an end.  Suffixes with a common
beginning so meet in one group, while common first words spread over many.
Each group sorts its suffixes, which lays out its suffix tree: neighbours with
``window`` words in common hang below the same deep internal node, and that
node's earliest document keeps the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybatch.llm import copies, texts

GRAM = 6
PREFIX_END = 4  # one word in so many ends a prefix


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = texts.word_spans(data, offsets)
    return texts.word_hashes(data, starts, ends), bounds


def _leaf(window: int) -> np.dtype:
    return np.dtype([("words", ">u4", (window,)), ("code", "<u8"), ("doc", "<i8"), ("block", "<i4"), ("at", "<u4")])


def _prefixes(words: np.ndarray) -> np.ndarray:
    """A hash of each suffix's prefix: its words up to the first that ends one."""
    going, code = np.ones(len(words), bool), np.zeros(len(words), np.uint64)
    for column in words.T:
        code[going] = texts.mix(code[going] * np.uint64(31) + column[going] + np.uint64(1))
        going &= column % PREFIX_END != 0
    return code


def subtree_copies(leaves: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes share a node of ``window`` words with one of an earlier document."""
    order = np.argsort(np.ascontiguousarray(leaves["words"]).view(f"S{4 * window}").ravel(), kind="stable")
    leaves = leaves[order]
    common = np.logical_and.accumulate(leaves["words"][1:] == leaves["words"][:-1], axis=1).sum(axis=1)
    # words are compared by half their hashes, so a node also needs the same fingerprint
    head = np.append(True, (common < window) | (leaves["code"][1:] != leaves["code"][:-1]))[: len(leaves)]
    nodes = np.flatnonzero(head)
    least = np.minimum.reduceat(leaves["doc"], nodes)[np.cumsum(head) - 1] if len(leaves) else leaves["doc"]
    copied = np.zeros(len(leaves), bool)
    copied[order] = leaves["doc"] > least
    return copied


def remove_repeats(documents: DataFrame, carry: list[str], window: int = 13) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller ``doc_id``.

    Windows are judged on the texts as given.  Returns one row per input row:
    ``document`` (the columns in ``carry``), ``n_words``, ``n_removed`` and
    ``kept``, the remaining words with one space between them.  NULL and empty
    texts have no words.  Documents without an id come last; rows with the same
    id never count as earlier than each other.
    """
    measure = copies.Measure(read_words, window, min(GRAM, window), own=False)
    leaf = _leaf(window)
    blocks = copies.count_blocks(documents)
    dealt = copies.in_blocks(documents, carry, blocks)

    def grow(block: pa.Table, found: pa.Table) -> pa.Table:
        number = found.column("block")[0].as_py() if found.num_rows else None
        done, parts = copies.open_windows(block, found, measure)
        out = [(number % blocks, number, done, None)] if done else []
        for part, at in parts:
            leaves = np.empty(len(at), leaf)
            leaves["words"] = (part.values >> np.uint64(32)).astype(np.uint32)[at[:, None] + np.arange(window)]
            leaves["code"] = texts.Sequence(part.values).spans(at, at + window)
            leaves["doc"], leaves["block"], leaves["at"] = part.docs[part.row_of(at)], number, part.base + at
            for group, some in copies.by_part(_prefixes(leaves["words"].astype(np.uint32)), blocks):
                out.append((group, number, None, copies.pack(leaves[some])))
        fields = [("part", pa.int32()), ("block", pa.int32()), ("copied", pa.binary()), ("leaves", pa.binary())]
        return copies.table(out, fields)

    def compare(part: pa.Table) -> pa.Table:
        leaves = copies.unpack(part.column("leaves"), leaf)
        leaves = leaves[subtree_copies(leaves, window)]
        passed = part.filter(pc.is_valid(part.column("copied")))
        out = [(b.as_py(), c.as_py()) for b, c in zip(passed.column("block"), passed.column("copied"), strict=True)]
        for number, some in copies.by_part(leaves["block"].astype(np.uint64), blocks):
            out.append((number, copies.spans(leaves["at"][some], np.ones(len(some)))))
        return copies.table(out, [("block", pa.int32()), ("copied", pa.binary())])

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        block, _ = copies.read_block(block, copies.ORDER_ONLY)
        words, removed, kept = [], [], []
        text = block.column("text").combine_chunks()
        spans = [(data.tobytes(), *texts.word_spans(data, offsets)) for _, _, data, offsets in texts.slices(text)]
        drop = copies.covered(found, sum(len(s[1]) for s in spans), window)
        base = 0
        for data, starts, ends, bounds in spans:
            gone = drop[base : base + len(starts)]
            base += len(starts)
            words.append(np.diff(bounds))
            total = np.concatenate([[0], np.cumsum(gone)])
            removed.append(total[bounds[1:]] - total[bounds[:-1]])
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                left = low + np.flatnonzero(~gone[low:high])
                kept.append(b" ".join([data[s:e] for s, e in zip(starts[left].tolist(), ends[left].tolist(), strict=True)]))
        columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (words, removed)]
        return pa.table([block.column("document"), *columns, pa.array(kept, pa.binary()).cast(pa.string())], names=names)

    names = ["document", "n_words", "n_removed", "kept"]
    found = copies.find_runs(dealt, measure, blocks)
    leaves = dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        grow, "part int, block int, copied binary, leaves binary"
    )
    repeats = leaves.groupBy("part").applyInArrow(compare, "block int, copied binary")
    schema = texts.with_document(dealt, "n_words long, n_removed long, kept string")
    return dealt.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(cut, schema)
