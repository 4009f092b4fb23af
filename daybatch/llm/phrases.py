"""Phrases whose words occur together more often than their parts would suggest.

Frequent word sequences are found in two passes over their occurrences:

1. Documents are dealt into blocks, and each block counts its own sequences of up
   to ``longest`` words.  The counts are dealt out by hash.  Within a partition
   they are merged into a Misra-Gries summary, which has more counters than the
   partition's occurrences divided by the threshold.  A sequence that reaches the
   threshold therefore always keeps a counter, whatever the order of merging.
2. The survivors are counted exactly over all blocks' counts of the partition.

One block that has a survivor is asked for its words.  From there on the work is
on frequent phrases alone: joins look up the counts of a phrase's parts and find
the longer phrases around it.

A sequence that a third of all documents have is one count per block.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybatch.llm import copies, texts
from daybatch.session import reliable_checkpoint

BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"  # no phrase reaches over one of these
BLOCK_BYTES = 1 << 22  # of text; a partition of counts has what about as much text sends
NO_LANGUAGE = "und"
SLICES = 64

BREAK_BYTES = texts.byte_table(lambda b: b in BREAKS)
PHRASE_BYTES = texts.byte_table(lambda b: b not in BREAKS and b not in b"\x20\x09")
#: A sequence's hash without its last byte, and how often it occurs.
COUNT = np.dtype([("gram", "u1", (7,)), ("n", "<u4")])


@dataclass
class Sequences:
    """All word sequences of a slice of texts: hash, length in words and number of the first word."""

    hashes: np.ndarray
    length: np.ndarray
    first: np.ndarray
    words: tuple[np.ndarray, np.ndarray]
    row: np.ndarray
    rows: int
    data: np.ndarray

    def text(self, i: int) -> str:
        starts, ends = self.words
        own = slice(self.first[i], self.first[i] + self.length[i])
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(starts[own], ends[own], strict=True)).decode()


def _sequences(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, longest: int) -> Sequences:
    data = texts.lower_ascii(data)
    starts, ends, bounds = texts.word_spans(data, offsets, PHRASE_BYTES)
    words = texts.Sequence(texts.word_hashes(data, starts, ends))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    piece = np.cumsum(BREAK_BYTES[data])[starts] + row
    hashes, first = [], []
    for n in range(1, longest + 1):
        at = np.flatnonzero(piece[n - 1 :] == piece[: max(0, len(piece) - n + 1)])
        hashes.append(texts.mix(words.spans(at, at + n) + languages[row[at]] * np.uint64(2 * n + 1)))
        first.append(at)
    length = np.repeat(np.arange(1, longest + 1), [len(f) for f in first])
    return Sequences(np.concatenate(hashes), length, np.concatenate(first), (starts, ends), row, len(offsets) - 1, data)


def _read(block: pa.Table, longest: int) -> tuple[pa.Array, list[Sequences]]:
    """The languages of a block's rows, and its word sequences slice by slice."""
    block = block.combine_chunks()
    language = block.column("lang").combine_chunks()
    names, bounds = texts.flat(language)
    codes = texts.word_hashes(names, bounds[:-1], bounds[1:])
    parts = texts.slices(block.column("text").combine_chunks())
    return language, [_sequences(data, offsets, codes[low:high], longest) for low, high, data, offsets in parts]


def survivors(grams: np.ndarray, counts: np.ndarray, threshold: int) -> np.ndarray:
    """Sorted sequences that a Misra-Gries summary of all counts holds: every one of ``threshold`` or more, and others.

    With ``k`` counters and a mass of ``m``, a count loses at most ``m / (k + 1)``.
    """
    capacity = int(counts.sum()) // threshold + 1
    kept, held = grams[:0], np.empty(0, np.int64)
    step = max(capacity, 1 << 16)
    for low in range(0, len(grams), step):
        kept, back = np.unique(np.concatenate([kept, grams[low : low + step]]), return_inverse=True)
        merged = np.zeros(len(kept), np.int64)
        np.add.at(merged, back, np.concatenate([held, counts[low : low + step]]))
        held = merged
        if len(kept) > capacity:
            loss = np.partition(held, -capacity - 1)[-capacity - 1]
            kept, held = kept[held > loss], held[held > loss] - loss
    return kept


def frequent_sequences(documents: DataFrame, threshold: int, longest: int) -> DataFrame:
    """Rows ``(lang, phrase, length, count)`` of all word sequences that occur ``threshold`` times or more.

    Rows without a phrase have a length of 0 and count the words of a language in one block.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(size / BLOCK_BYTES))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        text.alias("text"),
    )

    def count(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        hashes, n = np.unique(np.concatenate([s.hashes for s in _read(block, longest)[1]]), return_counts=True)
        records = np.empty(len(hashes), COUNT)
        records["gram"], records["n"] = hashes.view(np.uint8).reshape(-1, 8)[:, 1:], n
        sent = [(part, number, copies.pack(records[some])) for part, some in copies.by_part(hashes, blocks)]
        return copies.table(sent, [("part", pa.int32()), ("block", pa.int32()), ("counts", pa.binary())])

    fields = [("block", pa.int32()), ("grams", pa.binary()), ("totals", pa.binary())]

    def select(part: pa.Table) -> pa.Table:
        records = copies.unpack(part.column("counts"), COUNT)
        grams = np.zeros((len(records), 8), np.uint8)
        grams[:, :7] = records["gram"]
        grams, n = grams.view(np.uint64).ravel(), records["n"].astype(np.int64)
        block = np.repeat(part.column("block").to_numpy(), pc.binary_length(part.column("counts")).to_numpy() // COUNT.itemsize)
        kept = survivors(grams, n, threshold)
        if not len(kept):
            return copies.table([], fields)
        place = np.minimum(np.searchsorted(kept, grams), len(kept) - 1)
        found = np.flatnonzero(kept[place] == grams)
        total = np.zeros(len(kept), np.int64)
        np.add.at(total, place[found], n[found])
        # any block that has the sequence can name it; a hash picks one, so that the work is even
        found = found[np.argsort(texts.mix(grams[found] + block[found].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
        witness = np.zeros(len(kept), np.int64)
        witness[place[found]] = block[found]
        often = np.flatnonzero(total >= threshold)
        asked = [
            (number, kept[often[some]].tobytes(), total[often[some]].tobytes())
            for number, some in copies.by_part(witness[often].astype(np.uint64), blocks)
        ]
        return copies.table(asked, fields)

    def name(block: pa.Table, asked: pa.Table) -> pa.Table:
        language, parts = _read(block, longest)
        grams, totals = (
            np.frombuffer(b"".join(v.as_py() for v in asked.column(c)), t) for c, t in (("grams", np.uint64), ("totals", np.int64))
        )
        order = np.argsort(grams)
        grams, totals = grams[order], totals[order]
        open_, out, low = np.ones(len(grams), bool), [], 0
        words: Counter[str] = Counter()
        for part in parts:
            rows = np.bincount(part.row)
            for row in np.flatnonzero(rows):
                words[language[low + int(row)].as_py()] += int(rows[row])
            if len(grams):
                short = part.hashes >> np.uint64(8)
                place = np.minimum(np.searchsorted(grams, short), len(grams) - 1)
                at = np.flatnonzero((grams[place] == short) & open_[place])
                which, first = np.unique(place[at], return_index=True)
                open_[which] = False
                for i, j in zip(which, at[first], strict=True):
                    own = language[low + int(part.row[part.first[j]])].as_py()
                    out.append((own, part.text(j), int(part.length[j]), int(totals[i])))
            low += part.rows
        out += [(own, None, 0, n) for own, n in words.items()]
        return copies.table(out, [("lang", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("count", pa.int64())])

    counted = dealt.groupBy("block").applyInArrow(count, "part int, block int, counts binary")
    asked = counted.groupBy("part").applyInArrow(select, "block int, grams binary, totals binary")
    named = dealt.groupBy("block").cogroup(asked.groupBy("block"))
    return named.applyInArrow(name, "lang string, phrase string, length int, count long")


def collocations(
    documents: DataFrame, threshold: int = 30, longest: int = 4, covered_percent: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words occur together than apart.

    A phrase has 2 to ``longest`` words, A-Z in lower case, and occurs at least
    ``threshold`` times (``a``).  Cut in two, its parts occur ``l`` and ``r`` times
    in all; ``score`` is two million times ``a / (l + r)``, rounded down, at the cut
    where that is least, the earliest of several.  A phrase is left out where a
    longer one contains it and occurs ``covered_percent`` of its times or more.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.  Repeated rows count each time, a NULL
    text has no words, and a NULL language is ``und``.
    """
    found = reliable_checkpoint(frequent_sequences(documents, threshold, longest))
    totals = found.where("length = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    known = found.where("length > 0")
    words = F.split("phrase", " ")

    def words_of(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    cuts = known.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", words_of(1, F.col("k")).alias("head"), words_of(F.col("k") + 1, F.col("length")).alias("tail"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    exact = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", exact)
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    sizes = F.sequence(F.lit(2), F.col("length") - 1)
    inner = F.flatten(F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.col("length") - n + 1), lambda i: words_of(i, n))))
    inside = known.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("count").cast("decimal(19,0)").alias("whole"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    covered = F.coalesce(100 * F.col("whole") >= covered_percent * F.col("a").cast("decimal(19,0)"), F.lit(False))

    order = (F.desc("score"), F.desc("a"), "phrase")
    # the best of each slice come first, so no task ranks all phrases of a language
    near = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    best = scored.join(inside, ["lang", "phrase"], "left").where(~covered).withColumn("rank", F.row_number().over(near))
    ranked = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
