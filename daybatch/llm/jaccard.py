"""Near-duplicate documents by an exact n-gram Jaccard join with token-combination prefixes.

A document is the set of its shingles, and documents link when the sets' Jaccard
similarity reaches the threshold.

1. Every shingle learns whether other documents have it, and whether it is
   frequent.  A document can only link when enough of its shingles are shared,
   so most documents are done here.
2. The others are indexed by prefix: with shingles ordered from rare to
   frequent, similar sets have one in common among the first few.  Small sets
   extend their prefix by one and index their frequent shingles in pairs, as
   similar sets have two in common there; rare shingles are indexed alone.
3. Candidates are verified on the whole sets.  First every document meets only
   the most typical one under a few keys.  What that links forms components, and
   then only documents of different components still meet.

Equal sets count as one throughout, and no pairs are formed within a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybatch.llm import copies, texts
from daybatch.operators.graph import component_edges
from daybatch.session import reliable_checkpoint

FREQUENT_BLOCKS = 8  # a shingle that more blocks of documents have is frequent
SMALL_SET = 40
FIRST_KEYS = 4  # shingles of each kind, rare and frequent, that bring sets together in the first round
ENTRY = np.dtype([("key", "<u8"), ("id", "<i8"), ("n", "<i4"), ("group", "<i8"), ("odd", "<i4"), ("parity", "<u8", (4,))])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text of a slice, one after another, and their offsets."""
    data = texts.lower_ascii(data)
    starts, ends, bounds = texts.word_spans(data, offsets)
    words = texts.Sequence(texts.word_hashes(data, starts, ends))
    size = np.diff(bounds)
    count = np.where(size >= length, size - length + 1, np.minimum(size, 1))
    row = np.repeat(np.arange(len(size)), count)
    first = bounds[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    shingles = words.spans(first, first + np.minimum(size[row], length))
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return shingles[new], np.searchsorted(row[new], np.arange(len(size) + 1))


def _block_sets(block: pa.Table, length: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block in its fixed order with the shingle sets of all its documents."""
    block, _ = copies.read_block(block, copies.ORDER_ONLY)
    found = [shingle_sets(d, o, length) for _, _, d, o in texts.slices(block.column("text").combine_chunks())]
    return block, np.concatenate([f[0] for f in found]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f[1]) for f in found]))])


def _set_codes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(texts.mix(shingles))])
    return texts.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of a set of ``n`` with any set it links to."""
    return -(-n * percent // 100)


def _index(shared: np.ndarray, rare: int, n: int, percent: int) -> np.ndarray:
    """Keys of one document: ``shared`` has its shared shingles, the ``rare`` ones first."""
    # shingles that no other document has come first of all and use up the prefix without a key
    alone = n - len(shared)
    prefix = n - int(_needed(np.int64(n), percent)) + 1
    keys = [shared[: max(0, prefix - alone)]] if n > SMALL_SET else []
    if n * percent <= 100 * SMALL_SET:
        longer = shared[: max(0, prefix + 1 - alone)]
        single, often = longer[:rare], np.sort(longer[rare:])
        one, two = np.triu_indices(len(often), 1)
        salt = np.uint64(0x5851F42D4C957F2D)
        keys += [texts.mix(single ^ salt), texts.mix(often[one] * salt + often[two])]
    return np.concatenate(keys)


def _candidates(entries: np.ndarray, percent: int, known: bool) -> np.ndarray:
    """Pairs of ids under one key: all with the most typical one, or, with groups known, those of different groups."""
    entries = entries[np.lexsort((entries["id"], entries["n" if known else "odd"], entries["key"]))]
    head = np.append(True, entries["key"][1:] != entries["key"][:-1])[: len(entries)]
    starts = np.flatnonzero(head)
    if not known:
        at = np.flatnonzero(~head)
        centre = starts[np.cumsum(head) - 1][at]
        return np.unique(np.column_stack([entries["id"][centre], entries["id"][at]]), axis=0)
    group, shared, mixed = entries["group"], entries["n"] - entries["odd"], []
    differs = np.append(False, (group[1:] != group[:-1]) & ~head[1:])[: len(entries)]
    stops = np.append(starts[1:], len(entries))
    for low, high in zip(starts, stops, strict=True):
        if differs[low:high].any():
            for at in range(low + 1, high):
                before = low + np.searchsorted(entries["n"][low:at] * 100, entries["n"][at] * percent)
                both = entries["n"][before:at] + entries["n"][at]
                # every differing bit stands for a shingle that only one has; what no other document has differs too
                apart = np.bitwise_count(entries["parity"][before:at] ^ entries["parity"][at]).sum(axis=1, dtype=np.int32)
                apart += entries["odd"][before:at] + entries["odd"][at]
                most = np.minimum((both - apart) // 2, np.minimum(shared[before:at], shared[at]))
                other = entries["id"][before:at][(group[before:at] != group[at]) & (100 * most >= percent * (both - most))]
                mixed.append(np.column_stack([other, np.full(len(other), entries["id"][at])]))
        if len(mixed) > 10_000:
            mixed = [np.unique(np.concatenate(mixed), axis=0)]
    return np.unique(np.concatenate(mixed), axis=0) if mixed else np.empty((0, 2), np.int64)


def _links(sets: DataFrame, groups: DataFrame | None, percent: int, parts: int) -> DataFrame:
    """Verified links ``(u, v)`` between the sets' codes."""
    known = groups is not None
    source = sets.join(groups.select(F.col("u").alias("code"), F.col("v").alias("grp")), "code", "left") if known else sets.withColumn("grp", F.lit(None).cast("long"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parity = [], []
            for s, r, n in zip(*(batch.column(c).to_pylist() for c in ("shared", "rare", "n")), strict=True):
                shared = np.frombuffer(s, np.uint64)
                first = np.concatenate([shared[:r][:FIRST_KEYS], shared[r:][:FIRST_KEYS]])
                keys.append(_index(shared, r, n, percent) if known else first)
                odd_bits = np.bincount((shared & np.uint64(255)).astype(np.int64), minlength=256) & 1
                parity.append(np.packbits(odd_bits.astype(np.uint8)).view(np.uint64))
            if keys:
                row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                entries = np.empty(len(row), ENTRY)
                entries["key"], entries["n"] = np.concatenate(keys), batch.column("n").to_numpy()[row]
                # an original is made of shingles that its copies repeat; a copy also has some of its own
                common = pc.binary_length(batch.column("shared")).to_numpy() // 8
                common = common if known else common - batch.column("rare").to_numpy()
                entries["odd"] = (batch.column("n").to_numpy() - common)[row]
                entries["parity"] = np.array(parity)[row] if known else 0
                entries["id"], entries["group"] = (batch.column(c).to_numpy()[row] for c in ("code", "grp"))
                cut = copies.by_part(entries["key"], parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in cut], pa.int32()), pa.array([copies.pack(entries[s]) for _, s in cut], pa.binary())],
                    names=["part", "entries"],
                )

    def meet(part: pa.Table) -> pa.Table:
        pairs = _candidates(copies.unpack(part.column("entries"), ENTRY), percent, known)
        return pa.table({"u": pairs[:, 0], "v": pairs[:, 1]})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two, n, m in zip(*(batch.column(c) for c in ("one", "two", "n", "m")), strict=True):
                both = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in (one, two)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (n.as_py() + m.as_py() - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    source = source.select("code", "n", "shared", "rare", F.coalesce("grp", "code").alias("grp"))
    entries = source.mapInArrow(index, "part int, entries binary")
    pairs = entries.groupBy("part").applyInArrow(meet, "u long, v long").distinct()
    one = sets.select(F.col("code").alias("u"), F.col("shared").alias("one"), "n")
    two = sets.select(F.col("code").alias("v"), F.col("shared").alias("two"), F.col("n").alias("m"))
    return pairs.join(one, "u").join(two, "v").mapInArrow(verify, "u long, v long")


def near_duplicates(documents: DataFrame, carry: list[str], shingle: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose shingle sets link, directly or through others.

    Two documents link when ``100 * common >= percent * union`` of their sets of
    ``shingle``-word sequences, with A-Z in lower case; fewer words count as one
    sequence.  Returns one row per input row: ``document`` (the columns in
    ``carry``), ``doc_id``, ``n_shingles`` and ``component_id``, the least
    ``doc_id`` of the group.  A NULL text or one without words has no shingles
    and links with nothing, itself under another id included.
    """
    blocks = copies.count_blocks(documents)
    dealt = copies.in_blocks(documents, carry, blocks)

    def send(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        tokens = np.unique(_block_sets(block, shingle)[1])
        out = [(p, number, copies.pack((tokens[s] >> np.uint64(32)).astype("<u4"))) for p, s in copies.by_part(tokens, blocks)]
        return copies.table(out, [("part", pa.int32()), ("block", pa.int32()), ("tokens", pa.binary())])

    def count(part: pa.Table) -> pa.Table:
        tokens = copies.unpack(part.column("tokens"), np.dtype("<u4"))
        _, back, times = np.unique(tokens, return_inverse=True, return_counts=True)
        cuts = np.cumsum(pc.binary_length(part.column("tokens")).to_numpy() // 4)[:-1]
        levels = [(times[back] > limit) for limit in (1, FREQUENT_BLOCKS)]
        bits = [[np.packbits(x).tobytes() for x in np.split(level, cuts)] for level in levels]
        return pa.table({"block": part.column("block"), "part": part.column("part"), "elsewhere": pa.array(bits[0], pa.binary()), "often": pa.array(bits[1], pa.binary())})

    def describe(block: pa.Table, counted: pa.Table) -> pa.Table:
        block, shingles, bounds = _block_sets(block, shingle)
        tokens, back, times = np.unique(shingles, return_inverse=True, return_counts=True)
        # the order of shingles must be one for all blocks, so only the count over blocks makes one frequent
        shared, often = times > 1, np.zeros(len(tokens), bool)
        replies = {p.as_py(): (e.as_py(), o.as_py()) for p, e, o in zip(*(counted.column(c) for c in ("part", "elsewhere", "often")), strict=True)}
        for part, some in copies.by_part(tokens, blocks):
            for level, bits in zip((shared, often), replies[part], strict=True):
                level[some] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(some)).astype(bool)
        n, codes = np.diff(bounds), _set_codes(shingles, bounds)
        total = np.concatenate([[0], np.cumsum(shared[back])])
        linkable = (n > 0) & (total[bounds[1:]] - total[bounds[:-1]] >= _needed(n, percent))
        _, firsts = np.unique(codes, return_index=True)
        only = np.zeros(len(n), bool)
        only[firsts] = True  # one of the block's equal sets is enough
        sets, rare = [None] * len(n), [None] * len(n)
        for row in np.flatnonzero(linkable & only):
            own = slice(bounds[row], bounds[row + 1])
            here = shingles[own][shared[back[own]]]
            frequent = often[back[own]][shared[back[own]]]
            sets[row], rare[row] = np.concatenate([here[~frequent], here[frequent]]).tobytes(), int((~frequent).sum())
        columns = [pa.array(n, pa.int64()), pa.array(codes), pa.array(sets, pa.binary()), pa.array(rare, pa.int32())]
        return pa.table([block.column("document"), block.column("doc_id"), *columns], names=names)

    names = ["document", "doc_id", "n", "code", "shared", "rare"]
    tokens = dealt.groupBy("block").applyInArrow(send, "part int, block int, tokens binary")
    counted = tokens.groupBy("part").applyInArrow(count, "block int, part int, elsewhere binary, often binary")
    described = reliable_checkpoint(
        dealt.groupBy("block")
        .cogroup(counted.groupBy("block"))
        .applyInArrow(describe, texts.with_document(dealt, "doc_id long, n long, code long, shared binary, rare int"))
    )
    sets = described.where("shared is not null").groupBy("code").agg(
        F.first("n").alias("n"), F.max(F.struct("shared", "rare")).alias("s")
    )
    sets = reliable_checkpoint(sets.select("code", "n", "s.shared", "s.rare"))
    links = reliable_checkpoint(_links(sets, None, percent, blocks))
    more = _links(sets, component_edges(links), percent, blocks)
    groups = component_edges(links.unionByName(more)).select(F.col("u").alias("code"), F.col("v").alias("grp"))
    labelled = described.select("document", "doc_id", "n", "code").join(groups, "code", "left")
    labelled = labelled.withColumn("grp", F.coalesce("grp", "code"))
    least = labelled.where("n > 0").groupBy("grp").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "grp", "left").select(
        "document",
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
    )
