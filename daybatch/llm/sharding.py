"""Sharding by balanced label propagation.

Documents with equal texts form one node; nodes are linked by the lines and the
passages that they share.  Passages end where the words say so, not at line
breaks, so a change to a text leaves those around it as they were.  Nodes start in
a shard given by the hash of the rarest line or passage that they share, so small
groups start together.  In each round every
node prefers the shard that holds most of its neighbours, its own weight left
out, and moves there as far as that shard has room; where more nodes want to come
than fit, a hash decides.  Between two shards, nodes move in one direction a round.
Rounds go on until they hardly lower the share of links between shards any more.
At the end, each shard passes on what it holds above its exact share, single
documents without links first, so the shards' row counts differ by one at most.

A shared line is one row with its weight per shard, so no pairs of documents are
formed.  Lines and passages that the same texts share, as those of near copies, are
counted and kept as one.  Only a text with more copies than a shard has rows is split into several
nodes, of which no two fit into one shard.  Texts with many copies are dealt out
first, the largest to the emptiest shard, and the others fill up what is left.
"""

from __future__ import annotations

import logging
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybatch.session import reliable_checkpoint

LEAST_GAIN = 0.01  # propagation ends when two rounds, one in each direction, lower the cut by less than this share
START_SHARE = 8  # documents of a line start together if they fill at most this fraction (1/8) of a shard
HEAVY_SHARE = 64  # nodes of more than this fraction (1/64) of a shard are placed one by one
PART_ROWS = 20_000
LINE_CHARS = 20  # shorter lines and passages say nothing about where a text comes from
PASSAGE_END = r"(?<=[aty])\s+|[.!?]+\s*"  # every few words in most languages of Latin script

logger = logging.getLogger(__name__)


def _case(column: Column, values: list) -> Column:
    """``values[column]`` for the few shard numbers there are."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), column.cast("int") + 1)


def _by_list(lists: list[list[int]], column: str) -> Column:
    """The number of the list that holds the value of ``column``, NULL if none does."""
    found = [F.when(F.col(column).isin(values), s) for s, values in enumerate(lists) if values]
    return F.coalesce(*found, F.lit(None).cast("int"))


def _by_room(column: str, room: list[int]) -> Column:
    """A shard by the hash of ``column``, each as often as its share of the room."""
    room = [max(0, n) for n in room] if max(room) > 0 else [1] * len(room)
    drawn = F.pmod(F.xxhash64(column), F.lit(sum(room)))
    ends = [sum(room[: s + 1]) for s in range(len(room))]
    return reduce(lambda rest, s: F.when(drawn < ends[s], s).otherwise(rest), reversed(range(len(room))), F.lit(0))


def _place_heavy(heavy: list, share: list[int]) -> tuple[list[list[int]], list[int]]:
    """Nodes per shard, the largest first to the shard with most room, and the room left."""
    placed, room = [[] for _ in share], list(share)
    for row in sorted(heavy, key=lambda row: (-row["weight"], row["node"])):
        s = max(range(len(room)), key=lambda s: (room[s], -s))
        placed[s].append(row["node"])
        room[s] -= row["weight"]
    return placed, room


def _loads(frame: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in frame.groupBy("shard").agg(F.sum("weight").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _this_way(shard: Column, goal: Column, shards: int, turn: int) -> Column:
    """True for one direction between any two shards; the next turn allows the other.

    Linked nodes would swap places for ever if both could move at once.  Seen as
    a ring, each shard takes from one half and gives to the other.
    """
    step = F.pmod(goal - shard, F.lit(shards)) * 2
    ahead = (step < shards) | ((step == shards) & (shard < goal))
    return ahead if turn % 2 == 0 else ~ahead


def _wishes(nodes: DataFrame, links: DataFrame, shards: int, turn: int) -> tuple[DataFrame, float]:
    """``nodes`` (node, home, weight, linked, shard) with the shard that each would move to, and the share of links now cut.

    ``links`` (line, node, weight, rows, times) has each line's nodes, and how many lines it stands for.
    """
    names = [f"s{s}" for s in range(shards)]
    held = links.join(nodes.select("node", "shard"), "node")
    here = [F.sum(F.when(F.col("shard") == s, F.col("weight")).otherwise(0)) for s in range(shards)]
    lines = held.groupBy("line").agg(F.sum("weight").alias("all"), *[c.alias(n) for c, n in zip(here, names, strict=True)])
    # each line has one vote, shared out over the shards of the node's neighbours; its own weight is taken off below
    vote = F.col("times") / (F.col("all") - F.col("weight"))
    shared = [F.sum(F.col(n) * vote).alias(n) for n in names]
    votes = links.join(lines, "line").groupBy("node").agg(F.sum(F.col("weight") * vote).alias("own"), *shared)
    elsewhere = [F.when(F.col("shard") == s, -1.0).otherwise(F.round(n, 6)) for s, n in enumerate(names)]
    best = F.greatest(*[F.struct(v.alias("votes"), F.lit(-s).alias("s")) for s, v in enumerate(elsewhere)])
    wish = nodes.join(votes, "node", "left").withColumn("best", best)
    near, every = _case(F.col("shard"), [F.col(n) for n in names]), reduce(Column.__add__, [F.col(n) for n in names])
    stay = F.round(near - F.col("own"), 6)
    goal = -F.col("best")["s"]
    goal = F.when((F.col("best")["votes"] > stay) & _this_way(F.col("shard"), goal, shards, turn), goal)
    wish = reliable_checkpoint(
        wish.select(
            "node",
            "home",
            "weight",
            "linked",
            "shard",
            F.coalesce(goal, "shard").alias("goal"),
            F.round(every - near, 6).alias("cut"),
            (every - F.col("own")).alias("links"),
        )
    )
    cut, every_link = wish.agg(F.sum("cut"), F.sum("links")).first()
    return wish, cut / every_link if cut else 0.0


def _moved(wish: DataFrame, share: list[int], heavy: int, turn: int) -> DataFrame:
    """The nodes after those moves for which there is room.

    ``share`` has the rows of each shard.  Nodes of more than ``heavy`` rows move
    one by one, as far as they fit, before the others.
    """
    shards = len(share)
    load = _loads(wish, shards)
    large = wish.where((F.col("goal") != F.col("shard")) & (F.col("weight") > heavy)).collect()
    moved: list[list[int]] = [[] for _ in share]
    for row in sorted(large, key=lambda row: (-row["weight"], row["node"])):
        if load[row["goal"]] + row["weight"] <= share[row["goal"]]:
            moved[row["goal"]].append(row["node"])
            load[row["goal"]] += row["weight"]
            load[row["shard"]] -= row["weight"]
    small = (F.col("goal") != F.col("shard")) & (F.col("weight") <= heavy)
    moves = wish.where(small).groupBy("shard", "goal").agg(F.sum("weight").alias("n")).collect()
    coming = [sum(m["n"] for m in moves if m["goal"] == s) for s in range(shards)]
    going = [sum(m["n"] for m in moves if m["shard"] == s) for s in range(shards)]
    # half of those who leave may be held up elsewhere, so only the other half makes room
    room = [max(0, m - n + g // 2) for m, n, g in zip(share, load, going, strict=True)]
    part = [min(1.0, r / c) if c else 1.0 for r, c in zip(room, coming, strict=True)]
    drawn = small & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1_000_000)) < _case(F.col("goal"), part) * 1_000_000)
    shard = F.coalesce(_by_list(moved, "node"), F.when(drawn, F.col("goal")), "shard")
    return wish.select("node", "home", "weight", "linked", shard.alias("shard"))


def _shared(pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (line, node, weight) whose line several nodes have."""
    nodes = F.count("*").over(Window.partitionBy("line"))
    return pairs.withColumn("nodes", nodes).where("nodes > 1").drop("nodes")


def _links(nodes: DataFrame) -> DataFrame:
    """Every line that several nodes have, with each of them: line, node, weight, rows, times.

    Of the lines that exactly the same nodes have, one stands for all ``times`` of
    them.  ``rows`` is the weight of its nodes together.
    """
    # most lines have one node only, so all later steps have little to move
    pairs = reliable_checkpoint(_shared(nodes.select("node", "weight", F.explode("lines").alias("line"))))
    # node numbers are hashes, so two sets of one size with the same XOR are the same
    holders = [F.count("*").alias("count"), F.sum("weight").alias("rows"), F.bit_xor("node").alias("holders")]
    lines = pairs.groupBy("line").agg(*holders)
    kept = lines.groupBy("holders", "count", "rows").agg(F.min("line").alias("line"), F.count("*").alias("times"))
    return pairs.join(kept.select("line", "rows", "times"), "line")


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1`` and a gapless slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one more), ``text_crc32``,
    ``shard`` and ``slot``, one row per input row; repeated rows get slots of
    their own.  A NULL text counts as an empty one.  Row counts of the shards
    differ by one at most; the first shards hold the rows left over.

    Two texts are linked when they have a line of ``LINE_CHARS`` characters or more
    in common, or a passage of that length, as near copies do.  Even shards come first: linked texts, and in rare cases equal ones,
    are parted where their shard has no room left.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def hashes(parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda part: F.length(part) >= LINE_CHARS), lambda part: F.xxhash64(part))

    rows = reliable_checkpoint(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("same"),
            F.array_union(hashes(F.split(text, "\n")), hashes(F.split(text, PASSAGE_END))).alias("lines"),
        )
    )
    total = rows.count()
    share = [total // shards + (s < total % shards) for s in range(shards)]
    limit = max(1, share[0])
    heavy = max(1, limit // HEAVY_SHARE)
    groups = rows.groupBy("same", "text_crc32").agg(F.count("*").alias("copies"), F.first("lines").alias("lines"))
    nodes = reliable_checkpoint(
        groups.withColumn("chunks", F.ceil(F.col("copies") / limit))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .select(
            "same",
            "text_crc32",
            "chunks",
            F.xxhash64("same", "text_crc32", "chunk").alias("node"),
            F.ceil(F.col("copies") / F.col("chunks")).alias("weight"),
            "lines",
        )
    )
    links = reliable_checkpoint(_links(nodes))
    linked = links.groupBy("node").agg(F.min(F.struct("rows", "line")).alias("rarest"), F.lit(True).alias("linked"))
    large = nodes.where(F.col("weight") > heavy).select("node", "weight").collect()
    placed, room = _place_heavy(large, share)
    # single documents without links fill the shards up at the end, so they take no room before
    home = F.coalesce(F.when(F.col("rarest")["rows"] <= max(2, limit // START_SHARE), F.col("rarest")["line"]), "node")
    labels = nodes.join(linked, "node", "left").where("linked or weight > 1").withColumn("home", home).select(
        "node",
        "home",
        "weight",
        F.coalesce("linked", F.lit(False)).alias("linked"),
        F.coalesce(_by_list(placed, "node"), _by_room("home", room)).alias("shard"),
    )
    wish, cut = _wishes(labels, links, shards, 0)
    cuts = [cut]
    while cuts[-1] > 0 and (len(cuts) < 3 or cuts[-1] < (1 - LEAST_GAIN) * cuts[-3]):
        labels = _moved(wish, share, heavy, len(cuts) - 1)
        wish, cut = _wishes(labels, links, shards, len(cuts))
        cuts.append(cut)
    logger.info("links between shards: %.2f %% at first, %.2f %% after %d rounds", 100 * cuts[0], 100 * cuts[-1], len(cuts) - 1)
    return _level(_placed(rows, nodes, wish.select("node", "home", "weight", "linked", "shard"), share, heavy), share)


def _placed(rows: DataFrame, nodes: DataFrame, labels: DataFrame, share: list[int], heavy: int) -> DataFrame:
    """Documents with the shard of their node; copies of a split text spread over its nodes by their id.

    ``rank`` says who stays in a shard that is too full, the lowest first, and
    ``part`` divides a rank so that the rows of one node, and nodes that started together, lie side by side.
    """
    split = nodes.where("chunks > 1").select("same", "text_crc32", "chunks").distinct()
    chunk = F.pmod(F.xxhash64("doc_id"), F.coalesce("chunks", F.lit(1).cast("long")))
    keyed = rows.drop("lines").join(split, ["same", "text_crc32"], "left")
    keyed = keyed.withColumn("node", F.xxhash64("same", "text_crc32", chunk.cast("long")))
    room = [n - m for n, m in zip(share, _loads(labels, len(share)), strict=True)]
    large = F.coalesce(F.col("weight") > heavy, F.lit(False))
    rank = F.when(large, -F.col("weight")).when(F.col("weight") > 1, 0).when(F.col("linked"), 1).otherwise(2)
    spread = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.ceil(F.col("weight") / PART_ROWS))
    part = F.when(large, spread).otherwise(F.pmod(F.coalesce("home", "node"), F.lit(max(1, ceil(sum(share) / PART_ROWS)))))
    return reliable_checkpoint(
        keyed.join(labels, "node", "left").select(
            "doc_id",
            "size",
            "text_crc32",
            "node",
            F.coalesce("home", "node").alias("home"),
            F.coalesce("shard", _by_room("node", room)).alias("shard"),
            rank.cast("long").alias("rank"),
            part.alias("part"),
            F.lit(1).alias("weight"),
        )
    )


def _level(placed: DataFrame, share: list[int]) -> DataFrame:
    """Number the rows of each shard and hand on those beyond its exact share."""
    shards = len(share)
    before = Window.partitionBy("shard").orderBy("rank", "part").rowsBetween(Window.unboundedPreceding, -1)
    base = placed.groupBy("shard", "rank", "part").count()
    base = base.withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("shard", "rank", "part").orderBy("home", "node", "doc_id")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1).join(base, ["shard", "rank", "part"])
    place = F.col("base") + F.col("place")

    load = _loads(placed, shards)
    over = [max(0, n - m) for n, m in zip(load, share, strict=True)]
    before_over = [sum(over[:s]) for s in range(shards)]
    number = place - _case(F.col("shard"), share) + _case(F.col("shard"), before_over)  # among all rows handed on
    to, slot, low = [], [], 0
    for s in range(shards):
        free = max(0, share[s] - load[s])
        to.append((low + free, s))
        slot.append(load[s] - low)
        low += free
    goal = reduce(lambda rest, x: F.when(F.col("number") < x[0], x[1]).otherwise(rest), reversed(to), F.lit(None).cast("int"))
    moved = F.col("place") >= _case(F.col("shard"), share)
    return (
        numbered.select("doc_id", "size", "text_crc32", "shard", place.alias("place"), number.alias("number"))
        .withColumn("goal", F.when(moved, goal))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("goal", "shard").cast("int").alias("shard"),
            F.when(moved, F.col("number") + _case(F.col("goal"), slot)).otherwise(F.col("place")).cast("long").alias("slot"),
        )
    )
