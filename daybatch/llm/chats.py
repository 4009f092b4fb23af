"""Conversations as training texts: windows of whole turns within a token budget.

Prefix sums of the turns' tokens decide where windows begin, so every turn is new
in exactly one window.  A later window starts with the conversation's system turn
and repeats some of the turns just before it.  Repeated turns are context only:
the loss covers the new assistant turns.

A turn is written between marks.  Where a text itself has a mark, a backslash goes
into it, and one more for each that is there already, which can be undone exactly.

Long conversations are worked on in stretches of turns, so no task holds a whole
one.  History doesn't reach back over the start of a stretch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM, ASSISTANT = "system", "assistant"
STRETCH = 256  # turns
MARK_TOKENS = 4  # a turn's marks, its role included
END = "</turn>\n"


def escape(text: Column) -> Column:
    """The text without any mark in it."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def estimate_tokens(text: Column) -> Column:
    """One token for each three bytes begun, which is more than most tokenizers need for prose."""
    return F.ceil(F.octet_length(text) / 3)


def _sums(items: Column, size: Callable[[Column], Column]) -> Column:
    """Running sums with a 0 in front: entry ``i`` has the size of the first ``i`` items."""
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(items, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + size(x))))


def _stretches(turns: DataFrame, tokens: Callable[[Column], Column]) -> DataFrame:
    """Rows ``(conv_id, block, part, turns)`` with up to ``STRETCH`` turns in order, already formatted."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    block = F.greatest(F.floor(F.coalesce(F.col("turn").cast("long"), F.lit(0)) / STRETCH), F.lit(0))
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    # a role is written as in a URL, so none can break the marks
    opened = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))
    return (
        turns.select("conv_id", block.alias("block"), "turn", role.alias("role"), text.alias("text"))
        .withColumn("at", F.row_number().over(order))
        .select(
            "conv_id",
            "block",
            F.floor((F.col("at") - 1) / STRETCH).alias("part"),
            F.struct(
                "at",
                "role",
                opened.alias("open"),
                escape(F.col("text")).alias("body"),
                (tokens(F.col("text")) + MARK_TOKENS).cast("long").alias("tokens"),
            ).alias("item"),
        )
        .groupBy("conv_id", "block", "part")
        .agg(F.sort_array(F.collect_list("item")).alias("turns"))
    )


def _windows(stretch: DataFrame, budget: int, history: int) -> DataFrame:
    """One row per window: ``items`` has its turns, the first ``n_repeated`` of them not new.

    ``stretch`` has ``turns`` and ``system``, a turn to retain or NULL.
    """
    # a stretch that begins with its own system turn counts that one among the new turns of its first window
    own = F.col("first") & F.col("system").isNotNull()
    kept = F.coalesce(F.col("system.tokens"), F.lit(0).cast("long"))
    ends = F.col("ends")

    def begin(starts: Column, i: Column) -> Column:
        last = F.element_at(starts, -1)
        room = F.lit(budget) - F.when(own & (last == 0), 0).otherwise(kept)
        over = F.get(ends, i) - F.get(ends, last) > room
        return F.when(over & (i - 1 > last), F.concat(starts, F.array(i - 1))).otherwise(starts)

    turns = F.size("turns")
    cut = stretch.withColumn("ends", _sums(F.col("turns"), lambda t: t["tokens"]))
    cut = cut.withColumn("starts", F.aggregate(F.sequence(F.lit(1), turns), F.array(F.lit(0)), begin))
    cut = cut.select("*", F.posexplode("starts").alias("number", "low"))
    cut = cut.withColumn("high", F.coalesce(F.get("starts", F.col("number") + 1), turns))
    alone = own & (F.col("low") == 0)
    free = F.lit(budget) - F.when(alone, 0).otherwise(kept) - (F.get(ends, F.col("high")) - F.get(ends, F.col("low")))
    # the first turn whose distance to the window is within the history and the room that is left
    earlier = F.when(F.col("low") > 0, F.sequence(F.when(own, 1).otherwise(0), F.col("low"))).otherwise(F.array(F.lit(0)))
    near = F.filter(earlier, lambda j: F.get(ends, F.col("low")) - F.get(ends, j) <= F.least(F.lit(history), F.greatest(free, F.lit(0))))
    cut = cut.withColumn("back", F.coalesce(F.get(near, F.lit(0)), F.col("low")))
    retained = F.when(F.col("system").isNotNull() & ~alone, F.array("system")).otherwise(F.slice("turns", 1, 0))
    items = F.concat(retained, F.slice("turns", F.col("back") + 1, F.col("high") - F.col("back")))
    return cut.select("conv_id", "block", "part", "number", items.alias("items"), (F.size(retained) + F.col("low") - F.col("back")).alias("n_repeated"))


def format_conversations(
    turns: DataFrame, budget: int = 1024, history: int = 256, tokens: Callable[[Column], Column] = estimate_tokens
) -> DataFrame:
    """Write conversations, given as rows ``(conv_id, turn, role, text)``, as windows of up to ``budget`` tokens.

    Returns one row per window: ``conv_id``, ``window`` (sorts a conversation's
    windows), ``text``, ``n_turns``, ``n_repeated`` (how many turns at the start
    are not new), ``n_tokens``, and ``loss``, the stretches of the text that a
    model is trained on, as ``start`` and ``length`` in code points.

    The system turn is repeated where it is the conversation's first turn and
    takes no more than a quarter of the budget; ``history`` limits the tokens of
    other repeated turns.  A turn that is over the budget by itself is kept whole
    in a window of its own.  ``tokens`` counts the tokens of a text.

    Turns with the same number, repeated rows included, follow one another by
    role and text.  A NULL turn number comes first; NULL roles and texts count as
    empty, and rows without a ``conv_id`` as one conversation.
    """
    if not 0 <= history <= budget:
        raise ValueError("history must lie between 0 and the budget")
    stretches = _stretches(turns, tokens)
    head = F.get("turns", F.lit(0))
    system = F.when((head["role"] == SYSTEM) & (head["tokens"] <= budget // 4), head)
    is_first = (F.col("block") == 0) & (F.col("part") == 0)
    first = stretches.where(is_first).withColumn("system", system)
    later, known = stretches.where(~is_first).alias("l"), first.where("system is not null").select("conv_id", "system").alias("k")
    later = later.join(known, F.col("l.conv_id").eqNullSafe(F.col("k.conv_id")), "left").select("l.*", "k.system")
    both = first.withColumn("first", F.lit(True)).unionByName(later.withColumn("first", F.lit(False)))

    windows = _windows(both, budget, history)
    size = _sums(F.col("items"), lambda t: F.length(t["open"]) + F.length(t["body"]) + len(END))
    places = F.transform(
        "items",
        lambda t, i: F.struct(
            (F.get("sizes", i) + F.length(t["open"])).cast("int").alias("start"),
            F.length(t["body"]).alias("length"),
            ((i >= F.col("n_repeated")) & (t["role"] == ASSISTANT)).alias("new"),
        ),
    )
    loss = F.transform(F.filter(places, lambda p: p["new"]), lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
    return windows.withColumn("sizes", size).select(
        "conv_id",
        F.struct("block", "part", "number").alias("window"),
        F.array_join(F.transform("items", lambda t: F.concat(t["open"], t["body"], F.lit(END))), "").alias("text"),
        F.size("items").alias("n_turns"),
        "n_repeated",
        F.aggregate("items", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"),
        loss.alias("loss"),
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    pieces = F.split(text, END)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"^<turn ([^>\n]*)>", 1)).alias("role"),
            unescape(F.substring(p, F.locate("\n", p) + 1, F.length(p))).alias("text"),
        ),
    )


def trained_text(text: Column, loss: Column) -> Column:
    """What the loss covers of a formatted text, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"]))), "")
