"""Quality rules as a short-circuit cascade of built-in expressions.

A rule names a condition under which a text is rejected.  On a sample, the
cascade times each rule and measures which share of rows it rejects.  Rules then
run in the order of rejection per cost, and a row that one rule rejects is not
looked at by the next.  The order never changes a verdict, only the work.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybatch.session import reliable_checkpoint

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a text to drop; it may use ``text`` and the counts of ``measure``."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules for running text in any language with spaces between words."""
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") > 0.25 * F.col("n_words")),
        Rule("word length", ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
        Rule("repeated lines", F.col("n_dup_lines") > 0.4 * F.col("n_lines")),
        Rule("capitals", capitals > 0.6 * letters),
        Rule("few letters", letters < 0.5 * F.col("word_chars")),
    ]


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is evaluated once, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of five that occur twice or more, from the words' hashes."""
    windows = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
    )

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda e, i: (F.coalesce(F.get(ordered, i - 1)["h"] == e["h"], F.lit(False)))
            | (F.coalesce(F.get(ordered, i + 1)["h"] == e["h"], F.lit(False))),
        )
        return _bind(F.sort_array(F.transform(twice, lambda e: e["p"])), covered)

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        # few texts repeat a window, so only those pay for the sort
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_bind(placed, repeats))

    return _bind(windows, count)


def measure(documents: DataFrame, carry: list[str]) -> DataFrame:
    """Counts that rules build on, one row per input row, next to ``document`` (the columns in ``carry``) and ``text``.

    ``n_words`` counts runs of anything but ASCII white space and ``word_chars``
    their code points; ``n_symbols`` the characters out of ``#*$%&|<>``;
    ``n_lines`` the lines with a word and ``n_dup_lines`` those of them that
    equal an earlier line; ``n_repeat_words`` the words inside five-word windows
    that occur twice or more in the text.  A NULL text counts as empty, and an
    empty text has zeros.
    """
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document")
    return (
        documents.select(carried, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .select("document", "text", words.alias("words"), lines.alias("lines"))
        .select(
            "document",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _bind(F.transform("words", lambda w: F.xxhash64(w)), _repeated_words).cast("long").alias("n_repeat_words"),
        )
    )


def _seconds(rows: DataFrame, value: Column, repeats: int) -> float:
    """The shorter of two runs that compute ``value`` ``repeats`` times for each row."""
    times = []
    again = rows.withColumn("again", F.explode(F.array_repeat(F.lit(0), repeats)))
    for _ in range(2):
        began = time.perf_counter()
        again.agg(F.count(F.when(value, 1))).first()
        times.append(time.perf_counter() - began)
    return min(times)


def order_rules(documents: DataFrame, rules: list[Rule], sample: int = 2000, repeats: int = 5) -> list[Rule]:
    """The rules by rejected share per second, most first, as about ``sample`` of the ``documents`` show them.

    Each rule runs ``repeats`` times for every row of one job, and the time of the
    same job without a rule is taken off, so that starting a job doesn't count.
    Differences below a millisecond are noise and count as one.
    """
    fraction = min(1.0, sample / max(documents.count(), 1))
    some = reliable_checkpoint(measure(documents.sample(fraction, seed=1), []).drop("document"))
    shares = some.agg(
        F.count("*").alias("n"), *[F.count(F.when(rule.rejects, 1)).alias(f"r{i}") for i, rule in enumerate(rules)]
    ).first()
    # the text is read in the empty run too
    idle = _seconds(some, F.col("text").isNull(), repeats)
    gain = {}
    for i, rule in enumerate(rules):
        # a rule that rejects nothing comes last whatever it costs
        cost = max(_seconds(some, rule.rejects, repeats) - idle, 0.001) if shares[f"r{i}"] else 1.0
        gain[rule.name] = shares[f"r{i}"] / max(shares["n"], 1) / cost
    return sorted(rules, key=lambda rule: -gain[rule.name])


def cascade(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule, in the given order, that rejects the text, else NULL.

    The conditions form one CASE expression, so evaluation stops at the first
    rule that holds.  Without rules no text is rejected.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return measured.withColumn("rejected_by", verdict)
