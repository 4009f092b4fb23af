"""Fill-in-the-middle texts against a plain version, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybatch.llm import infill

TEXTS = [
    "one line", "a\nb\nc\n", "\n", "\n\n\nx", "é\nüü\n日本語\n🙂 tail", "<P> is a mark", "< P>\nS>\n<", "", None,
    "x" * 5000 + "\n" + "ñ\n" * 3000, "end\r\nof\r\nline\r\n", "🙂🙂\n🙂",
]


def expected(doc_id, text, unit, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return (text, "plain", len(units), None, None)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    psm, spm = f"<P>{prefix}<S>{suffix}<M>{middle}", f"<S>{suffix}<P>{prefix}<M>{middle}"
    form = "spm" if h[3] % 100 < suffix_first else "psm"
    return (spm if form == "spm" else psm, form, len(units), len(prefix), len(middle))


@pytest.mark.parametrize(("unit", "percent", "suffix_first"), [("line", 100, 50), ("character", 70, 20)])
def test_texts_are_cut_and_joined_as_the_id_says(spark, unit, percent, suffix_first):
    rows = [(i, t, "column") for i, t in enumerate(TEXTS * 12)] + [(None, "no\nid\n", None), (3, "twice\nthe id", None)] * 2
    table = spark.createDataFrame(rows, "doc_id bigint, text string, form string").repartition(3)
    moved = infill.fill_in_middle(table, ["doc_id", "form"], 7, unit, percent, suffix_first).withColumn(
        "original", infill.restore(F.col("text"), F.col("form"))
    )
    got = sorted((repr((r[0]["doc_id"], *tuple(r)[1:])) for r in moved.collect()))
    assert got == sorted(repr((i, *expected(i, t, unit, percent, suffix_first), t or "")) for i, t, _ in rows)


def test_places_convert_both_ways():
    text = "aé日🙂b\n🙂🙂c" * 50
    data = np.frombuffer(text.encode(), np.uint8)
    index = infill.Multibyte(data)
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:c].encode()) for c in chars])
    assert (index.to_bytes(chars) == places).all() and (index.to_chars(places) == chars).all()
    assert len(infill.Multibyte(np.frombuffer(b"plain", np.uint8)).at) == 0


def test_an_empty_table_gives_no_rows(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"), ["doc_id"]).count() == 0
