"""Phrases against a plain count, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybatch.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n string, phrase string"


def _rows():
    rng = random.Random(9)
    common = ["New York City", "by and large", "état d'urgence", "one two three four", "ha ha", "日本 語"]
    words = [f"w{i}" for i in range(25)]
    rows = []
    for i in range(160):
        parts = [rng.choice(common) if rng.random() < 0.35 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n"]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "fr", None, "und"]), "column", None))
    return rows + [(500, None, "en", None, None), (501, "", "xx", None, None), (None, "ha " * 3000, "fr", None, None)] + rows[:3]


def _plain(rows, threshold, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i : i + n]) for i in range(len(own) - n + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        covered = set()
        for p, a in known.items():
            for n in range(2, len(p)):
                covered |= {q for q in (p[i : i + n] for i in range(len(p) - n + 1)) if 100 * a >= 80 * f[q]}
        scored = []
        for p, a in known.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("threshold", "longest", "top"), [(30, 4, 2000), (5, 3, 12)])
def test_phrases_match_a_plain_count(spark, threshold, longest, top):
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in phrases.collocations(table, threshold, longest, top=top).collect())
    assert got == _plain(rows, threshold, longest, top) and got


def test_a_summary_keeps_every_frequent_sequence():
    rng = np.random.default_rng(3)
    often = np.repeat(np.arange(2000, dtype=np.uint64), 30)
    seldom = rng.integers(10_000, 2**40, 400_000).astype(np.uint64)
    grams = rng.permutation(np.concatenate([often, seldom]))
    kept = phrases.survivors(grams, np.ones(len(grams), np.int64), 30)
    assert set(range(2000)) <= set(kept.tolist()) and len(kept) <= len(grams) // 30 + 1


def test_an_empty_table_gives_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
