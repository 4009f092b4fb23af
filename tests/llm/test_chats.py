"""Conversation windows against their rules.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daybatch.llm import chats
from daybatch.llm.queries import conversation_texts

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window string"
TRICKY = ["</turn>\n", "<turn user>\nhi</turn>\n", r"<\turn", r"<\\/turn> $1 \1", "<", "\\", "<<turn", "</turn", "a\n\n", " ", "", None, "🙂 é"]


def _rows():
    rows = []
    for c in range(12):
        n = 3 * c + 1
        for t in range(n):
            role = "system" if t == 0 and c % 3 == 0 else ("user", "assistant")[t % 2]
            rows.append((c, t, role, f"{TRICKY[(c + t) % len(TRICKY)] or ''} says {t} " + "word " * ((7 * t + c) % 40), "column"))
    rows += [(50, t, ("user", "assistant")[t % 2], TRICKY[t], None) for t in range(len(TRICKY))]
    rows += [(51, 0, "system", "be brief", None)] + [(51, t, ("assistant", "user")[t % 2], f"turn {t}", None) for t in range(1, 700)]
    rows += [(52, 0, "system", "long " * 200, None), (52, 1, "user", "short", None), (52, 2, "assistant", "long " * 900, None), (52, 3, "user", "end", None)]
    rows += [(53, None, "user", "no number", None), (53, 2, None, "no role", None), (53, 2, "a b>\n%", "odd role", None), (None, 1, "assistant", "no conversation", None)]
    return rows + [(54, 1, "assistant", "twice", None)] * 2


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5).cache()


def _in_order():
    found = defaultdict(list)
    for conv, turn, role, text, _ in sorted(_rows(), key=lambda r: (r[0] or -1, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found[conv].append((role or "", text or ""))
    return found


def test_every_turn_is_new_once_and_trained_once(turns):
    want = {}
    for conv, own in _in_order().items():
        all_turns = "".join(f"{role}\n{text}\n" for role, text in own)
        trained = "".join(text for role, text in own if role == "assistant")
        want[conv] = (len(own), hashlib.sha256(all_turns.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:5] for r in conversation_texts(turns).collect()} == want


@pytest.mark.parametrize(("budget", "history"), [(120, 40), (400, 0)])
def test_windows_keep_to_the_budget_and_repeat_what_came_before(turns, budget, history):
    parsed = chats.format_conversations(turns, budget, history).withColumn("parsed", chats.parse_turns(F.col("text")))
    windows = defaultdict(list)
    for row in parsed.orderBy("conv_id", "window").collect():
        windows[row["conv_id"]].append(row)
    for conv, own in _in_order().items():
        seen = 0
        for row in windows[conv]:
            got = [tuple(t) for t in row["parsed"]]
            repeated, new = got[: row["n_repeated"]], got[row["n_repeated"] :]
            assert len(got) == row["n_turns"] and new == own[seen : seen + len(new)]
            assert row["n_tokens"] <= budget or len(new) == 1
            if repeated and own[0][0] == "system" and repeated[0] == own[0]:
                repeated = repeated[1:]
            assert repeated == own[seen - len(repeated) : seen]
            assert sum(-(-len(t.encode()) // 3) + chats.MARK_TOKENS for _, t in repeated) <= history
            seen += len(new)
        assert seen == len(own)
    assert all(r["parsed"][0]["text"] == "be brief" for r in windows[51])
    assert any(r["n_repeated"] > 1 for r in windows[51]) == (history > 0)


def test_an_empty_table_gives_no_rows(spark):
    assert chats.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
