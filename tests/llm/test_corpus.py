"""Corpus operators against plain Python versions, on small texts that the tests make up.

The rows include NULL and empty texts, texts of white space, a NULL id, a
repeated id and columns whose names clash with those of the results.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybatch.llm import decontamination, jaccard, language, packing, quality, rules, sharding, substrings, suffixes, urls

SCHEMA = "doc_id bigint, text string, lang string, n_words string, `shard.no` string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage, base = prose(40), prose(120)
    rows = []
    for i in range(60):
        text = prose(rng.randint(1, 90))
        if i % 3 == 0:
            text += "\n" + passage + "\t" + prose(5)
        if i % 5 == 0:
            words = base.split()
            words[rng.randrange(120)] = "edit"
            text = " ".join(words)
        if i % 11 == 0:
            text = base
        rows.append((i, text, "xx" if i % 2 else "yy", "other", "column"))
    rows += [(100, None, None, None, None), (101, "", "xx", None, None), (102, " \n\t ", "xx", None, None)]
    rows += [(103, "ha " * 400, "xx", None, None), (104, "x" * 3000, None, None, None), (105, "Ünï " + base.upper(), "yy", "", "")]
    return rows


@pytest.fixture(scope="module")
def texts_table(spark):
    odd = [(None, "no id here " * 9, None, None, None), (7, "a second row with id seven", "xx", None, None)]
    return spark.createDataFrame(_texts() + odd, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def unique_table(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


def test_word_repeats_match_a_plain_scan(unique_table):
    words = {r[0]: WORDS.findall(r[1] or "") for r in _texts()}
    first, want = {}, {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p : p + 13]), i)
    for i, own in words.items():
        gone = set()
        for p in range(len(own) - 12):
            if first[tuple(own[p : p + 13])] < i:
                gone.update(range(p, p + 13))
        want[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    got = {r["document"]["doc_id"]: tuple(r)[1:] for r in substrings.remove_repeats(unique_table, ["doc_id"]).collect()}
    assert got == want


def test_byte_repeats_match_a_plain_scan(unique_table):
    seen, want = set(), {}
    for i, text, *_ in sorted(_texts(), key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        spans = sum(p - 1 not in gone for p in gone)
        want[i] = (len(data), len(gone), spans, bytes(b for p, b in enumerate(data) if p not in gone))
    got = {r["document"]["doc_id"]: (*tuple(r)[1:4], bytes(r["kept"])) for r in suffixes.remove_repeats(unique_table, ["doc_id"]).collect()}
    assert got == want


def test_near_duplicates_match_all_pairs(unique_table):
    sets = {}
    for i, text, *_ in _texts():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[p : p + 5]) for p in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(unique_table, []).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 10


def test_benchmark_words_match_a_plain_search(spark, unique_table):
    rows = _texts()
    items = [(1, rows[0][1][:200]), (20, "edit"), (3, rows[1][1]), (4, None), (None, "edit"), (5, "?!"), (1, rows[0][1][:200])]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    term = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for i, text, *_ in rows:
        words, hit, ids = terms(text), set(), set()
        for item, sought in items:
            own = terms(sought) if item is not None else []
            size = min(13, len(own))
            for q in range(len(own) - size + 1 if size else 0):
                for p in range(len(words) - size + 1):
                    if words[p : p + size] == own[q : q + size]:
                        hit.update(range(p, p + size))
                        ids.add(str(item))
        want[i] = (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))
    found = decontamination.find_benchmark(unique_table, bench, ["doc_id"])
    got = {r["document"]["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in found.collect()}
    assert got == want
    assert not decontamination.find_benchmark(unique_table, bench.limit(0), ["doc_id"]).where("contaminated").count()


def test_rule_counts_match_plain_counts(unique_table):
    got = {r["document"]["doc_id"]: r for r in rules.measure(unique_table, ["doc_id"]).collect()}
    for i, text, *_ in _texts():
        words = WORDS.findall(text or "")
        windows = [tuple(words[p : p + 5]) for p in range(len(words) - 4)]
        repeated = {p + k for p, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (row["n_lines"], row["n_dup_lines"]) == (len(lines), len(lines) - len(set(lines)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_rule_order_never_changes_the_verdict(unique_table):
    measured, known = rules.measure(unique_table, ["doc_id"]), rules.default_rules()
    kept = [
        {r[0] for r in rules.cascade(measured, order).where("rejected_by is null").select("document.doc_id").collect()}
        for order in (known, known[::-1], rules.order_rules(unique_table, known))
    ]
    assert kept[0] == kept[1] == kept[2]


def test_rules_run_by_rejection_per_cost(spark):
    rows = [(i, "some words of a text that was made up " * 500 + str(i)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    dear = F.length(F.regexp_replace(F.regexp_replace("text", r"[^\p{L}]+", "-"), r"\p{L}", "")) > 0
    known = [
        rules.Rule("never", F.col("n_words") < 0),
        rules.Rule("dear", dear),
        rules.Rule("cheap", F.col("n_words") > 10),
    ]
    assert [rule.name for rule in rules.order_rules(table, known)] == ["cheap", "dear", "never"]


def test_shards_are_even_and_keep_copies_together(texts_table):
    out = sharding.assign_shards(texts_table, shards=4).collect()
    assert len(out) == texts_table.count()
    sizes = [sum(r["shard"] == s for r in out) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
    for s in range(4):
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(sizes[s]))
    texts = {(r["doc_id"], zlib.crc32((r["text"] or "").encode())): r["text"] or "" for r in texts_table.collect()}
    homes: dict[str, set] = {}
    for r in out:
        homes.setdefault(texts[r["doc_id"], r["text_crc32"]], set()).add(r["shard"])
    assert [text for text, found in homes.items() if len(found) > 1] == []


def test_many_copies_share_a_shard_if_they_fit(spark):
    # shards of 100 rows: the first three texts fit into one each, without any line that could link them; the last needs two
    sizes = {"": 90, "short": 70, "x": 20, "too many for one": 130}
    texts = [text for text, n in sizes.items() for _ in range(n)] + [f"alone {i}" for i in range(90)]
    docs = spark.createDataFrame([(i, text or None) for i, text in enumerate(texts)], "doc_id bigint, text string")
    homes: dict[str, set] = {}
    for r in sharding.assign_shards(docs, shards=4).collect():
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert {text: len(homes[text]) for text in sizes} == {"": 1, "short": 1, "x": 1, "too many for one": 2}


def test_linked_pairs_share_a_shard(spark):
    rows = [(i, f"a line that only pair {i // 2} has\nown {i}") for i in range(80)] + [(i, f"alone {i}") for i in range(80, 200)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=4).collect()
    shard = {r["doc_id"]: r["shard"] for r in out}
    assert [i for i in range(0, 80, 2) if shard[i] != shard[i + 1]] == []


def test_linked_groups_meet_in_full_shards(spark):
    # no single documents make room here
    rows = [(i, f"a line that only group {i // 5} has\nown {i}") for i in range(2000)]
    homes: dict[int, set] = {}
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=8).collect():
        homes.setdefault(r["doc_id"] // 5, set()).add(r["shard"])
    assert sum(len(found) > 1 for found in homes.values()) <= 40


def test_near_copies_without_a_common_line_share_a_shard(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abdeilnorsty", k=rng.randint(3, 9))) for _ in range(400)]
    rows = []
    for pair in range(60):
        text = rng.choices(words, k=rng.randint(60, 200))
        for copy in range(2):
            text[rng.randrange(len(text))] = f"edit{copy}"
            rows.append((2 * pair + copy, " ".join(text)))
    rows += [(i, " ".join(rng.choices(words, k=80))) for i in range(120, 600)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=4).collect()
    shard = {r["doc_id"]: r["shard"] for r in out}
    assert [i for i in range(0, 120, 2) if shard[i] != shard[i + 1]] == []


def test_one_common_passage_among_many_links_two_texts(spark):
    rows = []
    for i in range(80):
        own = [f"number {i} has words of its own in place {k}." for k in range(40)]
        rows.append((i, " ".join([*own[: i % 40], f"these words are found in pair {i // 2} alone.", *own[i % 40 :]])))
    rows += [(i, f"alone {i}") for i in range(80, 200)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=4).collect()
    shard = {r["doc_id"]: r["shard"] for r in out}
    assert [i for i in range(0, 80, 2) if shard[i] != shard[i + 1]] == []


def test_links_hold_each_set_of_nodes_once(spark):
    # node 4 shares nothing, and nodes 5 and 6 have no lines
    lines = {1: [10, 11, 12, 20], 2: [10, 11, 12, 20, 30], 3: [20, 31], 4: [32], 5: [], 6: None}
    nodes = spark.createDataFrame([(n, 10 * n, found) for n, found in lines.items()], "node bigint, weight bigint, lines array<bigint>")
    links = sharding._links(nodes).select("line", "node", "weight", "rows", "times").collect()
    assert sorted(map(tuple, links)) == [(10, 1, 10, 30, 3), (10, 2, 20, 30, 3), (20, 1, 10, 60, 1), (20, 2, 20, 60, 1), (20, 3, 30, 60, 1)]


def test_lines_of_single_nodes_are_shuffled_once(spark):
    pairs = spark.createDataFrame([(7, 1, 1), (7, 2, 1), (8, 1, 1), (9, 2, 5)], "line bigint, node bigint, weight bigint")
    shared = sharding._shared(pairs)
    assert shared._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, shared.collect())) == [(7, 1, 1), (7, 2, 1)]


def test_packing_round_trip(texts_table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = packing.pack(texts_table, path, capacity=64).collect()
    ends: dict[int, list] = {}
    for r in out:
        ends.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in ends.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    whole = packing.Tokenizer.from_file(path)
    want = sum(len(whole.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in texts_table.collect())
    assert sum(r["length"] for r in out) == want


def test_plan_uses_all_lengths():
    rng = np.random.default_rng(0)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 60), rng.integers(1, 50, 60), strict=True)}
    used: dict[int, int] = {}
    for lengths, times in packing.plan_sequences(counts, 100):
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == counts


def test_language_of_made_up_alphabets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices("abcd" if i % 2 else "wxyz", k=5)) for _ in range(30)), "ab" if i % 2 else "yz") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    network = language.train(docs.where("doc_id < 150"))
    held = language.identify(docs.where("doc_id >= 150"), network, ["lang"])
    assert held.where(F.col("document.lang") == F.col("lang_pred")).count() >= 48
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, network, []).collect()} == {("und", 0.0)}
    assert language.train(docs.limit(0)) is None


def test_rare_languages_are_learned_beside_many_copies(spark):
    rng = random.Random(5)

    def prose(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))

    rows = [(prose("abcd"), "ab")] * 3000 + [(prose("abcd"), "ab") for _ in range(3000)] + [(prose("wxyz"), "yz") for _ in range(8)]
    network = language.train(spark.createDataFrame(rows, "text string, lang string"), sample=200)
    assert network.classes == ["ab", "yz"]
    held = spark.createDataFrame([(prose("wxyz"),) for _ in range(20)], "text string")
    assert language.identify(held, network, []).where("lang_pred = 'yz'").count() >= 19


def test_quality_of_made_up_junk(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["one", "two", "three"] if i % 2 else ["##", "!!", "one"], k=40))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(3, None), (None, 1)], "doc_id bigint, quality int")
    scorer = quality.train(docs, labels)
    out = {r["document"]["doc_id"]: r["score"] for r in quality.score(docs, scorer, ["doc_id"]).collect()}
    assert all((out[i] >= 0.5) == bool(i % 2) for i in range(150, 200))
    assert 0 <= out[900] == out[901] <= 1


def test_a_repeated_labelled_id_counts_once(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(500)] + [(2, "## !!")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    counted = []
    fit = quality.Scorer.__init__
    quality.Scorer.__init__ = lambda self, vectors, pooled, known: (counted.append(len(known)), fit(self, vectors, pooled, known))[1]
    try:
        quality.train(docs, labels)
    finally:
        quality.Scorer.__init__ = fit
    assert counted == [2]


def test_captures_follow_the_list_of_their_day(spark):
    log = [("Bad.example", 10, True), ("bad.example", 20, False), ("bad.example", 30, True), ("bad.example", 35, True),
           ("sub.ok.example", 0, True), (None, 5, True)]
    entries = spark.createDataFrame(log, "host string, day int, listed boolean").withColumn("changed_at", F.timestamp_seconds("day"))
    seen = [(1, "http://www.bad.example/x", 9), (2, "http://bad.example:80/", 10), (3, "https://u@bad.example", 20),
            (4, "http://a.BAD.example./", 99), (5, "http://notbad.example/", 15), (6, "no url", 15), (7, None, 15),
            (8, "http://bad.example/", None), (9, "http://sub.ok.example/", 50), (10, "http://ok.example/", 50)]
    captures = spark.createDataFrame(seen, "page_id bigint, url string, day int").withColumn("fetched_at", F.timestamp_seconds("day"))
    out = {r["page_id"]: r["allowed"] for r in urls.judge_captures(captures, entries).collect()}
    assert {i for i, allowed in out.items() if not allowed} == {2, 4, 9} and len(out) == 10


def test_hosts_of_odd_urls(spark):
    hosts = {"http://[2001:db8::1]:80/x": "[2001:db8::1]", "https://u:p@A.example.:8/": "a.example", "http:///x": None, "mailto:a@b": None}
    table = spark.createDataFrame([(u,) for u in hosts], "url string")
    assert {r[0]: r[1] for r in table.select("url", urls.host_of(F.col("url"))).collect()} == hosts


def test_empty_tables(texts_table):
    none = texts_table.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for out in (substrings.remove_repeats(none, ["doc_id"]), suffixes.remove_repeats(none, ["doc_id"]),
                jaccard.near_duplicates(none, []), sharding.assign_shards(none), packing.pack(none, path)):
        assert out.count() == 0


def test_odd_ids(texts_table):
    total = texts_table.count()
    for out in (substrings.remove_repeats(texts_table, texts_table.columns), suffixes.remove_repeats(texts_table, texts_table.columns),
                jaccard.near_duplicates(texts_table, texts_table.columns)):
        assert out.count() == total
