"""The stages of the corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, `a.b` string, n_chars bigint"


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", _prose("item", 30))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", len(t or "")) for i, t in texts.items()], SCHEMA)


def _texts(docs):
    assert docs.columns == ["doc_id", "text", "a.b", "n_chars"]
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_quality_stage_drops_junk_and_keeps_all_without_labels(spark, folder, tmp_path):
    texts = {i: _prose(i, 40) if i % 2 else "## !! " * 40 for i in range(200)}
    assert set(_texts(pipeline.keep_good_quality(spark, _docs(spark, texts), folder))) == {i for i in texts if i % 2}
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert len(_texts(pipeline.keep_good_quality(spark, _docs(spark, texts), str(tmp_path)))) == 200


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark, folder):
    base = _prose("base", 100)
    texts = {1: base, 2: base + " tail", 3: base, 4: _prose("other", 100), 5: None, 6: None}
    assert set(_texts(pipeline.keep_one_of_near_duplicates(spark, _docs(spark, texts), folder))) == {1, 4, 5, 6}


def test_repeat_stage_cuts_later_copies_only(spark, folder):
    shared = _prose("shared", 40)
    texts = {1: "é " + shared + " one", 2: "two " + shared + " é", 3: None}
    out = _texts(pipeline.cut_repeated_strings(spark, _docs(spark, texts), folder))
    assert out == {1: texts[1], 2: "twoé", 3: ""} or (out[1] == texts[1] and shared not in out[2] and out[2].endswith("é") and out[3] == "")


def test_benchmark_stage_drops_contaminated_documents(spark, folder):
    texts = {1: _prose(1, 20) + " " + _prose("item", 30), 2: _prose(2, 50), 3: None}
    assert set(_texts(pipeline.drop_benchmark_copies(spark, _docs(spark, texts), folder))) == {2, 3}


def test_packing_stage_places_every_document(spark, folder):
    out = pipeline.pack_sequences(spark, _docs(spark, {1: _prose(1, 3000), 2: "", 3: None}), folder).collect()
    assert {r["doc_id"] for r in out} == {1, 2, 3} and all(r["offset"] + r["length"] <= 2048 for r in out)
