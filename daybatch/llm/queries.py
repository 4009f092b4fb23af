"""Corpus jobs over a folder of text tables, each a function ``(spark, data_dir) -> DataFrame``.

They run the operators of this package over all ``documents`` and return one
digest row per document (or piece).  A quarter of the documents, those whose
id's CRC-32 leaves 2 when divided by 4, is held out: models never learn from
its labels, so it shows how well they do on new texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.llm import chats, decontamination, infill, jaccard, language, packing, phrases, quality, rules, sharding, substrings, suffixes

GOOD_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models don't learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents with a known one."""
    documents = read_table(spark, data_dir, "documents")
    network = language.train(documents.where(~held_out(F.col("doc_id"))))
    found = language.identify(documents, network, ["doc_id"])
    return found.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts that keep linked texts together."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    Texts of under ten words, or with over a fifth of their words in repeated
    five-word windows, fail before the cascade.
    """
    documents = read_table(spark, data_dir, "documents")
    ranked = rules.order_rules(documents, rules.default_rules())
    judged = rules.cascade(rules.measure(documents, ["doc_id"]), ranked)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("rejected_by").isNull()).alias("kept"),
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word sequences that an earlier document has."""
    cut = substrings.remove_repeats(read_table(spark, data_dir, "documents"), ["doc_id"], window=13)
    return cut.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that occur earlier in the corpus."""
    cut = suffixes.remove_repeats(read_table(spark, data_dir, "documents"), ["doc_id"], window=100)
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stems from the benchmark, and from which items."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_benchmark(documents, benchmark, ["doc_id"], window=13)
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learned from the labelled ones."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scorer = quality.train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = quality.score(documents, scorer, ["doc_id"])
    return scored.select(
        "document.doc_id",
        held_out(F.col("document.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), default_tokenizer(), capacity=2048)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    found = jaccard.near_duplicates(read_table(spark, data_dir, "documents"), [], shingle=5, percent=75)
    return found.select("doc_id", "n_shingles", "component_id")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut between lines and rearranged for fill-in-the-middle training, and its original rebuilt from that."""
    moved = infill.fill_in_middle(read_table(spark, data_dir, "documents"), ["doc_id"], seed=7)
    original = infill.restore(F.col("text"), F.col("form"))
    return moved.select(
        "document.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("text"), 256).alias("output_sha256"),
        F.sha2(original, 256).alias("restored_sha256"),
    )


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Conversations written as training windows, and digests of what can be read back from those.

    A digest covers a whole conversation, so each must fit into one value.
    """
    formatted = chats.format_conversations(turns)
    read = F.slice(chats.parse_turns(F.col("text")), F.col("n_repeated") + 1, F.col("n_turns"))
    lines = F.array_join(F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    window = F.struct(
        "window", lines.alias("turns"), F.size(read).alias("n"), chats.trained_text(F.col("text"), F.col("loss")).alias("trained")
    )
    chars = F.sum(F.length("text").cast("long")).alias("formatted_chars")
    whole = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list(window)).alias("windows"), chars)
    trained = F.array_join("windows.trained", "")
    return whole.select(
        "conv_id",
        F.aggregate("windows.n", F.lit(0).cast("long"), lambda n, x: n + x).alias("n_turns"),
        F.sha2(F.array_join("windows.turns", ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur 30 times or more."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), threshold=30, longest=4, top=2000)
