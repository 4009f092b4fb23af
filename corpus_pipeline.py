"""A corpus from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
works on all documents that the step before kept; what it returns is written as
Parquet and read again for the next.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.llm import decontamination, jaccard, packing, quality, suffixes
from daybatch.llm.queries import GOOD_QUALITY, default_tokenizer, held_out, read_table
from daybatch.session import checkpoint_root, new_run_id


def columns_of(docs: DataFrame) -> list[Column]:
    """All columns in order, whatever characters their names have."""
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without any label to learn from, all stay."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scorer = quality.train(docs, labels)
    if scorer is None:
        return docs
    scored = quality.score(docs, scorer, docs.columns)
    return scored.where(F.col("score") >= GOOD_QUALITY).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id.

    Rows with the same id stay or go together.
    """
    groups = jaccard.near_duplicates(docs, [])
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(columns_of(docs))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier out of the texts.

    A character that loses some of its bytes goes as a whole.  ``n_chars``
    follows the new text; a NULL text becomes empty.
    """
    others = [c for c in docs.columns if c != "text"]
    cut = suffixes.remove_repeats(docs, others)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    new = cut.select("document.*", F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string")).alias("text"))
    return new.withColumn("n_chars", F.length("text").cast("long")).select(columns_of(docs))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which 5 % or more stems from the benchmark."""
    found = decontamination.find_benchmark(docs, read_table(spark, data_dir, "benchmark"), docs.columns)
    return found.where(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents, as tokens, into training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows go to a folder of their own in shared storage."""
    folder = f"{checkpoint_root(spark)}/corpus-{new_run_id()}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
