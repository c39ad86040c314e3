"""From raw documents to token files for training, in five stages.

Poor texts leave first, then near duplicates and documents that contain
benchmark items. The rest is mixed to the sources' target weights and written
as token ids. Each stage works on all documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from profitloom.llm.benchmark_leaks import without_leaks
from profitloom.llm.frames import stored, table
from profitloom.llm.mixture import mixed_documents
from profitloom.llm.quality import grade_quality
from profitloom.llm.queries import quality_ratings
from profitloom.llm.shingle_join import keep_one_per_group
from profitloom.llm.token_files import token_files


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text probably has more than the lowest grade."""
    graded = grade_quality(docs, quality_ratings(table(spark, folder, "labels")), top=2, into="_graded")
    return graded.where("_graded.keep").drop("_graded")


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_per_group(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_leaks(docs, table(spark, folder, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", no_near_duplicates),
    ("benchmark decontamination", no_benchmark_items),
    ("mixing sources to target weights", source_weights),
    ("token-ID / binary output", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns what the token files hold."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
