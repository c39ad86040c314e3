"""The operators applied to the tables of one folder: each is a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .benchmark_leaks import find_leaks
from .frames import table
from .license_scan import scan_licenses
from .main_text import extract_main_text
from .mixture import mix_sources
from .packing import pack_documents
from .quality import grade_quality
from .repeated_spans import remove_repeated_spans
from .token_alignment import align_tokenizers
from .token_files import token_files
from .toxicity import toxicity_scores
from .vector_graph import nearest_vectors


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token-id files, and per document what the files hold."""
    return token_files(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, by counts over all of them."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(table(spark, folder, "documents"), *files)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once strings known from earlier documents are cut out."""
    return remove_repeated_spans(table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from the labelled examples."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity_scores(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for poor texts, 1 for good but toxic ones, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade and tail probabilities of every document, and whether selection keeps it."""
    graded = grade_quality(table(spark, folder, "documents").select("doc_id", "text"), quality_ratings(table(spark, folder, "labels")), top=2)
    return graded.select("doc_id", "quality.*")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents name."""
    return scan_licenses(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(table(spark, folder, "documents")).drop("text_key")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), every=100)
