"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder that holds ``<table>.parquet``
and returns the result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.centroids import cluster_vectors, integer_vectors
from draftlens.llm.decontamination import benchmark_passages
from draftlens.llm.exact_copies import exact_copies
from draftlens.llm.language import fit_languages, identify_language
from draftlens.llm.main_text import extract_text
from draftlens.llm.near_duplicates import near_duplicates
from draftlens.llm.packing import pack, token_pieces
from draftlens.llm.quality import fit_quality, held_out, score_quality
from draftlens.llm.similar_vectors import linked_vectors
from draftlens.llm.url_filter import judge_urls
from draftlens.llm.warc import read_warc, write_warc
from draftlens.session import materialize, scratch_path

#: Rules of the URL filter: the longest that fits a URL decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Quality from which a document is taken for good.
GOOD = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, and their components."""
    return linked_vectors(_table(spark, data_dir, "embeddings"), 0.98)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive in the scratch folder and list the records read back from it."""
    folder = scratch_path(spark, "warc")
    write_warc(_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder, payloads=False)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), size=3, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, by trees that a quarter of them is held out from."""
    docs, held = _table(spark, data_dir, "documents").select("doc_id", "text"), held_out(4, 2)
    model = fit_quality(docs.where(~held), _table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, data_dir, "documents"), tokenizer_file(), 2048)
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"), 2048)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, by a filter that a third of them is held out from."""
    docs, held = _table(spark, data_dir, "documents").select("doc_id", "text", "lang"), held_out(3, 1)
    return identify_language(docs.drop("lang"), fit_languages(docs.where(~held))).select(
        "doc_id", held.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten words or more of the benchmark, and which items."""
    found = benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and which of them stays."""
    return exact_copies(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 40 clusters, after five rounds of k-means."""
    vectors = integer_vectors(_table(spark, data_dir, "embeddings"), 64, 256)
    return cluster_vectors(vectors, n_clusters=40, rounds=5, salt="2:")
