"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage is written as Parquet in the
shared scratch folder and read again by the next, so lost executors cost no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.decontamination import decontaminate
from draftlens.llm.jobs import GOOD, tokenizer_file
from draftlens.llm.joins import pick_rows
from draftlens.llm.language import fit_languages, in_known_language
from draftlens.llm.near_duplicates import near_duplicates
from draftlens.llm.packing import packed_documents
from draftlens.llm.quality import fit_quality, score_quality
from draftlens.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts, texts without a letter and texts in none of the languages that ``lang`` names.

    Documents without any ``lang`` teach no language; all texts with a letter
    stay then.  So does a text whose language shares n-grams with a learned one.
    """
    return in_known_language(docs, fit_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad.

    All documents stay if their labels can't tell good from bad: there are
    none, or too few, or all are the same.
    """
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.has_splits:
        return docs
    return score_quality(docs, model).where(F.col("quality_score") >= GOOD).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("row"))
    if ids < rows:  # doc_ids that are null or repeat can't tell rows apart
        keyed = materialize(keyed.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(keyed.select(F.col("row").alias("doc_id"), "doc.text"), size=5, percent=80)
    copies = materialize(groups.where(~F.col("kept")).select(F.col("doc_id").alias("row")), "copies")
    return pick_rows(keyed, copies, "row", "left_anti").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), 10)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packed_documents(docs, tokenizer_file(), 2048)


STAGES = [("language", known_language), ("quality", good_quality), ("near duplicates", one_of_each),
          ("benchmark", without_benchmark), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
