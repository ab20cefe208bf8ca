"""Turn a table of documents into packed training sequences.

Each stage works on all that the stage before it kept. Its result is written as Parquet and read
again, so a stage can be rerun alone and a lost executor costs one stage at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chargebase.llm.line_quality import clean_documents
from chargebase.llm.mixing import mix_documents
from chargebase.llm.near_duplicates import drop_near_duplicates
from chargebase.llm.packing import pack_documents
from chargebase.llm.private_data import mask_private_data
from chargebase.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are mostly bad."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return drop_near_duplicates(docs)


def private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_private_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return pack_documents(docs).select("sequence_id", "offset", "doc.doc_id", "doc_tokens", "start", "length", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("private_data", private_data),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
