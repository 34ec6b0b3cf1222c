"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and works on all rows that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuetrail.llm import mixing, near_duplicates, packing, quality, secret_ledger
from valuetrail.session import StagedTables


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_duplicates.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_ledger.mask_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents to their sources' target weights and shuffle them."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written and read again."""
    staged = StagedTables(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged.keep(stage(spark, docs, source_dir))
    return docs
