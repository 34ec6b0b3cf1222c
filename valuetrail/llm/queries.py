"""One entry point per corpus job: (session, folder of tables) to its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuetrail.llm import (
    html_text,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    personal_data,
    quality,
    secret_ledger,
    sharding,
    url_rules,
)
from valuetrail.llm.spans import count_kind, spans_text
from valuetrail.session import new_run_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = url_rules.judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, source_dir, "pages"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), packing.tokenizer_file())


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License statements and notices in the documents."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents repeated to their sources' target weights, in random order."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs).drop("text", "lang")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the strict spans."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def secret_findings(spark: SparkSession, source_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the strict spans.

    With the same ``ledger_path`` a later run scans only texts that are new.
    """
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = secret_ledger.scan_with_ledger(docs, ledger_path)
    base = F.filter("findings", lambda s: s["kind"].isin(secret_ledger.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count_kind(F.col("findings"), kind).alias(f"n_{kind}") for kind in secret_ledger.BASE_KINDS],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"),
    )


def report_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one repeated most, and digests of runs and collapsed text."""
    found = periodic_runs.find_runs(docs)
    # Of equally repeated runs the first one counts, then the one of the shorter period.
    ranked = F.transform(
        "runs",
        lambda run: F.struct(
            (-run["length"] / run["period"]).alias("less"), run["start"], run["period"], run["length"]
        ),
    )
    top = F.array_min(ranked)
    listed = F.transform(
        "runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    )
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        top["start"].alias("start"),
        top["length"].alias("length"),
        top["period"].alias("period"),
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document lies once the documents are stored in shards of equal bytes."""
    root = new_run_folder(spark, "shards")
    sharding.create_shards(_table(spark, source_dir, "documents"), root)
    sharding.level_shards(spark, root)
    return sharding.number_slots(sharding.read_shards(spark, root)).select(
        "row.doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
