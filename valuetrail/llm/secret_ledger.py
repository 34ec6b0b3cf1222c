"""Secret scanning with an incremental ledger of text versions.

Every text is addressed by its SHA-256.  The ledger holds one row per pair of
text digest and rule version that was ever scanned, also where nothing was
found, so a later run scans only pairs it has not seen.  Findings are then
joined back to every document that carries the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuetrail.llm.spans import SPAN, find_spans, in_order
from valuetrail.session import StagedTables

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_KINDS = ["assign", "access", "hex"]
# A private key from its first line to its last.  Where the last line is missing,
# the key goes on for as long as lines hold nothing but encoded data; text files
# may also write the line ends out as \n.
KEY_BREAK = r"(?:\s|\\[nr])"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+){0,50}+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{KEY_BREAK}{{1,9}}+[A-Za-z-]{{3,30}}+:[^\n]*+){{0,9}}+"
    rf"(?:{KEY_BREAK}{{1,9}}+[A-Za-z0-9+/=]{{24,}}+){{0,400}}+"
    rf"(?:{KEY_BREAK}{{1,9}}+[A-Za-z0-9+/]++={{0,2}}(?={KEY_BREAK}|$))?+)"
)
# Further formats that issuers publish for their own tokens and key files.
EXTRA_PATTERNS = {
    "private_key": PRIVATE_KEY,
    "git_token": r"(?<![A-Za-z0-9_])gh[opsur]_[A-Za-z0-9]{36,}+",
    "chat_token": r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{10,}+",
    "web_token": r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+",
}
KINDS = [*BASE_KINDS, *EXTRA_PATTERNS]
RULE_VERSION = "2"
LEDGER_SCHEMA = f"digest binary, rule_version string, findings array<{SPAN}>"


def secret_spans(text: Column) -> Column:
    """All secret spans of a text, by start and then by kind."""
    assigned = F.filter(
        find_spans(text, "assign", ASSIGN),
        lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 1)) >= 6,
    )
    found = [
        assigned,
        find_spans(text, "access", r"AKIA[A-Z0-9]{16,}+"),
        find_spans(text, "hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
        *[find_spans(text, kind, pattern) for kind, pattern in EXTRA_PATTERNS.items()],
    ]
    return in_order(F.concat(*found), KINDS, by_kind=False)


def scan_with_ledger(
    docs: DataFrame, ledger_path: str | None = None, rule_version: str = RULE_VERSION
) -> DataFrame:
    """Add ``findings`` (an array of spans) to the columns ``doc_id`` and ``text`` of ``docs``.

    ``ledger_path`` names the Parquet folder that keeps the ledger between
    runs; new scans are appended to it.  Without one, all texts count as new.
    A NULL text counts as empty.  Returns ``doc_id`` and ``findings``, one row
    per row of ``docs``, repeated and NULL ids included.
    """
    return _scan(docs, ledger_path, rule_version).select("doc_id", "findings")


def text_digest() -> Column:
    """The address of a row's text."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan(docs: DataFrame, ledger_path: str | None = None, rule_version: str = RULE_VERSION) -> DataFrame:
    """``doc_id``, ``digest`` and ``findings`` per row of ``docs``."""
    spark = docs.sparkSession
    staged = StagedTables(spark, "secrets")
    paths = staged.keep(docs.select("doc_id", text_digest().alias("digest")))
    # One document per digest carries the text to the scan, so copies of one
    # text never meet in one task and the text itself is scanned once.
    unseen = paths.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    known = None
    if ledger_path and _has_rows(spark, ledger_path):
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("rule_version") == rule_version)
        unseen = unseen.join(known.select("digest"), "digest", "left_anti")
    carriers = unseen.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    # A missing or repeated id may carry many texts; only the addressed one belongs to the digest.
    new = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_digest().alias("digest")).join(
        carriers, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    )
    scanned = staged.keep(
        new.select("digest", F.lit(rule_version).alias("rule_version"), secret_spans(F.col("text")).alias("findings"))
        .dropDuplicates(["digest"])
    )
    if ledger_path:
        scanned.write.mode("append").parquet(ledger_path)
    found = scanned if known is None else scanned.unionByName(known)
    # Texts without findings need no partner, so only the few others are joined.
    found = found.where(F.size("findings") > 0).dropDuplicates(["digest"]).select("digest", "findings")
    return paths.join(found, "digest", "left").select(
        "doc_id", "digest", F.coalesce("findings", F.array().cast(f"array<{SPAN}>")).alias("findings")
    )


def _has_rows(spark, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return target.getFileSystem(conf).exists(target) and not (
        spark.read.schema(LEDGER_SCHEMA).parquet(path).isEmpty()
    )


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", ledger_path: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other rows and columns stay.

    The ledger scan decides which rows need masking; ids may be missing or
    repeated.
    """
    findings = _scan(docs, ledger_path).where(F.size("findings") > 0).dropDuplicates(["doc_id", "digest"])
    joined = docs.select(F.struct("*").alias("row"), text_digest().alias("_digest")).join(
        findings, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_digest") == F.col("digest")), "left"
    )
    text = F.col("row.text")
    # Spans come by start; text up to ``at`` is done, so overlapping spans merge.
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    done = F.aggregate(
        "findings",
        state,
        lambda s, x: F.struct(
            F.when(
                x["start"] >= s["at"],
                F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask)),
            ).otherwise(s["done"]).alias("done"),
            F.greatest(s["at"], x["end"]).alias("at"),
        ),
        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    changed = {"text": done, "n_chars": F.length(done).cast("long")}
    return joined.select(
        *[
            F.when(F.col("findings").isNull(), F.col("row")[c]).otherwise(changed.get(c, F.col("row")[c])).alias(c)
            for c in docs.columns
        ]
    )
