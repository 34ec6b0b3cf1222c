"""SimHash near-duplicates with pigeonring candidate filtering.

A 64-bit fingerprint is seen as a ring of segments.  If two fingerprints
differ in at most ``max_bits`` bits, some segment starts a chain in which the
first one, two, three ... consecutive segments together differ by no more than
their proportional share of ``max_bits``.  The share of the first segment is
below one bit, so both fingerprints carry it unchanged: it deals fingerprints
to tasks.  Longer chains prune the pairs there before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuetrail.operators.components import component_roots
from valuetrail.session import StagedTables

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints that one task compares with each other; larger groups are cut
# into blocks, and every pair of blocks meets in a task of its own.
BLOCK = 16_384


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  Repeated
    shingles count each time; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, n, 65_536):  # bounds the unpacked bits of very long texts
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(prints.view(np.int64))

    return run(text)


def segment_widths(max_bits: int) -> list[int]:
    """Widths of ``max_bits + 1`` segments that cover 64 bits as evenly as possible."""
    count = max_bits + 1
    return [64 // count + (i < 64 % count) for i in range(count)]


def linked_roots(prints: np.ndarray, start: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of one task that are connected through it.

    Looks for pairs whose chain starts at segment ``start``.  Returns, for every
    fingerprint that is not the first of its group, itself and that first one.
    """
    widths = segment_widths(max_bits)
    offset, ring = sum(widths[:start]), widths[start:] + widths[:start]
    prints = np.unique(prints.astype(np.uint64))
    turned = (prints << np.uint64(offset)) | (prints >> np.uint64(64 - offset)) if offset else prints
    order = np.argsort(turned)
    prints, turned = prints[order], turned[order]
    keys = turned >> np.uint64(64 - sum(ring[:2]))
    root = np.arange(len(prints))
    # The second segment may differ by as many bits as two segments' share.
    budget = [max_bits * length // len(ring) for length in range(len(ring) + 1)]
    flips = [0] + [1 << b for b in range(ring[1])] if budget[2] else [0]
    for flip in flips:
        partner = keys ^ np.uint64(flip)
        low, high = np.searchsorted(keys, partner, "left"), np.searchsorted(keys, partner, "right")
        low = np.maximum(low, np.arange(len(keys)) + 1)
        counts = np.maximum(high - low, 0)
        ends = np.cumsum(counts)
        done = 0
        while done < len(counts):  # at most about two million pairs at a time
            upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + 2_000_000, "right")))
            part = counts[done:upto]
            a = np.repeat(np.arange(done, upto), part)
            b = np.arange(len(a)) - np.repeat(np.cumsum(part) - part, part) + np.repeat(low[done:upto], part)
            open_pairs = root[a] != root[b]
            a, b = a[open_pairs], b[open_pairs]
            apart = turned[a] ^ turned[b]
            for length in range(3, len(ring) + 1):
                near = np.bitwise_count(apart >> np.uint64(64 - sum(ring[:length]))) <= budget[length]
                a, b, apart = a[near], b[near], apart[near]
            near = np.bitwise_count(apart) <= max_bits
            root = _merge(root, a[near], b[near])
            done = upto
    moved = root != np.arange(len(root))
    return prints[moved], prints[root[moved]]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Point every member of groups joined by the pairs (a, b) at the smallest position."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        if not len(a):
            break
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
    return root


def near_duplicate_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints.  Each task returns a forest over its
    fingerprints, never all pairs, so a large group of copies stays linear.
    """
    widths = segment_widths(max_bits)
    # As many groups per segment as give each about half a block, up to one per value.
    bits = min(max(0, int(np.ceil(np.log2(max(1, 2 * prints.count() / block))))), min(widths))
    starts = []
    for i, width in enumerate(widths):
        shift = 64 - sum(widths[: i + 1])
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
        # Hashing spreads values that near copies share over the groups.
        starts.append(F.struct(F.lit(i).alias("start"), F.pmod(F.xxhash64(value), F.lit(1 << bits)).alias("deal")))
    dealt = prints.select("fingerprint", F.explode(F.array(*starts)).alias("g")).select("fingerprint", "g.*")
    # At most (max_bits + 1) * 2**bits groups: a table far smaller than the fingerprints.
    sizes = dealt.groupBy("start", "deal").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("own"))
    )
    tasks = (
        dealt.join(sizes, ["start", "deal"])
        .withColumn("own", own)
        .withColumn("other", F.explode(meets))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("fingerprint", "start", "deal", "low", "high")
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = linked_roots(group["fingerprint"].to_numpy().view(np.uint64), int(group["start"].iat[0]), max_bits)
        return pd.DataFrame({"src": found[0].view(np.int64), "dst": found[1].view(np.int64)})

    return tasks.groupBy("start", "deal", "low", "high").applyInPandas(run, "src long, dst long")


def with_group_root(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``root``, equal for all fingerprints of one group, to a table of distinct fingerprints."""
    roots = component_roots(near_duplicate_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        *distinct.columns, F.coalesce("root", "fingerprint").alias("root")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per near-duplicate group: that with the smallest id, or without one if none has an id.

    Ids may be missing or repeated: a row is known by its id and the digest of its text.
    """
    staged = StagedTables(docs.sparkSession, "near-duplicates")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest"))
    printed = staged.keep(docs.select(key.alias("key"), text_fingerprint("text", shingle_words).alias("fingerprint")))
    distinct = staged.keep(printed.groupBy("fingerprint").agg(F.min("key").alias("key")))
    first = with_group_root(distinct, max_bits).groupBy("root").agg(F.min("key").alias("key"))
    first = first.select(F.col("key.doc_id").alias("first_id"), F.col("key.digest").alias("first_digest"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", digest.alias("digest"))
    chosen = rows.join(
        first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left_semi"
    )
    # Only exact copies under one id are left to choose from.
    return chosen.dropDuplicates(["doc_id", "digest"]).select("row.*")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, one row per row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.  Texts that are
    NULL or hold no word have fingerprint 0 and link like any other.
    """
    staged = StagedTables(docs.sparkSession, "near-duplicates")
    printed = staged.keep(
        docs.select(F.col("doc_id").cast("long"), text_fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct = staged.keep(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = with_group_root(distinct, max_bits)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
