"""Size-checked broadcast: ship a lookup table to every executor only when a
count proves it small; otherwise leave the join to a shuffle, of only the rows
that may match where few do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup row here is a few short strings and a double, well under 100 bytes
# in memory, so one million rows stay below ~100 MB per executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is one small job over the lookup side.  Beyond the bound the
    hint is omitted and the planner picks a shuffled join (adaptive execution
    may still broadcast it from measured sizes).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_lookup(
    rows: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str,
    condition: Column | None = None, max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a lookup that few of its rows match, without shuffling the others.

    ``how`` is inner, left_semi or left_anti; ``condition`` must hold besides
    equal keys.  A small lookup is broadcast.  For a larger one each of its keys
    sets one bit of 64 million, and only those bits are broadcast: rows whose bit
    is not set cannot match.  The others, matches and some chance hits, meet the
    lookup in a shuffled join.
    """
    same = F.col(key) == F.col(lookup_key)
    matches = same if condition is None else same & condition
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), matches, how)
    word, bit = _place(lookup_key)
    bits = F.broadcast(
        lookup.where(F.col(lookup_key).isNotNull())
        .groupBy(word.alias("_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    )
    word, bit = _place(key)
    may_match = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    found = rows.join(bits, may_match, "left_semi").join(lookup, matches, how)
    return found.unionByName(rows.join(bits, may_match, "left_anti")) if how == "left_anti" else found


def _place(key: str) -> tuple[Column, Column]:
    """The word of 64 bits that a key belongs to, NULL for a NULL key, and its bit there."""
    place = F.pmod(F.xxhash64(key), F.lit(64 * MAX_BROADCAST_ROWS))
    return F.when(F.col(key).isNotNull(), F.shiftright(place, 6)), (place % 64).cast("int")
