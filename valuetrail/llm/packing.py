"""Packing tokenized documents into fixed windows by non-negative least squares.

Documents longer than a window give full windows and one rest.  Rests are
binned by length, short combinations of bins that fill a window are listed,
and least squares finds how often to use each so that the combinations use up
the histogram.  The counts are rounded down; what remains is packed greedily,
largest bin first.  Only the histogram, whose size is fixed, reaches the
driver; pieces get their places by joins.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.operators.ranking import with_global_position
from valuetrail.session import StagedTables

WINDOW = 2048
BIN = 16  # tokens; a rest is planned as if it filled its bin
END_ID = 1
PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long"

# How the byte-level vocabulary splits a text before tokens are formed.
SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as bytes.

    Printable characters stand for their own byte; the other bytes are written
    as the characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}


class TextIds:
    """Token ids of texts, as the tokenizer file gives them without added special tokens.

    The ids of a byte-level vocabulary are also its merge ranks, with which
    texts are encoded several times as fast.  Only texts that spell a special
    token need the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        ranks = byte_ranks(self._tokenizer.get_vocab(with_added_tokens=False))
        self._ranked = Encoding(path, pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if any(token in text for token in self._special):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self._ranked.encode_ordinary(text)
        return np.array(array("I", ids), dtype="<u4")


@cache
def text_ids(path: str) -> TextIds:
    """One per tokenizer file and Python worker."""
    return TextIds(path)


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.

    Every document ends with the end id, so an empty or NULL text has one token.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = text_ids(tokenizer_path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text or "").tobytes() + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    # Ids pass as text: pandas would round large numbers that stand next to a NULL.
    pieces = docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(run, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def combinations(bins: int) -> np.ndarray:
    """All ways to fill ``bins`` with one to three parts, as columns of part counts."""
    parts = [(bins,)] + [(a, bins - a) for a in range(1, bins // 2 + 1)]
    parts += [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    table = np.zeros((bins + 1, len(parts)))
    for column, part in enumerate(parts):
        np.add.at(table[:, column], list(part), 1)
    return table


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan_windows(histogram: dict[int, int], bins: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of bins and how often to use each, covering ``histogram`` exactly."""
    left = np.zeros(bins + 1, dtype=np.int64)
    for size, count in histogram.items():
        left[size] = count
    table = combinations(bins)
    repeats = np.floor(nonnegative_least_squares(table, left.astype(float)) + 1e-6).astype(np.int64)
    plan = []
    for column in np.argsort(-repeats, kind="stable"):
        sizes = np.flatnonzero(table[:, column])
        # Least squares may overshoot a bin; never use more than is there.
        count = min(repeats[column], *(left[s] // int(table[s, column]) for s in sizes))
        if count <= 0:
            continue
        left[sizes] -= count * table[sizes, column].astype(np.int64)
        plan.append((tuple(int(s) for s in sizes for _ in range(int(table[s, column]))), int(count)))
    while left.any():
        used, room = np.zeros_like(left), bins
        while room and (fits := np.flatnonzero(left[: room + 1] > used[: room + 1])).size:
            size = fits[-1]
            take = min(room // size, left[size] - used[size])
            used[size] += take
            room -= size * take
        sizes = np.flatnonzero(used)
        count = int(min(left[s] // used[s] for s in sizes))
        left -= count * used
        plan.append((tuple(int(s) for s in sizes for _ in range(int(used[s]))), count))
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, bin_tokens: int = BIN) -> DataFrame:
    """Give every piece of every document a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences hold at most ``window`` tokens (a multiple of ``bin_tokens``).
    Repeated rows are packed once each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = StagedTables(spark, "packing").keep(
        cut_documents(docs, tokenizer_path, window).withColumn("bin", F.ceil(F.col("length") / bin_tokens).cast("int"))
    )
    histogram = {r["bin"]: r["count"] for r in pieces.groupBy("bin").count().collect()}  # at most window / bin_tokens rows
    slots, next_rank, next_sequence, rank = [], {}, 0, 1
    for size in sorted(histogram):
        next_rank[size], rank = rank, rank + histogram[size]
    for parts, count in plan_windows(histogram, window // bin_tokens):
        for size in parts:
            slots.append((size, next_rank[size], next_rank[size] + count, next_sequence))
            next_rank[size] += count
        next_sequence += count
    # The plan has a few rows per bin whatever the input, so it fits every executor.
    plan = F.broadcast(spark.createDataFrame(slots, "slot_bin int, low long, high long, first_sequence long"))
    ranked = with_global_position(pieces, [F.col(c) for c in ("bin", "doc_id", "start", "ids_crc32")], "rank")
    placed = ranked.join(
        plan, (F.col("bin") == F.col("slot_bin")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    ).withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("low"))
    ahead = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"),
    )
