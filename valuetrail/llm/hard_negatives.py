"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are exact integer inner products of quantized vectors.  A residue
number system computes them with fast float32 products: for each of a few
small primes the matrices are reduced first, so no partial sum leaves the
range in which float32 is exact, and the remainders together give the score
(Chinese remaindering).  Anchors meet the other rows in blocks; every block
forwards its few best candidates, and windows make the final selection.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.session import StagedTables

SCALE = 256  # a component x becomes floor(SCALE * x)
# SLICE products of two centred remainders stay below 2**24, where float32 ends being exact.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
SLICE = 64
LARGEST_SCORE = 9 * 10**16  # 100 times a score still fits a long
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 65_536
TILE_ROWS, TILE_ANCHORS = 8_192, 256


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders nearest to zero, exact for whole float32 numbers below 2**24."""
    return x - np.float32(prime) * np.rint(x / np.float32(prime))


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of whole numbers, as int64."""
    norms = [math.sqrt(float((m * m).sum(axis=1).max(initial=0))) for m in (left, right)]
    bound = norms[0] * norms[1] * (1 + 1e-9) + 1
    if bound > LARGEST_SCORE:
        raise ValueError(f"vectors are too long for exact scores (up to {bound:.3g}); use a smaller scale")
    primes = next(PRIMES[:k] for k in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:k]) > 2 * bound + PRIMES[0])
    digits: list[np.ndarray] = []
    for prime in primes:
        a, b = (_centred(np.fmod(m, prime).astype(np.float32), prime) for m in (left, right))
        rest = np.zeros((len(left), len(right)), dtype=np.float32)
        for at in range(0, left.shape[1], SLICE):
            rest = _centred(rest + a[:, at : at + SLICE] @ b[:, at : at + SLICE].T, prime)
        # The digits of the score in the mixed radix of the primes so far.
        for earlier, digit in zip(primes, digits):
            inverse = _centred(np.float32(pow(earlier, -1, prime)), prime)
            rest = _centred(_centred(rest - digit, prime) * inverse, prime)
        digits.append(rest)
    score = digits[-1].astype(np.int64)
    for prime, digit in zip(reversed(primes[:-1]), reversed(digits[:-1])):
        score = score * prime + digit.astype(np.int64)
    return score


def _first_of_each(group: np.ndarray, most: int) -> np.ndarray:
    """Marks the first ``most`` entries of each group; equal groups stand together."""
    at = np.arange(len(group))
    opens = np.append(True, group[1:] != group[:-1])[: len(group)]
    return at - np.maximum.accumulate(at * opens) < most


def _matrix(lists: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Quantized vectors as rows; shorter ones end with zeros."""
    lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    return out


def _tiles(anchors: pa.Table, rows: pa.Table, scale: int, same_label: bool):
    """Scores of anchors with rows, a tile at a time: anchor numbers, row numbers and the scores.

    With ``same_label`` only rows of the anchors' own label are scored.
    """
    a, b = _matrix(anchors["embedding"], scale), _matrix(rows["embedding"], scale)
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    pairs = [(np.arange(len(a)), np.arange(len(b)))]
    if same_label:
        labels = [t["label"].to_numpy() for t in (anchors, rows)]
        order = [np.argsort(x, kind="stable") for x in labels]
        found = [[np.searchsorted(x[o], labels[0], side) for side in ("left", "right")] for x, o in zip(labels, order)]
        pairs = [
            (order[0][found[0][0][i] : found[0][1][i]], order[1][found[1][0][i] : found[1][1][i]])
            for i in np.unique(labels[0], return_index=True)[1]
        ]
    for these, those in pairs:
        for i in range(0, len(these), TILE_ANCHORS):
            for j in range(0, len(those), TILE_ROWS):
                x, y = these[i : i + TILE_ANCHORS], those[j : j + TILE_ROWS]
                yield x, y, exact_scores(a[x], b[y])


def _candidates(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.array([], np.int64)] * len(names)
    return pa.table({name: pa.array(column.astype(np.int64)) for name, column in zip(names, columns)})


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score close below.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks
    the anchors among them.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores, its negatives for one of them
    the first ``negatives`` rows of other labels that score at least
    ``least_percent`` percent of the positive's score and no more than it.
    Ties go to the smaller ``vec_id``.  Rows without an id, label or vector, or
    with a missing or non-finite component, take no part; a row that repeats
    the anchor's id is the anchor itself.  Vectors of unequal length count as
    if the shorter ended with zeros.  Scores beyond 9e16 fail the job.
    """
    spark = vectors.sparkSession
    staged = StagedTables(spark, "hard-negatives")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    valid = usable.select(*columns)
    anchors = staged.keep(usable.where(is_anchor).select(F.monotonically_increasing_id().alias("anchor"), *columns))
    # Enough blocks of rows for every core, and none larger than a task can hold.
    parts = max(math.ceil(valid.count() / BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    blocks = max(math.ceil(anchors.count() / BLOCK_ANCHORS), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = valid.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))

    def meet(left: DataFrame, score, schema: str) -> DataFrame:
        left = left.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
        keys = ["part", "block"]
        return left.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(score, schema)

    def near_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor, own, ids = left["anchor"].to_numpy(), left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        found = []
        for x, y, scores in _tiles(left, right, scale, same_label=True):
            scores[own[x][:, None] == ids[y]] = -2 * LARGEST_SCORE  # the anchor itself
            rank = min(positives, len(y))
            least = np.partition(scores, -rank, axis=1)[:, -rank].clip(-LARGEST_SCORE)
            i, j = np.nonzero(scores >= least[:, None])
            by = np.lexsort((ids[y][j], -scores[i, j], i))
            i, j = i[by], j[by]
            first = _first_of_each(i, positives)
            i, j = i[first], j[first]
            found.append((anchor[x][i], ids[y][j], scores[i, j]))
        return _candidates(found, ["anchor", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    chosen = staged.keep(
        meet(anchors, near_positives, "anchor long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    )
    limits = chosen.groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("limits")  # at most ``positives`` each
    )
    limited = anchors.join(limits, "anchor").withColumn("limits", F.col("limits.positive_score"))

    def near_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor, ids = left["anchor"].to_numpy(), right["vec_id"].to_numpy()
        labels, other = left["label"].to_numpy(), right["label"].to_numpy()
        limits = np.full((len(anchor), positives), -1)  # no score is close below a negative one
        for i, scores in enumerate(left["limits"].to_pylist()):
            limits[i, : len(scores)] = scores
        lowest = np.where(limits < 0, LARGEST_SCORE, -(-limits * least_percent // 100)).min(axis=1)
        found = []
        for x, y, scores in _tiles(left, right, scale, same_label=False):
            close = (scores >= lowest[x][:, None]) & (scores <= limits[x].max(axis=1)[:, None])
            i, j = np.nonzero(close & (labels[x][:, None] != other[y]))
            by = np.lexsort((ids[y][j], -scores[i, j], i))
            i, j = i[by], j[by]
            for place in range(positives):
                top, score = limits[x[i], place], scores[i, j]
                fits = (100 * score >= least_percent * top) & (score <= top)
                i_, j_ = i[fits], j[fits]
                first = _first_of_each(i_, negatives)
                i_, j_ = i_[first], j_[first]
                found.append((anchor[x][i_], np.full(len(i_), place + 1), ids[y][j_], scores[i_, j_]))
        return _candidates(found, ["anchor", "place", "negative_id", "negative_score"])

    hardest = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    mined = (
        meet(limited, near_negatives, "anchor long, place long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    )
    return (
        mined.join(chosen, ["anchor", "place"])
        .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
