"""Stretches of words that repeat periodically, such as a phrase stuck in a loop.

A run is a stretch in which words one period apart are equal, repeated often
enough and as long as it can be.  All runs of a text come from its suffix
order: neighbouring suffixes are united by decreasing number of shared words,
as Kruskal's algorithm does with edges.  Each class keeps its positions in
order, and two positions that become neighbours in a class start a run when
they lie no further apart than what their suffixes share.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_REPEATS = 6, 4
WORDS_AT_ONCE = 1_000_000  # texts share array work up to this many words; a longer one is read alone
WORD = re.compile(r"[^\x20\x09-\x0D]+")

Run = tuple[int, int, int]  # first word, length in words, period in words


def shared_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share at least ``least`` words: their positions and that number.

    Every text in ``words`` ends with a number found nowhere else, so no
    suffix shares anything beyond its own text.  Places in the order are
    refined by doubling the compared length, for suffixes still tied only.
    """
    sizes = np.bincount(words)
    place = (np.cumsum(sizes) - sizes)[words]
    tied = np.flatnonzero(sizes[words] > 1)
    levels = [place]  # equal places on level k: equal first 2**k words
    while tied.size:
        key = place[tied] * len(words) + place[tied + (1 << len(levels) - 1)]
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        group, at = place[tied], np.arange(len(tied))
        opens = np.append(True, key[1:] != key[:-1])
        group_opens = np.append(True, group[1:] != group[:-1])
        ahead = np.maximum.accumulate(at * opens) - np.maximum.accumulate(at * group_opens)
        place = place.copy()
        place[tied] = group + ahead
        levels.append(place)
        tied = tied[~(opens & np.append(opens[1:], True))]
    order = np.empty_like(place)
    order[place] = np.arange(len(words))
    first, second = order[:-1], order[1:]
    for level in levels[: least.bit_length()]:
        near = level[first] == level[second]
        first, second = first[near], second[near]
    shared = np.zeros_like(first)
    for k in reversed(range(len(levels))):
        shared += (levels[k][first + shared] == levels[k][second + shared]) << k
    enough = shared >= least
    return first[enough], second[enough], shared[enough]


def runs_of_words(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs of at least ``min_words`` words and ``min_repeats`` periods, in no order.

    ``words`` holds numbered words; see :func:`shared_prefixes` on how texts end.
    """
    least = min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, min_words + 1))
    first, second, shared = shared_prefixes(words, max(least, 1))
    by = np.argsort(-shared, kind="stable")
    runs: list[Run] = []
    classes: dict[int, list[int]] = {}

    def meet(a: int, b: int, both: int) -> None:
        # Equal words ahead of both mean that the run starts earlier, with another pair.
        period = b - a
        if (min_repeats - 1) * period <= both and period + both >= min_words and words[a - 1] != words[b - 1]:
            runs.append((a, period + both, period))

    for a, b, both in zip(first[by].tolist(), second[by].tolist(), shared[by].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            classes[large[0]] = large
        last = -1
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            if at and large[at - 1] != last:
                meet(large[at - 1], position, both)
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                meet(position, large[at], both)
            large.insert(at, position)
            classes[position] = large
            last = position
    return runs


def runs_of_texts(texts: list[list[str]], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[list[Run]]:
    """The runs of each text (a list of words), by start and then by period."""
    numbers = count()
    ids: list[int] = []
    starts = [0]
    for words in texts:
        known = defaultdict(numbers.__next__)  # numbers of its own for each text
        ids.extend(map(known.__getitem__, words))
        ids.append(next(numbers))
        starts.append(len(ids))
    found: list[list[Run]] = [[] for _ in texts]
    runs = runs_of_words(np.array(ids, dtype=np.int64), min_words, min_repeats) if texts else []
    owners = np.searchsorted(starts, [run[0] for run in runs], side="right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), runs):
        found[owner].append((start - starts[owner], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[str], runs: list[Run]) -> str:
    """The words joined by spaces, of each run only the first period."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return " ".join(word for word, cover in zip(words, np.cumsum(dropped)) if not cover) if runs else " ".join(words)


def _portions(texts: pd.Series) -> Iterator[list[list[str]]]:
    """The words of all texts, in lists of up to WORDS_AT_ONCE words or a single text."""
    portion, size = [], 0
    for text in texts:
        words = WORD.findall(text or "")
        if portion and size + len(words) > WORDS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(words)
        size += len(words)
    yield portion


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` (the text without the repeats), one row per row of ``docs``.

    ``runs`` holds ``start``, ``length`` and ``period`` in words, by start and
    then by period.  Words are what stands between ASCII white space.  A text
    that is NULL, empty or blank has no runs and collapses to empty text.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in _portions(batch):
                for words, runs in zip(texts, runs_of_texts(texts, min_words, min_repeats)):
                    rows.append((*([run[i] for run in runs] for i in range(3)), collapse(words, runs)))
            yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    return docs.select("doc_id", scan("text").alias("found")).select(
        "doc_id",
        F.arrays_zip("found.start", "found.length", "found.period").alias("runs"),
        "found.collapsed",
    )
