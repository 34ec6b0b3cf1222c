"""URL filtering with a bit-parallel wildcard automaton.

All glob rules run at once over each canonical URL (host and path).  Every
rule's states are bits of one row of 64-bit words: a step shifts the bits,
keeps those whose next character fits, and lets the states of wildcards stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and path prefixes with their verdict; the longest that fits decides.
PREFIX_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Globs for the host and the path of URLs that no prefix rule covers; anything
# else is allowed.  Words in a path say little, so these rules judge hosts.
BLOCKED_GLOBS = (("*casino*", "*"), ("*free-bets*", "*"), ("*cheap-pills*", "*"))

# A wildcard for any text without a slash; no URL rule holds this character.
NO_SLASH = "\0"


class GlobAutomaton:
    """Simulates glob patterns over many texts at once.

    ``*`` fits any text, ``NO_SLASH`` any text without a slash, ``?`` any byte.
    """

    def __init__(self, patterns: list[str]) -> None:
        fits: list[tuple[int, int | None]] = []
        stays, slash_stays, starts, finals, size = [], [], [], [], 0
        for pattern in patterns:
            starts.append(size)
            for byte in pattern.encode("utf-8"):
                if byte in (ord("*"), ord(NO_SLASH)):
                    stays.append(size)
                    if byte == ord("*"):
                        slash_stays.append(size)
                else:
                    size += 1
                    fits.append((size, None if byte == ord("?") else byte))
            finals.append(size)
            size += 1
        self.words = max(1, -(-size // 64))
        self.start = self._mask(starts)
        self.stay = np.tile(self._mask(stays), (256, 1))
        self.stay[ord("/")] = self._mask(slash_stays)
        self.finals = np.array(finals, dtype=np.int64)
        self.step = np.zeros((256, self.words), dtype=np.uint64)
        for bit, byte in fits:
            self.step[slice(None) if byte is None else byte, bit // 64] |= np.uint64(1 << (bit % 64))

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << (bit % 64))
        return mask

    def matches(self, texts: list[str]) -> np.ndarray:
        """A boolean row per text and column per pattern: whether the whole text fits."""
        data = [t.encode("utf-8") for t in texts]
        lengths = np.array([len(d) for d in data], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = np.cumsum(lengths) - lengths
        joined = np.frombuffer(b"".join(data), dtype=np.uint8)
        states = np.tile(self.start, (len(data), 1))
        # Longest first, so the texts still running at a position are a prefix.
        begins, falling = begins[order], -lengths[order]
        for at in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(falling, -at, "left"))
            now = states[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            bytes_now = joined[begins[:live] + at]
            states[:live] = (moved & self.step[bytes_now]) | (now & self.stay[bytes_now])
        out = np.empty((len(data), len(self.finals)), dtype=bool)
        out[order] = (states[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64)) & np.uint64(1)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; empty for NULL or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = [F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2)]
    return F.translate(host, UPPER, LOWER), path


def judge_urls(
    pages: DataFrame,
    prefix_rules: tuple[tuple[str, str], ...] = PREFIX_RULES,
    blocked_globs: tuple[tuple[str, str], ...] = BLOCKED_GLOBS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the deciding prefix rule or NULL) and ``verdict``.

    A prefix rule fits its host and all subdomains, never a host named in the
    path.  Without one, a URL is blocked when its host and its path fit a pair
    of ``blocked_globs``.  A NULL URL or one without ``://`` has an empty host
    and path and is allowed.  Columns of ``pages`` with the names of the results
    are replaced.
    """
    rules = sorted(prefix_rules, key=lambda r: -len(r[0]))
    escaped = [rule for rule, _ in rules]
    globs = [f"{rule}*" for rule in escaped] + [f"{NO_SLASH}.{rule}*" for rule in escaped]
    for host_glob, path_glob in blocked_globs:
        any_host = host_glob.replace("*", NO_SLASH)
        # A path is empty or begins with a slash.
        globs += [any_host, f"{any_host}/*"] if path_glob == "*" else [any_host + path_glob]
    host, path = host_and_path(F.col("url"))

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton(globs)
        names = np.array([r for r, _ in rules] + [None], dtype=object)
        verdicts = np.array([v for _, v in rules] + [""], dtype=object)
        for urls in parts:
            found, n = automaton.matches(urls.tolist()), len(rules)
            fits = np.column_stack([found[:, :n] | found[:, n : 2 * n], np.ones(len(urls), dtype=bool)])
            first = fits.argmax(axis=1)
            other = np.where(found[:, 2 * n :].any(axis=1), "block", "allow")
            yield pd.DataFrame({"rule": names[first], "verdict": np.where(first < n, verdicts[first], other)})

    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("_judged", decide(F.concat("host", "path")))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
