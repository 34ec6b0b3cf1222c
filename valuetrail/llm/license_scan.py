"""License scans: MinHash bands retrieve templates, exact containment verifies them.

Texts and templates are read as overlapping windows of word shingles.  A text
window whose MinHash values agree with a template window in some band makes
the template a candidate at that place; the shingles there are then compared
exactly.  A window as like its template as the threshold asks agrees in a
band with a probability above 0.999 (see ``hit_probability``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuetrail.llm.license_templates import TEMPLATES, usual_statements

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Shingles; up to this length a single word may tell one license or version
# from another, so all must be there.
LONGEST_STATEMENT = 12
BANDS, ROWS = 12, 2
LARGEST_WINDOW = 16  # shingles; windows come in powers of two up to this
GROUP_SHINGLES = 50_000  # searched at once, so that the arrays stay in the processor's cache
RESULT = "doc_id string, license string, start_word long, end_word long, containment double"

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def hit_probability(containment: float = CONTAINMENT, bands: int = BANDS, rows: int = ROWS) -> float:
    """Chance that equally long windows sharing this part of their shingles agree in some band."""
    alike = containment / (2 - containment)
    return 1 - (1 - alike**rows) ** bands


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash per run of ``size`` words; words are lower-cased runs of letters and digits."""
    words = _WORD.findall((text or "").encode("utf-8").lower())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(len(words) - size + 1, 0)
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + n]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


def band_keys(shingles: np.ndarray, widths: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Band number, window width and one key per window start, for every band and width."""
    seeds = np.random.default_rng(7).integers(1, 2**63, size=(BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
    for band in range(BANDS):
        least = [(s := shingles * seed) ^ (s >> np.uint64(32)) for seed in seeds[band]]
        width = 1
        while True:
            if width in widths:
                key = least[0]
                for row in least[1:]:
                    key = key * _ODD ^ row
                yield band, width, key
            width *= 2
            if width > max(widths, default=0) or len(least[0]) <= width // 2:
                break
            # The least value of a window is that of its two halves.
            least = [np.minimum(v[: -(width // 2)], v[width // 2 :]) for v in least]


class TemplateIndex:
    """Band keys of every template window, with the window's place in its template."""

    def __init__(self, templates: tuple[tuple[str, str], ...]) -> None:
        self.names = [name for name, _ in templates]
        self.shingles = [shingle_hashes(text) for _, text in templates]
        self.places: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
        widths = set()
        for number, shingles in enumerate(self.shingles):
            if not len(shingles):
                raise ValueError(f"template {self.names[number]} is shorter than {SHINGLE_WORDS} words")
            width = min(LARGEST_WINDOW, 1 << (len(shingles).bit_length() - 1))
            widths.add(width)
            for band, _, keys in band_keys(shingles, [width]):
                starts = {*range(0, len(keys), max(1, width // 2)), len(keys) - 1}
                for start in starts:
                    self.places.setdefault((band, width, int(keys[start])), []).append((number, start))
        self.widths = sorted(widths)
        keys_at: dict[tuple[int, int], list[int]] = {(b, w): [] for b in range(BANDS) for w in self.widths}
        for band, width, key in self.places:
            keys_at[band, width].append(key)
        self.known = {at: np.unique(np.array(keys, dtype=np.uint64)) for at, keys in keys_at.items()}
        # One bit per top 16 bits of a key rules out nearly every window at once.
        self.likely = {}
        for at, keys in self.known.items():
            self.likely[at] = np.zeros(1 << 16, dtype=bool)
            self.likely[at][keys >> np.uint64(48)] = True

    def find(self, texts: list[np.ndarray], threshold: float) -> Iterator[tuple[int, str, int, int, float]]:
        """Licenses in some texts' shingles: text number, name, first and last shingle (exclusive), containment.

        The texts are searched as one array; windows that reach over the end
        of a text are sorted out by the exact comparison.
        """
        ends = np.cumsum([len(t) for t in texts])
        shingles = np.concatenate(texts) if texts else np.zeros(0, dtype=np.uint64)
        candidates: dict[int, set[tuple[int, int]]] = {}
        for band, width, keys in band_keys(shingles, self.widths):
            hits = np.flatnonzero(self.likely[band, width][keys >> np.uint64(48)])
            for at in hits[np.isin(keys[hits], self.known[band, width])]:
                text = int(np.searchsorted(ends, at, "right"))
                first = int(ends[text]) - len(texts[text])
                for number, start in self.places[band, width, int(keys[at])]:
                    candidates.setdefault(text, set()).add((number, max(0, int(at) - start - first)))
        for text, places in sorted(candidates.items()):
            yield from ((text, *found) for found in self._verify(texts[text], places, threshold))

    def _verify(
        self, shingles: np.ndarray, places: set[tuple[int, int]], threshold: float
    ) -> list[tuple[str, int, int, float]]:
        scored = []
        for number, start in places:
            template = self.shingles[number]
            short = len(template) <= LONGEST_STATEMENT
            # Inserted or missing words shift what follows them, so a longer stretch is compared.
            shift = 0 if short else len(template) // 4
            low = max(0, start - shift)
            part = shingles[low : start + len(template) + shift]
            order = np.argsort(template, kind="stable")
            place = order[np.searchsorted(template, part, sorter=order).clip(max=len(template) - 1)]
            at = np.arange(low, low + len(part))
            same = (template[place] == part) & (np.abs(at - place - start) <= shift if shift else True)
            if not same.any():
                continue
            share = len(np.unique(part[same])) / len(np.unique(template))
            if share >= (1.0 if short else threshold):
                first, end = int(at[same][0]), int(at[same][-1]) + 1
                # Of equally short statements the later one holds the version.
                scored.append((-share * len(template), -first if short else first, first, end, number, share))
        taken: list[tuple[str, int, int, float]] = []
        rest = SHINGLE_WORDS - 1  # words of a place after its last shingle's first
        for *_, start, end, number, share in sorted(scored):  # of overlapping places the one that explains most stands
            if all(end + rest <= a or start >= b + rest for _, a, b, _ in taken):
                taken.append((self.names[number], start, end, share))
        return sorted(taken, key=lambda x: x[1:3])


@cache
def template_index(templates: tuple[tuple[str, str], ...]) -> TemplateIndex:
    """One index per Python worker."""
    return TemplateIndex(templates)


def _groups(batch: pd.DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and shingles of the batch's documents, about GROUP_SHINGLES at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        ids.append(doc_id)
        texts.append(shingle_hashes(text))
        size += len(texts[-1])
        if size >= GROUP_SHINGLES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, threshold: float = CONTAINMENT
) -> DataFrame:
    """One row per license found: ``doc_id``, ``license``, its words' range and the ``containment``.

    Without ``templates``, looks for the known notices and texts and the usual
    short statements.  Documents without a license, also NULL and empty texts, give no row;
    repeated rows are each scanned.
    """

    wanted = (*(TEMPLATES if templates is None else templates).items(),)
    if templates is None:
        wanted += (*usual_statements(SHINGLE_WORDS),)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = template_index(wanted)
        for batch in batches:
            rows = [
                (ids[at], name, start, end + SHINGLE_WORDS - 1, share)
                for ids, texts in _groups(batch)
                for at, name, start, end, share in index.find(texts, threshold)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start_word", "end_word", "containment"])

    # Ids pass as text: pandas would round large numbers that stand next to a NULL.
    found = docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(run, RESULT)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
