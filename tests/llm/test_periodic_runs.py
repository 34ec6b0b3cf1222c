"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

from valuetrail.llm.periodic_runs import find_runs, runs_of_texts
from valuetrail.llm.queries import report_runs

DOC = "doc_id long, text string"


def _all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not shorter:
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts():
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 70))]
        if words and rng.random() < 0.7:  # a loop in the middle
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(at, min(len(words), at + rng.randint(1, 60))):
                words[i] = words[at + (i - at) % period]
        texts.append(words)
    return texts


def test_runs_equal_brute_force():
    texts = _texts()
    want = [_all_runs(words) for words in texts]
    assert sum(map(len, want)) > 300
    assert runs_of_texts(texts) == want


def test_report_of_whole_table(spark):
    texts = [None, "", " \n\t ", "one", *(" ".join(words) for words in _texts()[:100]), "x y\n" * 7, "so on " * 50_000]
    rows = [(None if i % 9 == 0 else i // 2, text) for i, text in enumerate(texts)]  # repeated and missing ids
    found = report_runs(spark.createDataFrame(rows, DOC)).collect()
    want = []
    for doc_id, text in rows:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = _all_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want.append((
            doc_id, len(runs), *top, top[0] if top[0] is None else 1000 * top[1] // top[2],
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in dropped)),
        ))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a " * 9, "x")], "doc_id long, text string, found string")
    assert [(r.start, r.length, r.period) for r in find_runs(rows).first().runs] == [(0, 9, 1)]
    assert find_runs(rows.limit(0)).count() == 0
