"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule names a ratio of the text (length, symbols, stop words or lines)
and the range it may lie in.  All ratios come from built-in functions, so a
document is judged where it is read, without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# The commonest function words of English, French, German and Spanish.  Texts
# in other languages are not held to them.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in a is that it for on with as are this "
    "le la les de des et un une en que pour dans est "
    "der die das und ein eine zu den von mit nicht ist "
    "el los las y del por con para una se"
).split()

# ratio, smallest and largest value that a document may have (None: no bound)
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("stop_words", 2.0, None),
    ("dup_line_share", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs`` in a struct) and ``measures``, a struct of word, symbol, line and repetition counts.

    A NULL text counts as empty.  Words are runs of anything but ASCII white
    space.  ``n_repeat_words`` counts the words inside three-word windows that
    occur more than once; windows are compared by hashes of 64 bits less the
    bits of the word count, so a chance match is below one in a million even
    for 20,000 words.  The struct passes through ``explode``, which keeps later
    filters on it from being pushed down and recomputing the arrays.
    """
    source = F.coalesce("row.text", F.lit(""))
    stop_words = F.size(F.array_intersect(F.transform("_q.words", F.lower), F.lit(STOP_WORDS)))
    if "lang" in docs.columns:
        language = F.lower(F.regexp_extract("row.lang", "^[A-Za-z]*", 0))
        stop_words = F.when(F.coalesce(language, F.lit("")).isin("", *STOP_WORD_LANGUAGES), stop_words)
    words = F.array_remove(F.split(source, SPACES, -1), "")
    lines = F.filter(F.split(source, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("_q", F.struct(words.alias("words"), lines.alias("lines")))
        .withColumn("_n", F.size("_q.words").cast("long"))
        .withColumn("_bits", F.length(F.bin("_n")))
        .withColumn(
            "_windows",
            F.expr(
                "sort_array(transform(slice(_q.words, 1, greatest(int(_n) - 2, 0)), (w, i) -> coalesce("
                "shiftleft(xxhash64(w, _q.words[i + 1], _q.words[i + 2]), _bits) | i, 0L)))"
            ),
        )
        .withColumn(
            "_repeats",
            F.expr(
                "sort_array(transform(filter(_windows, (x, i) -> coalesce("
                "shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits), false) or coalesce("
                "shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits), false)), "
                "x -> x & (shiftleft(1L, _bits) - 1)))"
            ),
        )
        .withColumn(
            "measures",
            F.explode(F.array(F.struct(
                F.col("_n").alias("n_words"),
                F.length(F.array_join("_q.words", "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(source, f"[^{SYMBOLS[1:]}", "")).cast("long").alias("n_symbols"),
                (F.size("_q.lines") - F.size(F.array_distinct("_q.lines"))).cast("long").alias("n_dup_lines"),
                F.expr(
                    "aggregate(transform(_repeats, (p, i) -> least(3L, coalesce(get(_repeats, i + 1) - p, 3L))), "
                    "0L, (total, x) -> total + x)"
                ).alias("n_repeat_words"),
                F.size("_q.lines").cast("long").alias("n_lines"),
                stop_words.alias("stop_words"),
            ))),
        )
        .select("row", "measures")
    )


def ratios(measures: Column) -> dict[str, Column]:
    """The named ratios that rules can refer to, from a ``measures`` struct."""
    words = F.greatest(measures["n_words"], F.lit(1))
    return {
        "mean_word_chars": measures["word_chars"] / words,
        "symbols_per_word": measures["n_symbols"] / words,
        "stop_words": measures["stop_words"].cast("double"),
        "dup_line_share": measures["n_dup_lines"] / F.greatest(measures["n_lines"], F.lit(1)),
    }


def compile_rules(rules: tuple[tuple[str, float | None, float | None], ...], measures: Column) -> Column:
    """One boolean expression that is true where every rule holds; a rule on a NULL ratio does not apply."""
    known = ratios(measures)
    bounds = [known[name] >= low for name, low, _ in rules if low is not None]
    bounds += [known[name] <= high for name, _, high in rules if high is not None]
    return reduce(Column.__and__, [F.coalesce(bound, F.lit(True)) for bound in bounds], F.lit(True))


def judge_quality(
    docs: DataFrame,
    rules: tuple[tuple[str, float | None, float | None], ...] = RULES,
    min_words: int = MIN_WORDS,
    max_repeat_share: float = MAX_REPEAT_SHARE,
) -> DataFrame:
    """Add the text counts, ``base_failed`` and ``kept`` to ``docs``.

    ``base_failed`` marks texts that are too short or mostly repetition;
    ``kept`` is true for the others that also meet every rule.  Columns of
    ``docs`` with the names of the results are replaced; others stay, repeated
    rows included.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    m = F.col("measures")
    results = [*names, "base_failed", "kept"]
    failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > max_repeat_share * m["n_words"])
    return (
        with_text_counts(docs)
        .select(
            *[F.col("row")[c].alias(c) for c in docs.columns if c not in results],
            *[m[name].alias(name) for name in names],
            failed.alias("base_failed"),
            (~failed & compile_rules(rules, m)).alias("kept"),
        )
    )
