"""Personal data spans by weak supervision.

Strict patterns find emails, IP addresses, payment cards and international
phone numbers; these spans always stand.  Looser patterns propose further
candidates, on which three labelers vote: a format rule, a gazetteer of known
prefixes and domains, and the words ahead.  Expectation-maximisation over the
vote patterns estimates how reliable each labeler is, and its posteriors
train a classifier on the span's shape and on what the labelers saw in it,
which takes the final decision.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuetrail.llm.spans import SPAN, find_spans, in_order
from valuetrail.session import StagedTables

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "national_id", "local_phone", "iban"]

# Candidates beyond the strict patterns, and the format a valid one has.
LOOSE_PATTERNS = {
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+.()-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
    "iban": r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?![A-Z0-9])",
}
STRICT = {
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "local_phone": r"^\(?[2-9][0-9]{2}\)?[\x20.-]?[2-9]",
    "iban": r"^[A-Z]{2}[0-9]{2}.{11,}$",
}
# Country codes that issue such account numbers, and area codes for free calls.
KNOWN = {
    "national_id": r"^[0-7]",
    "local_phone": r"^\(?(?:800|888|877|866|855|844|833|212|213|312|415|617|718)",
    "iban": r"^(?:DE|FR|ES|IT|NL|BE|AT|CH|GB|IE|PT|PL|SE|DK|FI|NO|LU)",
}
CONTEXT = r"(?:phone|tel|call|mobile|fax|ssn|social|iban|account|konto|contact|id)[^a-z]{0,6}(?:is|no|number)?[^a-z]{0,4}$"
LABELERS = ["format", "gazetteer", "context"]
EM_ROUNDS = 12


def base_spans(text: Column) -> Column:
    """Spans of the four strict kinds, by kind and start.

    Patterns start only where a run of their characters starts, or right after
    the last match, so long runs are read once.
    """
    email = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ip = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
    card = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
    phone = r"\+[0-9][\x20().0-9-]+[0-9]"
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?"
    digits = lambda s: F.regexp_replace(s["hit"], "[^0-9]", "")
    return F.concat(
        find_spans(text, "email", email),
        F.filter(find_spans(text, "ip", ip), lambda s: s["hit"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        F.filter(
            find_spans(text, "card", card),
            lambda s: F.when(F.length(digits(s)) <= 19, luhn_valid(digits(s))).otherwise(False),
        ),
        F.filter(find_spans(text, "phone", phone), lambda s: F.length(digits(s)).between(9, 15)),
    )


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)
    each = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(backwards, i, F.lit(1)).cast("int") * (2 - i % 2)
    total = F.aggregate(each, F.lit(0), lambda sum_, i: sum_ + value(i) - F.when(value(i) > 9, 9).otherwise(0))
    return total % 10 == 0


def votes(span: Column) -> list[Column]:
    """One 0/1 vote per labeler for a candidate span."""
    pick = lambda table: reduce(
        lambda rest, kind: F.when(span["kind"] == kind, span["hit"].rlike(table[kind])).otherwise(rest),
        table, F.lit(False),
    )
    return [pick(STRICT).cast("int"), pick(KNOWN).cast("int"), span["before"].rlike(CONTEXT).cast("int")]


def span_features(span: Column) -> list[Column]:
    """What the classifier sees: kind, the text with digits and letters masked, a mark ahead, and the votes."""
    return [
        span["kind"],
        F.regexp_replace(F.regexp_replace(span["hit"], "[0-9]+", "0"), "[A-Z]+", "A"),
        span["before"].rlike(r"[:=#]\x20?$").cast("string"),
        *[vote.cast("string") for vote in votes(span)],
    ]


def fit_labelers(voted: DataFrame, rounds: int = EM_ROUNDS) -> dict:
    """EM for a two-class mixture over a table of vote patterns (columns of LABELERS and ``n``).

    At most eight patterns exist, so each round is one tiny aggregate.  Returns
    the share of true spans and each labeler's vote rate on true and false ones.
    """
    model = {"prior": 0.5, "true": [0.8] * len(LABELERS), "false": [0.2] * len(LABELERS)}
    for _ in range(rounds):
        p = posterior(model, [F.col(name) for name in LABELERS])
        yes, no = F.sum(p * F.col("n")), F.sum((1 - p) * F.col("n"))
        row = voted.agg(
            yes, no,
            *[F.sum(p * F.col("n") * F.col(name)) for name in LABELERS],
            *[F.sum((1 - p) * F.col("n") * F.col(name)) for name in LABELERS],
        ).first()
        if row[0] is None:
            break
        k = len(LABELERS)
        # One imagined vote each way keeps the rates off 0 and 1.
        model = {
            "prior": (row[0] + 1) / (row[0] + row[1] + 2),
            "true": [(x + 1) / (row[0] + 2) for x in row[2 : 2 + k]],
            "false": [(x + 1) / (row[1] + 2) for x in row[2 + k :]],
        }
    return model


def posterior(model: dict, vote: list[Column]) -> Column:
    """Probability that a span with these votes is personal data."""
    odds = F.lit(math.log(model["prior"] / (1 - model["prior"])))
    for v, t, f in zip(vote, model["true"], model["false"]):
        odds = odds + F.when(v == 1, math.log(t / f)).otherwise(math.log((1 - t) / (1 - f)))
    return 1 / (1 + F.exp(-odds))


def feature_weights(candidates: DataFrame, model: dict) -> tuple[dict[str, float], float]:
    """Naive Bayes with the posteriors as soft labels: the log odds that each feature adds, and the prior ones.

    The patterns bound the distinct features, so they are a small table.
    """
    features = F.posexplode(F.array(*span_features(F.col("span")))).alias("at", "value")
    sums = (
        candidates.select(posterior(model, votes(F.col("span"))).alias("p"), features)
        .groupBy("at", "value")
        .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
        .collect()
    )
    yes, no = (sum(row[name] for row in sums if row["at"] == 0) for name in ("yes", "no"))
    kinds = Counter(row["at"] for row in sums)
    # One imagined span for each value keeps the rates off 0.
    return {
        f"{row['at']}:{row['value']}": math.log(
            (row["yes"] + 1) / (yes + kinds[row["at"]]) * (no + kinds[row["at"]]) / (row["no"] + 1)
        )
        for row in sums
    }, math.log((yes + 1) / (no + 1))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (strict spans) and ``spans`` (those and the accepted candidates).

    One row per row of ``docs``; a NULL text counts as empty.
    """
    staged = StagedTables(docs.sparkSession, "personal-data")
    source = F.coalesce(F.col(text), F.lit(""))
    loose = F.concat(*[find_spans(source, kind, pattern) for kind, pattern in LOOSE_PATTERNS.items()])
    read = staged.keep(docs.select("doc_id", base_spans(source).alias("base"), loose.alias("loose")))
    candidates = read.select(F.explode("loose").alias("span"))
    voted = candidates.select(*[v.alias(name) for v, name in zip(votes(F.col("span")), LABELERS)])
    model = fit_labelers(staged.keep(voted.groupBy(*LABELERS).agg(F.count(F.lit(1)).alias("n"))))
    accepted = F.array().cast(f"array<{SPAN}>")
    weights, prior = feature_weights(candidates, model)
    if weights:
        table = F.create_map(*[F.lit(x) for item in weights.items() for x in item])

        def score(span: Column) -> Column:
            return reduce(add, [table[F.concat(F.lit(f"{i}:"), f)] for i, f in enumerate(span_features(span))]) + prior

        accepted = F.filter("loose", lambda span: score(span) > 0)
    return read.select("doc_id", "base", in_order(F.concat("base", accepted), KINDS, by_kind=True).alias("spans"))
