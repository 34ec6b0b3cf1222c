"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its target share of
the corpus.  A document's number of copies is a Poisson draw with that mean,
made by inverting the distribution at a number hashed from the document's id
(its text if it has none),
so a rerun or a lost executor gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuetrail.session import StagedTables

SEED = 17
TEMPERATURE = 0.5
# A larger mean is drawn as a sum of draws of at most this mean, which has the
# same distribution and keeps exp(-mean) within a double.
LARGEST_MEAN = 100.0


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """``source_key``, ``rate`` per source; the mixture keeps the corpus's number of characters.

    ``weights`` gives target shares by source, and sources without one get
    none.  By default a source's share follows its size to the power of
    ``temperature``, which lifts small sources over large ones.
    """
    sizes = docs.groupBy(source_key().alias("source_key")).agg(
        F.sum(F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))).alias("chars")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("chars", F.lit(temperature)))
    else:
        named = [(f"={name}", float(weight)) for name, weight in weights.items()]
        targets = docs.sparkSession.createDataFrame(named, "source_key string, weight double")
        weighted = sizes.join(targets, "source_key", "left").na.fill(0.0, ["weight"])
    total = sizes.agg(F.sum("chars")).first()[0] or 0
    weight = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return weighted.select("source_key", (F.col("weight") / weight * total / F.col("chars")).alias("rate"))


def source_key(source: str = "source") -> Column:
    """A join key that keeps a NULL source apart from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def poisson_steps(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2 ... up to where a double reaches 1."""
    count = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    state = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), count),
        state,
        lambda s, k: F.struct(
            (s["p"] * mean / k).alias("p"),
            (s["sum"] + s["p"] * mean / k).alias("sum"),
            F.concat(s["steps"], F.array(s["sum"] + s["p"] * mean / k)).alias("steps"),
        ),
        lambda s: s["steps"],
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = TEMPERATURE,
    seed: int = SEED,
) -> DataFrame:
    """Every document repeated by its draw, in random order, with the added column ``copy`` (from 1).

    Columns of ``docs`` stay, except one that is called ``copy`` too; rows with
    equal id and text get equal draws.  Documents without a source form one
    source, and an empty or NULL text counts like any other.
    """
    rates = source_rates(docs, weights, temperature)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    steps = StagedTables(docs.sparkSession, "mixing").keep(
        rates.withColumn("_draws", draws).select(
            F.col("source_key").alias("_source"), "_draws", poisson_steps(F.col("rate") / F.col("_draws")).alias("_steps")
        )
    )

    # Hashing skips NULLs, so the text counts only where there is no id.
    text = F.when(F.col("row.doc_id").isNull(), F.col("row.text"))

    def draw(number: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("row.doc_id", text, number, F.lit(seed)), 11) / float(1 << 53)
        return F.size(F.filter("_steps", lambda step: step <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda total, i: total + draw(i))
    columns = [c for c in docs.columns if c != "copy"]
    repeated = (
        docs.select(F.struct("*").alias("row"))
        .join(steps, source_key("row.source") == F.col("_source"))
        .withColumn("_copies", copies)
        .where(F.col("_copies") > 0)
        .select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    )
    # Random partition and random order inside it: a global shuffle in one exchange.
    place = F.xxhash64("row.doc_id", text, "copy", F.lit(seed + 1))
    mixed = repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    return mixed.select(*[F.col("row")[c].alias(c) for c in columns], "copy")
