"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a repetition rate: the number of rows it should have over
the number it has. Each document is then repeated k times, with k drawn from
the Poisson distribution of that mean by inverting it at a number hashed from
the document's id and a seed. So every document decides for itself, with no
count or sort across the source, a run with the same seed gives the same mix,
and the parts of a corpus can be mixed apart from each other.

Only Spark's own functions are used. The texts move once, in the final
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

# A temperature below 1 lifts small sources and lowers large ones.
TEMPERATURE = 0.7
SEED = 20240101


def uniform(*columns: Column, seed: int) -> Column:
    """A number in [0, 1) hashed from the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") * F.lit(2.0 ** -53)


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2... under the Poisson distribution,
    as far as a double can tell them from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.ln(rate) - F.ln(k.cast("double"))
        total = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"])


def repetition_rates(docs: DataFrame, source: str = "source", weights: DataFrame | None = None,
                     rows: int | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """(source, rate): how often each source's documents should occur on
    average.

    ``weights`` (source, weight) holds the target shares, in any scale; a
    source without a weight, or with a null one, gets none. By default a
    source's weight is its number of rows to the power of ``temperature``.
    ``rows`` is the size of the mix, by default that of ``docs``. Null is a
    source like any other.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(temperature)))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double"))
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("given")), "left")
    weighted = saved(weighted.select("source", "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
                                     .alias("weight")), "source-weights")
    total = weighted.agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).first()
    size = float((rows if rows is not None else total.n) or 0)
    share = F.col("weight") / F.lit(total.weight or 1.0)
    return weighted.select("source", (F.lit(size) * share / F.col("n")).alias("rate"))


def mixed(docs: DataFrame, source: str = "source", id_column: str = "doc_id",
          weights: DataFrame | None = None, rows: int | None = None,
          temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """``docs`` repeated to the target weights, in random order.

    Adds ``copy`` (1 for a document's first occurrence) and ``position``, the
    hash that the output is ordered by; columns of these names are replaced.
    Rows that repeat an id are repeated alike, and null ids too. Documents
    drawn zero times are left out: that is how a source gets smaller. An
    empty table gives an empty mix.
    """
    rates = repetition_rates(docs, source, weights, rows, temperature)
    steps = saved(rates.select(F.col("source").alias("rate_source"),
                               poisson_steps(F.col("rate")).alias("steps")), "poisson-steps")
    # The documents' columns stay together, so that none can clash with the helpers.
    together = docs.drop("copy", "position").select(F.struct("*").alias("doc"))
    doc_id = F.col("doc")[id_column]
    times = F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    return (together.join(steps, F.col("doc")[source].eqNullSafe(F.col("rate_source")))
            .where(F.col("steps").isNotNull())
            .withColumn("draw", uniform(doc_id, seed=seed))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), times)))
            .where("copy > 0")
            .select("doc.*", "copy", F.xxhash64(F.lit(seed + 1), doc_id, F.col("copy")).alias("position"))
            .repartition("position")
            .sortWithinPartitions("position"))
