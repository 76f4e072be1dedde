"""Mixing sources to target weights by repeating documents a random number of times.

Every source gets a mean number of repetitions: its target share of the characters divided
by its present one. A document's own number is drawn from the Poisson distribution with
that mean, by inverting it at a uniform number hashed from the document and a seed. The
draw needs no state, so a lost task repeats it exactly. Copies then shuffle globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import quoted
from ledgerlens.sources.workspace import ensure_checkpoint_dir

# A mean above this is drawn as a sum of equal parts, which keeps each table short.
LARGEST_MEAN = 16.0
# Up to so many sources, their tables (about 600 bytes each) are sent to every task.
SENT_SOURCES = 10_000
# Terms of a table; beyond them a draw with mean 16 has a chance under 1e-15.
TERMS = 70


def uniform(*values: Column) -> Column:
    """A number in [0, 1) from a hash of the values: 53 bits, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11).cast("double") / F.lit(float(1 << 53))


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per source (null is one as well) its characters; each document adds one more, so that
    a source of empty texts has a size."""
    return docs.groupBy(F.col(quoted(source_col)).alias("source")).agg(
        F.sum(F.coalesce(F.length(F.col(quoted(text_col))), F.lit(0)) + 1)
        .cast("double").alias("size"))


def smoothed_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights that shrink large sources and lift small ones: size to a power."""
    return sizes.withColumn("weight", F.pow("size", F.lit(exponent)))


def repetition_rates(weighted: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Mean repetitions per source, so that characters follow the weights.

    ``weighted`` has ``source``, ``size`` and ``weight``; the mixture holds ``epochs`` times
    the characters of the input. Adds ``parts`` and ``table``: the cumulative Poisson
    distribution for one of that many equal parts of the mean.
    """
    weighted = weighted.checkpoint()
    totals = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    rate = (F.col("weight") / F.lit(totals["weight"] or 1.0)
            * F.lit(epochs * (totals["size"] or 0.0)) / F.col("size"))
    start = F.exp(-F.col("part_mean"))
    # Each term of the distribution is the one before times mean / count.
    table = F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)),
        F.struct(start.alias("term"), F.array(start).alias("sums")),
        lambda acc, k: F.struct(
            (acc["term"] * F.col("part_mean") / k).alias("term"),
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1)
                                          + acc["term"] * F.col("part_mean") / k)).alias("sums")),
        lambda acc: acc["sums"])
    return (weighted.withColumn("rate", rate)
            .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
            .withColumn("part_mean", F.col("rate") / F.col("parts"))
            .withColumn("table", table)
            .select("source", "size", "weight", "rate", "parts", "table"))


def _repetitions(seed: int, key: Column) -> Column:
    """Poisson draws by inversion: how many cumulative terms lie at or below the number."""
    def draw(part: Column) -> Column:
        u = uniform(F.lit(seed), key, part)
        return F.size(F.filter("_table", lambda p: p <= u))
    return F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
                       lambda total, part: total + draw(part))


def mix_sources(docs: DataFrame, weighted: DataFrame | None = None, epochs: float = 1.0,
                seed: int = 7, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", copy_col: str = "copy") -> DataFrame:
    """``docs`` repeated so that sources approach their target weights, in random order.

    ``weighted`` gives ``source``, ``size`` and ``weight``; by default sizes are taken from
    ``docs`` and smoothed. Sources missing from it are left out. ``copy_col`` numbers a
    document's copies from 1. Rows with equal id and text are drawn alike; null ids and
    sources are values like any other. An empty table gives an empty mixture.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    weighted = weighted if weighted is not None else smoothed_weights(
        source_sizes(docs, source_col, text_col))
    rates = repetition_rates(weighted).select(
        F.col("source").alias("_source"), F.col("parts").alias("_parts"),
        F.col("table").alias("_table")).checkpoint()
    # With few sources no document has to move to meet its table. With more, Spark shuffles
    # both sides by source and splits sources with very many documents.
    if rates.count() <= SENT_SOURCES:
        rates = F.broadcast(rates)
    key = F.struct(F.col(quoted(id_col)), F.xxhash64(F.col(quoted(text_col))))
    kept = [F.col(quoted(c)) for c in docs.columns if c.lower() != copy_col.lower()]
    drawn = (docs.join(rates, F.col(quoted(source_col)).eqNullSafe(F.col("_source")), "inner")
             .withColumn("_times", _repetitions(seed, key)).filter("_times > 0"))
    copies = drawn.select(*kept, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias(copy_col))
    place = F.xxhash64(F.lit(seed + 1), key, F.col(copy_col))
    return (copies.withColumn("_place", place).repartition("_place")
            .sortWithinPartitions("_place").drop("_place"))
