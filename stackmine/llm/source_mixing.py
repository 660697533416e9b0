"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate that brings its share of the text to a target.
A document is repeated as often as a Poisson distribution with that mean says, inverted at a
uniform number hashed from the document and a seed.  So each document is decided alone, a
rerun gives the same corpus, and no source passes through one task.  The copies are then
dealt out over all partitions in hashed order.

Rows without a source form a source of their own.  Null texts count as empty; a document
counts for its characters plus one, so a source of empty texts has a size as well.  Repeated
rows are repeated alike.  All columns of the input are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackmine.llm.texts import unused
from stackmine.sources.tables import read_table

BROADCAST_SOURCES = 5_000


def hashed_uniform(*values: Column) -> Column:
    """A number in [0, 1) from the upper 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0 ** -53)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """(source, rate): the mean number of copies of a source's documents.

    ``weights`` are target shares of the text; a source without one is left out.  Without
    ``weights`` a source's share follows its size to the power ``smoothing``.  The corpus
    keeps its total size.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        if weights:
            weight = F.coalesce(F.create_map(*[F.lit(x) for item in weights.items() for x in item])[F.col("source")], weight)
    everything = Window.partitionBy()  # one row for each source
    weighted = sizes.withColumn("weight", weight.cast("double"))
    return weighted.where("weight > 0").select(
        "source", (F.col("weight") / F.sum("weight").over(everything) * _total(docs) / F.col("size")).alias("rate"))


def _total(docs: DataFrame) -> Column:
    """The size of the whole corpus as a literal."""
    return F.lit(float(docs.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).first()[0] or 0))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """(source, first, bounds): the cumulative Poisson probabilities of first, first + 1, ...

    The counts reach more than nine deviations to both sides of the mean, which leaves out
    less than the resolution of the uniform numbers.
    """
    reach = 9 * F.sqrt("rate")
    first = F.greatest(F.floor(F.col("rate") - reach - 20), F.lit(0))
    counts = rates.withColumn("first", first).withColumn(
        "count", F.explode(F.sequence("first", F.ceil(F.col("rate") + reach + 40))))
    upward = Window.partitionBy("source").orderBy("count")
    # Each probability is the one before times rate / count.
    step = F.when(F.col("count") == F.col("first"), F.lit(0.0)).otherwise(F.log(F.col("rate") / F.col("count")))
    weighed = counts.withColumn("weight", F.exp(F.sum(step).over(upward)))
    summed = weighed.withColumn("upto", F.sum("weight").over(upward) / F.sum("weight").over(Window.partitionBy("source")))
    return summed.groupBy("source", "first").agg(F.array_sort(F.collect_list("upto")).alias("bounds"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                seed: int = 17, copy: str | None = None) -> DataFrame:
    """The documents repeated to the target weights, in shuffled order.

    ``copy`` names a column for the number of the copy, from 0.
    """
    names = docs.columns
    source, first, bounds = (unused(names, n) for n in ("_source", "_first", "_bounds"))
    number, order = copy or unused(names, "_copy"), unused(names, "_order")
    tables = poisson_tables(repetition_rates(docs, weights, smoothing)).select(
        F.col("source").alias(source), F.col("first").alias(first), F.col("bounds").alias(bounds))
    if docs.select("source").distinct().count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)
    at = hashed_uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = F.col(first) + F.size(F.filter(bounds, lambda bound: bound <= at))
    dealt = (docs.join(tables, docs["source"].eqNullSafe(F.col(source)))
             .select(*[docs[n] for n in names], F.posexplode(F.array_repeat(F.lit(True), copies.cast("int"))).alias(number, source))
             .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("text"), F.col(number)))
             .repartition(F.col(order)).sortWithinPartitions(order))
    return dealt.select(*names, *([number] if copy else []))


def source_mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus with source shares smoothed by a square root."""
    return mix_sources(read_table(spark, folder, "documents"), copy="copy")
