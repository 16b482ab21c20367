"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source; each source gets a target and so a repetition
rate. A document is taken as often as the rate's whole part says, plus once
more with a probability of the rate's fraction, drawn from a hash of its id.
Of a fixed number of hash seeds each source uses the one whose draw lands
nearest to its target, which keeps small sources with a few long documents
close to it. Everything is DataFrame operations, and reruns draw the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.llm.corpus import broadcast_if_counted_small, documents, word_count
from salesledger.session import saved

WEIGHTS = (5, 2, 1)
SEEDS = 32


def source_targets(
    facts: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source of ``facts`` (source, size): ``source_size`` and ``target``.

    Sources in code-point order, a missing source last, take the weights in
    turn. They split ``share`` of all words by weight; none gets more than
    ``most`` times its own words, and what it can't take goes to the others
    by weight. That is one water level: a source's target is its weight times
    the level, or its limit where that is lower. Sources are met in the order
    in which a rising level reaches their limits, so that running sums give
    the level. One row per source, ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_by_limit = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        facts.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later),
        )
        .withColumn("open_level", F.when(F.col("full_at") > F.col("level"), F.col("level")))
        # The level at the first source that stays below its limit holds for all after it.
        .withColumn("level", F.first("open_level", ignorenulls=True).over(all_by_limit))
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def _chance(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.pmod(F.xxhash64(seed, key), F.lit(1 << 32)) / F.lit(float(1 << 32))


def mixing_plan(
    facts: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """Per source: size, target, the whole part and fraction of its rate, and the seed of its draws.

    ``facts`` holds doc_id, source and size, and should be a saved table.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = broadcast_if_counted_small(
        saved(
            source_targets(facts, weights, share, most)
            .withColumn("whole", F.floor(rate).cast("int"))
            .withColumn("fraction", rate - F.floor(rate))
        )
    )
    extra = [
        F.sum(F.when(_chance(F.col("doc_id"), F.lit(seed)) < F.col("fraction"), F.col("size")).otherwise(0))
        for seed in range(SEEDS)
    ]
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    draws = (
        _with_source(facts, rates)
        .groupBy("source", "source_size", "target", "whole", "fraction")
        .agg(F.array(*extra).alias("extra"))
    )
    misses = F.transform("extra", lambda taken, i: F.struct(F.abs(taken - wanted).alias("miss"), i.alias("seed")))
    return broadcast_if_counted_small(saved(draws.withColumn("seed", F.array_min(misses)["seed"]).drop("extra")))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row; a missing source is a source as well."""
    named = per_source.withColumnRenamed("source", "mixed_source")
    return rows.join(named, rows["source"].eqNullSafe(named["mixed_source"])).drop("mixed_source")


def copies() -> Column:
    """How often a document with its source's plan is taken."""
    return F.col("whole") + F.when(_chance(F.col("doc_id"), F.col("seed")) < F.col("fraction"), 1).otherwise(0)


def size_facts(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count().alias("size")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it, perhaps never.

    Columns stay as they are. Documents without words weigh nothing and follow
    their source's rate; rows with equal ids are drawn alike; an empty table
    stays empty. Texts are not moved between tasks.
    """
    plan = mixing_plan(size_facts(docs), weights, share, most)
    # The document stays whole in one column, so its names can't clash with the plan's.
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document"))
    taken = _with_source(rows, plan).select("document", F.explode(F.array_repeat(F.lit(0), copies())))
    return taken.select("document.*")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that the mix takes of it, beside its source's size and target."""
    facts = size_facts(documents(spark, tables_dir).select("doc_id", "source", "text"))
    return _with_source(facts, mixing_plan(facts)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).cast("long").alias("taken"), "source"
    )
