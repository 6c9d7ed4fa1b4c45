"""Mixing sources to target weights by repeating and thinning documents.

Each source gets a share of the mix by its weight, but never more than
``max_repeats`` times its own words; what a full source can't take is shared
again among the others by weight.  A source's repetition rate is target over
size.  Every document is emitted floor(rate) times, plus one more time with
probability equal to the fraction, decided by a hash of the document and a
seed, so that a rerun makes the same mix.  Few long documents can push such a
draw off its target; therefore several seeds are tried per source in one
aggregation and the one that comes nearest is used.

A null text has no words, a null source is a source of its own, and repeated
rows get the same number of copies.  Only sums per source are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.batches import BLANKS, table
from emporia.operators.lineage import materialize


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Weights repeat over the sources in code-point order, null last.  A source is
    full when the level (words for a unit of weight) reaches its limit; taking the
    sources by limit per weight, the level is highest where the last full one is
    passed.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left_words = F.sum("source_size").over(everything) * F.lit(share) - (F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
    left_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = limits.withColumn("level", left_words / left_weight).withColumn("level", F.max("level").over(everything))
    return level.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate), plus one if the hashed draw in [0, 1) is below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def plan_mix(sized: DataFrame, weights=(3, 1, 2), share: float = 1.5, max_repeats: float = 2.0, seeds: int = 32) -> DataFrame:
    """(source, source_size, target, rate, seed), one row per source, from (source, size, key) per document."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(targets.withColumn("rate", rate))
    trials = [F.sum(F.col("size") * copies(F.col("rate"), F.col("key"), F.lit(s))).alias(f"words_{s}") for s in range(seeds)]
    drawn = with_source(sized, targets.select("source", "rate")).groupBy("source").agg(*trials)
    misses = with_source(drawn, targets.drop("rate"))
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"words_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(seeds)]))
    return materialize(with_source(targets, misses.select("source", nearest["seed"].alias("seed"))))


def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``source``, null equal to null; one row per source on the right."""
    right = right.withColumnRenamed("source", "__source")
    return left.join(right, left["source"].eqNullSafe(right["__source"])).drop("__source")


def sized_documents(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", "source", word_count("text").alias("size"), document_key().alias("key")))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix: each row of ``docs`` as many times as its source's rate asks for; settings as in ``plan_mix``."""
    plan = plan_mix(sized_documents(docs), **settings).select("source", F.struct("rate", "seed").alias("__plan"))
    times = copies(F.col("__plan.rate"), document_key(), F.col("__plan.seed"))
    repeated = with_source(docs, plan).withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    sized = sized_documents(table(spark, source, "documents"))
    taken = F.col("size") * copies(F.col("rate"), F.col("key"), F.col("seed"))
    return with_source(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
