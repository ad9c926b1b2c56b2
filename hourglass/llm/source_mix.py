"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, divided by its quality weight; the
smallest keys of a source are its sample. A source whose target exceeds its size
gives whole epochs first and a sample for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.plans.materialize import materialize

KEY_BINS = 1024


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """A sampling weight between 0.05 and 1 that falls with the share of markup symbols in a text."""
    plain = F.try_divide(F.length(F.translate(text, "#*$%&|<>", "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(1 - 4 * (1 - plain), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Share the total size among sources by weight; none gets more than `most_epochs` times its size.

    Sources in code-point order (null last) take the weights in turn. What a source
    cannot hold is shared among the others, again by weight: in order of their
    limits, sources are full until one is not. One row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", (most_epochs * F.col("source_size")).cast("double"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rated = limited.withColumn("rate", rate).withColumn("full", F.col("limit") <= F.col("weight") * F.col("rate"))
    level = F.max(F.when(~F.col("full"), F.col("rate"))).over(every)
    return rated.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The documents with struct `mix`: size, source_size, target, copies.

    Sizes are words. `copies` is how often the mix takes the document: the source's
    whole epochs, and one more when its key lies below the source's cut. The cut is
    where the running size of the sorted keys comes nearest to what is left of the
    target. It is found from sums over bins of keys, so only one bin of a source is
    ever sorted, and texts are not shuffled.

    Keys depend on doc_id and seed alone: reruns agree, and rows that repeat a doc_id
    are taken together. A null or empty text has size 0; null is a source of its own.
    """
    draw = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)
    measure = F.struct(word_count().alias("size"), (-F.log(draw) / text_quality()).alias("key"))
    sized = materialize(docs.select("source", measure.alias("m")).select("source", "m.size", "m.key"))
    binned = sized.withColumn("bin", _bin("key"))
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, most_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.expr("nullif(source_size, 0)")), F.lit(0))
    targets = materialize(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = bins.withColumn("through", F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin")))
    split = (
        running.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .where("through >= rest")
        .groupBy("source")
        .agg(F.min(F.struct("bin", (F.col("through") - F.col("bin_size")).alias("before"), "rest")).alias("at"))
        .select(F.col("source").alias("_s"), "at.*")
    )
    last = binned.withColumnRenamed("bin", "_b").join(split, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_b") == F.col("bin")))
    through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    cuts = last.withColumn("through", through).groupBy("source").agg(
        F.min("bin").alias("bin"), F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("cut")
    )
    plan = targets.join(cuts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    plan = materialize(plan.select(F.struct("source", "source_size", "target", "epochs", "rest", "bin", "cut").alias("_plan")))
    joined = docs.withColumn("_m", measure).join(plan, F.col("source").eqNullSafe(F.col("_plan.source")), "left")
    at = _bin("_m.key")
    below = (at < F.col("_plan.bin")) | ((at == F.col("_plan.bin")) & (F.col("_m.key") <= F.col("_plan.cut")))
    extra = F.coalesce((F.col("_plan.rest") > 0) & below, F.lit(False))
    mixed = F.struct(
        F.col("_m.size").alias("size"),
        F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"),
        (F.col("_plan.epochs") + extra.cast("long")).alias("copies"),
    )
    return joined.select(*(docs[c] for c in docs.columns), mixed.alias("mix"))


def _bin(key: str) -> Column:
    """Bins in key order that hold about equal shares of keys drawn with weight 1."""
    return F.floor((1 - F.exp(-F.col(key))) * KEY_BINS).cast("int")
