"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight.  Target over
source size is how often each of its documents should appear: the whole part
is certain (so many copies of every document), the rest is an inclusion
probability.  For the rest each document draws a random number u and is ranked
by its odds u / (1 - u) divided by its inclusion odds p / (1 - p); documents
are taken in that order until the source's remaining words are filled, so the
sample has a fixed size in words.  A preference multiplies a document's
inclusion odds, which makes the probabilities unequal within a source as well;
``by_length`` prefers long documents, which carry more context.

The sample of a source is a prefix of its order, so one cut per source states
every decision.  Running sums over range partitions find the cuts; no source,
however large, is gathered in one task.

Defined cases: null source is a source of its own, last in order; a null text
or one without words has size 0; repeated rows are separate documents; empty
tables give empty results; a document appears at most ``ceiling`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.columns import byte_size, unit_hash, word_count
from starwright.operators.joins import join_small
from starwright.operators.ordered import running_sum_within_groups
from starwright.sources.workspace import materialize

WEIGHTS = (5.0, 2.0, 1.0)


def _odds(p: Column) -> Column:
    return p / (F.lit(1.0) - p)


def by_length() -> Column:
    """Preference that grows with the square root of a text's bytes: long documents lead without crowding out short ones."""
    return F.sqrt(byte_size(F.col("text")))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, ceiling: float = 2.0) -> DataFrame:
    """Per source: source_size and target, in words.

    ``share`` times all words are divided by weight.  No target exceeds
    ``ceiling`` times its source; what is over goes to the others by weight.
    With sources in order of size over weight, those before some point are at
    their ceiling and the rest share one level per unit of weight; the first
    source whose ceiling is not below its level is that point.  The windows
    run over one row per source.
    """
    if share > ceiling:
        raise ValueError("the share of all words must not exceed the ceiling of a source")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("_weight", cycle[((F.row_number().over(by_name) - 1) % len(weights)).cast("int")]).withColumn("_most", F.col("source_size") * ceiling)
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(1))
    levels = weighted.withColumn("_place", F.row_number().over(order)).withColumn(
        "_level", (F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    )
    # A hair of tolerance: rounding must not skip the point when every source is at its ceiling.
    free = F.col("_level") * F.col("_weight") <= F.col("_most") * (1 + 1e-12)
    level = F.min(F.when(free, F.struct("_place", "_level"))).over(all_rows)["_level"]
    return levels.withColumn("_free", level).select("source", "source_size", F.least(F.col("_most"), F.coalesce(F.col("_free") * F.col("_weight"), F.col("_most"))).alias("target"))


def _ranked(docs: DataFrame, preference: Column | None, seed: int) -> DataFrame:
    """doc_id, source, size, _draw: the random odds over the document's preference."""
    draw = _odds(unit_hash(F.lit(seed), "doc_id"))
    if preference is not None:
        draw = draw / F.greatest(F.coalesce(preference.cast("double"), F.lit(1.0)), F.lit(1e-9))
    return docs.withColumn("_draw", draw)


def _source_cuts(sized: DataFrame, weights: Sequence[float], share: float, ceiling: float) -> DataFrame:
    """Per source: target, whole copies, and the last (rank, id) of its sample."""
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = materialize(
        source_targets(sized, weights, share, ceiling)
        .withColumn("_whole", F.floor(ratio))
        .withColumn("_chance", ratio - F.floor(ratio))
        .withColumn("_words_left", F.col("target") - F.floor(ratio) * F.col("source_size")),
        "source-plan",
    )
    part = plan.select(F.col("source").alias("_s"), "_chance", "_words_left").where(F.col("_chance") > 0)
    ranked = join_small(sized, part, sized["source"].eqNullSafe(part["_s"])).withColumn("_rank", F.col("_draw") / _odds(F.col("_chance")))
    summed = running_sum_within_groups(ranked, ["source"], ["_rank", "doc_id"], weight="size", out="_upto")
    taken = summed.where(F.col("_upto") - F.col("size") / 2 <= F.col("_words_left"))
    last = taken.groupBy("source").agg(F.max(F.struct("_rank", "doc_id")).alias("_last")).withColumnRenamed("source", "_s")
    return plan.join(last, plan["source"].eqNullSafe(last["_s"]), "left").drop("_s", "_words_left")


def _with_copies(ranked: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds ``_copies``: the certain ones, and one more up to the source's cut."""
    cuts = cuts.withColumnRenamed("source", "_s")
    joined = join_small(ranked, cuts, ranked["source"].eqNullSafe(cuts["_s"]), "left")
    own = F.struct((F.col("_draw") / _odds(F.col("_chance"))).alias("_rank"), F.col("doc_id"))
    more = F.when((F.col("_chance") > 0) & F.col("_last").isNotNull(), (own <= F.col("_last")).cast("bigint")).otherwise(0)
    return joined.withColumn("_copies", F.coalesce(F.col("_whole"), F.lit(0)) + more).drop("_s", "_chance", "_whole", "_last")


def mix_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, ceiling: float = 2.0, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words, repeats counted)."""
    ranked = _ranked(docs, preference, seed).select("doc_id", "source", word_count(F.col("text")).alias("size"), "_draw")
    sized = materialize(ranked, "sizes")
    cuts = materialize(_source_cuts(sized, weights, share, ceiling), "source-cuts")
    return _with_copies(sized, cuts).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, ceiling: float = 2.0, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, columns unchanged."""
    sized = materialize(_ranked(docs, preference, seed).select("doc_id", "source", word_count(F.col("text")).alias("size"), "_draw"), "sizes")
    cuts = materialize(_source_cuts(sized, weights, share, ceiling), "source-cuts").select("source", "_whole", "_chance", "_last")
    copies = _with_copies(_ranked(docs, preference, seed), cuts)
    return copies.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)
