"""Mixing sources to target weights, with a limit on how often a source may repeat.

Each source's target is its share by weight of all words that the mix shall have.  A
source that would have to repeat more often than allowed is held at that limit, and what
it cannot give is shared among the others by weight, until none exceeds its limit.  A
target then becomes whole repetitions of every document and one more of some of them,
chosen in the order of a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.session import checkpoint_root

#: The mix has so many times the words of the corpus, and no source more than so many of its own.
SHARE, EPOCHS = 1.5, 2.0
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Slices of a source's hash order; only one slice per source is looked at document by document.
SLICES = 1 << 12
#: Parts in which a source's documents are sent to meet their target.
PARTS = 1 << 8


def word_count(text: str) -> Column:
    """The number of words between ASCII white space, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words that the mix takes of each.

    Only totals reach the driver: one row for each round of clamping.
    """
    sources = sources.withColumn("limit", F.col("source_size") * epochs).checkpoint()
    wanted = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)) * share).first()[0]
    level = 0.0  # words for a weight of 1; sources whose limit lies below it are clamped
    while True:
        free = F.col("limit") > F.col("weight") * level
        clamped, weight = sources.agg(F.sum(F.when(~free, F.col("limit"))), F.sum(F.when(free, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", F.least("limit", F.col("weight") * level)).drop("limit")
        raised = (wanted - (clamped or 0.0)) / weight
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least("limit", F.col("weight") * level)).drop("limit")
        level = raised


def weigh_by_order(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with a weight each, dealt in the code-point order of their names, null last.

    One task numbers them; it gets one row for each source, however many documents there are.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")))


def mix_sources(docs: DataFrame, share: float = SHARE, epochs: float = EPOCHS, weights: tuple[float, ...] = WEIGHTS,
                seed: int = 1) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds size (its words), source_size, target (words that the mix takes of its source)
    and repeats, replacing columns of these names.  The words taken of a source differ
    from its target by half a document at most.  A null source is a source like others;
    a null or empty text has no words and is taken as often as its source is repeated in
    whole.  The same rows get the same repeats in every run, and wholly equal rows get the
    same number, so they count as one document here.
    """
    checkpoint_root(docs.sparkSession)
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40))
    sized = docs.withColumn("size", word_count("text")).withColumn("_place", place)
    light = sized.select("source", "size", "_place").checkpoint()
    totals = light.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(weigh_by_order(totals, weights), share, epochs).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)) \
        .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))

    # Sum the source's words slice by slice; the slice where the rest of the target ends gives the last place taken.
    piece = F.floor(F.col("_place") / ((1 << 40) // SLICES))
    sums = light.groupBy("source", piece.alias("_slice")).agg(F.sum("size").alias("_words"))
    by_slice = Window.partitionBy("source").orderBy("_slice")
    cut = sums.withColumn("_after", F.sum("_words").over(by_slice)).withColumn("_before", F.col("_after") - F.col("_words"))
    last = cut.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")) \
        .where("_before < _rest and _after >= _rest").select("c.source", "_slice", "_before", "_rest")
    within = light.withColumn("_slice", piece).alias("l").join(
        last.alias("c"), F.expr("l.source <=> c.source and l._slice = c._slice")) \
        .select("l.source", "_place", "size", "_before", "_rest")
    reached = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("_place"))
    ends = within.withColumn("_sum", reached).where(F.col("_sum") - F.col("size") / 2 <= F.col("_rest")) \
        .groupBy("source").agg(F.max("_place").alias("_last"))
    starts = last.select("source", (F.col("_slice") * ((1 << 40) // SLICES) - 1).alias("_start"))
    plan = targets.alias("t").join(starts.alias("s"), F.expr("t.source <=> s.source"), "left") \
        .join(ends.alias("e"), F.expr("t.source <=> e.source"), "left") \
        .select("t.source", "source_size", "target", "_whole", F.coalesce("_last", "_start", F.lit(-1)).alias("_last"))
    # A source may hold a large part of the documents, so each of its parts meets a copy of the source's row.
    plan = plan.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parted = sized.drop("source_size", "target", "repeats").withColumn("_part", (F.col("_place") % PARTS).cast("int"))
    return parted.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d._part = p._part")) \
        .select(*(F.col(f"d.{c}") for c in sized.columns if c not in ("_place", "source_size", "target", "repeats")),
                "p.source_size", "p.target",
                (F.col("_whole") + F.when(F.col("_place") <= F.col("_last"), 1).otherwise(0)).cast("int").alias("repeats"))
