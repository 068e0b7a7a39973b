"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Whole copies that every document of
the source is certain to get are allocated first; the rest of the target is
filled by a sample of fixed size in words, in which longer documents are likelier:
a document's chance of one more copy grows with the number of binary digits of its
size. The sample's order is the Pareto order: each document's random odds divided
by the odds with which it should be included.
Only DataFrame functions are used, and all totals are aggregated before they
are shuffled, so a source that holds most rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.tables import read_table, stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: The mix's size as a share of the corpus, and the most copies of a document.
SHARE, MOST_COPIES = 1.5, 2
#: Steps of the Pareto order in which words are counted; only the step where the sample ends is sorted.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    Targets follow the weights, but stop at ``most`` times the source's size;
    what is cut off goes to the other sources by weight. So a target is the
    smaller of that limit and ``level * weight``, where the level is found by
    filling the sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = sizes.select("*", weight.cast("double").alias("weight"), (F.lit(float(most)) * F.col("source_size")).alias("limit"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.lit(float(share)) * F.sum("source_size").over(everywhere)
    level = (wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (limited.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everywhere) * F.col("weight")))
            .select(*sizes.columns, "target"))


def preference(size: Column) -> Column:
    """How likely a document is sampled, relative to others of its source: the binary digits of its size."""
    return F.length(F.bin(size))


def chance_levels(classes: DataFrame) -> DataFrame:
    """Per source, the ``level`` at which chances of ``min(1, level * preference)`` give samples of ``rest`` words on average.

    ``classes`` has the words (``class_size``) of each source and preference, a few
    dozen rows per source. The most preferred documents are the first to be certain.
    """
    filling = Window.partitionBy("source").orderBy(F.desc("preference"))
    certain = F.coalesce(F.sum("class_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_ones = F.sum(F.col("class_size") * F.col("preference")).over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (classes.withColumn("level", F.try_divide(F.col("rest") - certain, open_ones))
            .groupBy("source").agg(F.greatest(F.max("level"), F.lit(0.0)).alias("level")))


def with_draws(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` in words and ``luck``, a number in (0, 1) that depends on the document and the seed alone."""
    luck = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), 12)
    return documents.withColumns({"size": word_count(F.col("text")), "luck": (luck + F.lit(0.5)) / F.lit(2.0 ** 52)})


def sampling_plan(drawn: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                  most: float = MOST_COPIES) -> DataFrame:
    """How to sample each source: one row per source with ``target``, the certain
    ``whole`` copies, the ``level`` of the chances of one more, the place in the
    Pareto order where the sample ends (``last``) and the place of one document that
    fills the remaining gap best (``filler``)."""
    classes = stored(drawn.groupBy("source", preference(F.col("size")).alias("preference")).agg(F.sum("size").alias("class_size")), "mixing-sizes")
    sizes = classes.groupBy("source").agg(F.sum("class_size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most)
                     .withColumn("whole", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
                     .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mixing-targets")
    levels = chance_levels(_same_source(classes, targets.select("source", "rest"), "inner"))
    plan = stored(_same_source(targets, levels, "left"), "mixing-levels")
    step = F.when(F.col("place") == 0, -1).otherwise(F.floor(F.col("place") * STEPS))  # the sample never ends among certain documents
    ranked = with_place(drawn, plan).where("size > 0 and level > 0").withColumn("step", step)
    in_order = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (ranked.groupBy("source", "step", "rest").agg(F.sum("size").alias("words"))
             .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
             .where("before <= rest and before + words > rest").select("source", "step", "before"))
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (_same_source(ranked, steps, "inner", "step")
            .withColumn("reached", F.col("before") + F.sum("size").over(within))
            .groupBy("source").agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("place"))).alias("inside"),
                                   F.min("step").alias("end_step")))
    ends = ends.select("source", F.coalesce("inside", F.col("end_step") / STEPS * F.lit(1 - 1e-15)).alias("last"))
    plan = stored(_same_source(plan, ends, "left").withColumn("last", F.coalesce("last", F.when(F.col("level") > 0, 1.0).otherwise(-1.0))),
                  "mixing-ends")
    sampled = with_place(drawn, plan).where("size > 0 and level > 0")
    taken = sampled.where("place <= last").groupBy("source").agg(F.sum("size").alias("sampled"))
    gaps = _same_source(plan, taken, "left").withColumn("gap", F.col("rest") - F.coalesce("sampled", F.lit(0)))
    left = _same_source(sampled.where("place > last").select("source", "size", "place"), gaps.select("source", "gap"), "inner")
    filler = (left.where("size < 2 * gap").groupBy("source")
              .agg(F.min_by("place", F.struct(F.abs(F.col("size") - F.col("gap")), "place")).alias("filler")))
    return stored(_same_source(plan, filler, "left"), "mixing-plan")


def _same_source(left: DataFrame, right: DataFrame, how: str, *more: str) -> DataFrame:
    """Join on the source, where null equals null."""
    other = right.select([F.col(c).alias(f"right_{c}" if c in ("source", *more) else c) for c in right.columns])
    matches = F.col("source").eqNullSafe(F.col("right_source"))
    for column in more:
        matches = matches & (F.col(column) == F.col(f"right_{column}"))
    return left.join(other, matches, how).drop(*(f"right_{c}" for c in ("source", *more)))


def with_place(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document with its source's plan and add its ``chance`` of one more copy
    and its ``place`` in the Pareto order: the ratio r of random odds to inclusion
    odds, as r / (1 + r), which is 0 for certain documents."""
    luck, chance = F.col("luck"), F.col("chance")
    behind, ahead = luck * (1 - chance), (1 - luck) * chance
    return (_same_source(drawn, plan, "inner").withColumn("chance", F.least(F.lit(1.0), F.col("level") * preference(F.col("size"))))
            .withColumn("place", F.coalesce(F.try_divide(behind, behind + ahead), F.lit(1.0))))


def with_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document."""
    extra = (F.col("level") > 0) & (F.col("size") > 0) & ((F.col("place") <= F.col("last")) | F.coalesce(F.col("place") == F.col("filler"), F.lit(False)))
    return with_place(drawn, plan).withColumn("copies", F.col("whole") + extra.cast("int"))


def mix_sources(documents: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``documents``, each as often as the mix takes it.

    Needs doc_id, text and source; other columns are kept whatever their names.
    Null sources form one source; a null or empty text has no words and gets the
    certain copies only. An empty table gives an empty mix. Rows that agree in
    doc_id, source and text are drawn together.
    """
    narrow = documents.select("doc_id", "source", "text")
    plan = sampling_plan(stored(with_draws(narrow, seed).drop("doc_id", "text"), "mixing-draws"), weights, share, most)
    whole = documents.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    copies = with_copies(with_draws(whole, seed), plan).where("copies > 0")
    return copies.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the standard mix of all documents takes."""
    drawn = stored(with_draws(read_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text"),
                   "mixing-draws")
    return with_copies(drawn, sampling_plan(drawn)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")
