"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with ``component``, the smallest node it is connected to.

    In each round, the label of every node and of its current label's node drops
    to the smallest label next to it, then labels are followed to their own
    labels. Minima are combined before they are shuffled, so a node with very many
    links costs one row per task. Stops when a round changes nothing.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "component-links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        beside = both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
        lowest = beside.groupBy("node").agg(F.min("near").alias("near"))
        offers = labels.join(lowest, "node").select("node", "component", F.least("component", "near").alias("offer"))
        hooked = offers.select("node", "offer").union(offers.select("component", "offer")).groupBy("node").agg(F.min("offer").alias("offer"))
        further = hooked.select(F.col("node").alias("offer"), F.col("offer").alias("beyond"))
        jumped = hooked.join(further, "offer", "left").select("node", F.least("offer", "beyond").alias("component"))
        after = stored(jumped.join(labels.withColumnRenamed("component", "was"), "node"), "components")
        changed = after.where("component <> was").limit(1).count()
        labels = after.drop("was")
        if not changed:
            return labels
