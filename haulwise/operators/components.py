"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (two columns ``a``, ``b`` of longs).

    Returns ``id``, ``component``.  Every round gives a node the smallest label among
    its neighbours and then the label of that label, so long chains halve; the labels
    of a round are stored, and the rounds end when none changes.  A node with very
    many links is only ever a join key and a minimum that is aggregated before the
    shuffle.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")),
        "labels",
    )
    while True:
        offered = (
            both.join(labels.withColumnRenamed("id", "a"), "a")
            .groupBy(F.col("b").alias("id"))
            .agg(F.min("component").alias("offer"))
        )
        lower = labels.join(offered, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "offer").alias("via")
        )
        roots = labels.select(F.col("id").alias("via"), F.col("component").alias("root"))
        step = stored(
            lower.join(roots, "via").select("id", F.least("via", "root").alias("component"), "old"), "labels"
        )
        changed = step.where(F.col("component") != F.col("old")).limit(1).count()
        labels = step.select("id", "component")
        if not changed:
            return labels
