"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitwatch.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self links do
    not matter, and rows with a null end are ignored.  Returns ``id, component`` for
    every id that occurs.  Each step takes the smallest label among the neighbours
    and then follows that label to its own label, so long chains shrink
    exponentially.  Links and labels stay distributed tables; only the number of
    changed labels reaches the driver.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id"))
                     .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        moved = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        step = written(moved.join(jump, "component").select(
            "id", "old", F.least("component", "further").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels
