"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, label)``: every id that has a link to another one, with its component's smallest id.

    Each round, an id takes the smallest label among its neighbours, hands that label on to the
    id its old label names, and then jumps to its label's own label. Handing on merges whole
    trees at once, so the number of rounds grows with the logarithm of a chain's length in
    whatever order its ids stand. All steps are partial aggregates and joins on ids; labels are
    checkpointed every round to cut the lineage. Null ids and links of an id to itself are ignored.
    """
    work_root(links.sparkSession)
    one_way = links.select(F.col(a).alias("id"), F.col(b).alias("other")).where("id <> other")
    edges = one_way.union(one_way.select("other", "id")).distinct().checkpoint()
    labels = edges.groupBy("id").agg(F.min("other").alias("label")).select("id", F.least("id", "label").alias("label"))
    while True:
        near = (
            edges.join(labels.select(F.col("id").alias("other"), "label"), "other")
            .groupBy("id")
            .agg(F.min("label").alias("near"))
        )
        offered = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        handed = offered.groupBy(F.col("old").alias("id")).agg(F.min("new").alias("handed"))
        hooked = offered.join(handed, "id", "left").select(
            "id", "old", F.least("new", "handed").alias("new")
        ).checkpoint()
        parents = hooked.select(F.col("id").alias("new"), F.col("new").alias("label"))
        after = hooked.join(parents, "new").select("id", "label", (F.col("label") < F.col("old")).alias("moved")).checkpoint()
        labels = after.drop("moved")
        if after.where("moved").isEmpty():
            return labels
