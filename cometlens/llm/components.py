"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cometlens.llm.tables import stored


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise
    only smaller neighbours count, and the node itself moves too.
    """
    if both_ways:
        links = links.union(links.select("low", "high").toDF("high", "low"))
    nodes = links.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("root"))
    moved = links.join(nodes, "high")
    if both_ways:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = moved.select(F.explode(F.array("low", "high")).alias("high"), F.col("root").alias("low"))
    return moved.where("high > low").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns; order, repeats and self-links do not matter.
    Large-star and small-star steps alternate until every node hangs on its root,
    which takes about log(n) rounds; nothing is gathered per component.

    Returns ``node, root`` for every node that is not its own root.
    """
    one, two = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low")).where("high > low").distinct(), "links")
    state = None
    while True:
        links = stored(_star(_star(links, True), False), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "root")
