"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.staging import staged


def _toward_lowest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest among them and the node.

    With ``larger_only``, a node hands over only its larger neighbours;
    otherwise it hands over itself and its smaller ones.
    """
    if larger_only:
        ends = links.select("high", "low").union(links.select("low", "high"))
    else:
        ends = links.select("high", "low")
    ends = ends.toDF("node", "other")
    lowest = ends.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("lowest"))
    lowest = lowest.select("of", F.least("of", "lowest").alias("lowest"))
    if larger_only:
        ends = ends.where("other > node")
    moved = ends.join(lowest, F.col("node") == F.col("of")).select(
        F.col("other").alias("high"), F.col("lowest").alias("low")
    )
    if not larger_only:
        moved = moved.union(lowest.select("of", "lowest"))
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (``high``, ``low``): each linked node but the lowest, and its component's lowest.

    ``links`` has two bigint columns, ``high`` above ``low``. Every step moves
    links toward the lowest node in reach, first from larger neighbours, then
    from smaller ones, until each component is a star. The number of steps
    grows with the logarithm of the longest chain, and the table never grows.
    """
    links = staged(links.distinct(), "links")
    state = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == state:
            return links
        state = digest
        links = staged(_toward_lowest(_toward_lowest(links, True), False), "links")
