"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the root is the least node it is connected to.

    Each pass links all neighbours of a node to the least of them, first among
    the smaller neighbours, then among the greater ones, until every component
    is a star around its least node. Roots themselves are not returned.
    """
    edges = stored(_descending(links), "links")
    mark = None
    while True:
        least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
        joined = edges.join(least, "a")
        edges = _descending(joined.select("b", "least").toDF("a", "b").union(least.toDF("a", "b")))
        edges = stored(edges, "links")
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        edges = stored(_descending(edges.toDF("v", "a").join(least, "a").select("v", "least").toDF("a", "b")), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            return edges.toDF("node", "root")
        mark = found


def _descending(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
