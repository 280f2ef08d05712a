"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.work import WorkTables


def connected_components(links: DataFrame, tables: WorkTables, left: str = "a", right: str = "b") -> DataFrame:
    """``node``, ``component`` for every node with a link; a component is named by its smallest node.

    Alternates two rewirings until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step keeps
    the components and leaves at most as many links, and the links end as one
    star per component.  Links of a node to itself, repeated links and links
    with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    current = tables.store(
        links.where(a != b).select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct(), "links-0"
    )
    state, step = _state(current), 0
    while state[0]:
        both = current.union(current.select("small", "big")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        nearest = nearest.select(F.col("node").alias("small"), F.least("node", "lowest").alias("lowest"))
        handed = current.join(nearest, "small").select("big", F.col("lowest").alias("small")).distinct()
        handed = tables.store(handed, f"handed-{step}")

        lowest = handed.groupBy("big").agg(F.min("small").alias("lowest"))
        rest = handed.join(lowest, "big").where(F.col("small") != F.col("lowest")).select("small", "lowest")
        step += 1
        following = tables.store(lowest.union(rest).distinct().toDF("big", "small"), f"links-{step}")
        tables.drop(f"handed-{step - 1}")
        tables.drop(f"links-{step - 1}")
        current, before, state = following, state, _state(following)
        if state == before:
            break
    return current.select(F.col("big").alias("node"), F.col("small").alias("component")).union(
        current.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """The number of links and a checksum of them, to tell whether a step changed anything."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(big, small))")).first())
