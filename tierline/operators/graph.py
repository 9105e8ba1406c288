"""Connected components of a graph held as an edge DataFrame.

The graph is contracted in rounds. In each round every node picks the neighbour
(or itself) that comes first in an order drawn anew for the round, and all
nodes that picked the same one become one node. A constant share of the nodes
goes in each round whatever the shape of the graph and the order of its ids, so
the rounds grow with the logarithm of its size. The picks are then followed
back from the last round to the first.

Each round is written as Parquet and read back: plans stay short, size
estimates stay those of the files, and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.workspace import new_run_dir


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking each member of a group to the group's smallest member.

    This links a group of any size with one edge per member, never all pairs.
    """
    centre = members.groupBy(group).agg(F.min(node).alias("centre"))
    return (
        members.join(centre, group)
        .select(F.col(node).alias("src"), F.col("centre").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; component = smallest node id."""
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def linked(src: Column, dst: Column) -> Column:
        """Both directions of an edge, as rows."""
        return F.explode(F.array(F.struct(src.alias("src"), dst.alias("dst")), F.struct(dst.alias("src"), src.alias("dst"))))

    def drawn(node: str, number: int) -> Column:
        return F.struct(F.xxhash64(F.lit(number), node).alias("draw"), F.col(node).alias("pick"))

    links = stored(
        edges.filter(F.col("src") != F.col("dst")).select(linked(F.col("src"), F.col("dst")).alias("e")).select("e.*").distinct(),
        "links-0",
    )
    picks: list[DataFrame] = []
    while not links.isEmpty():
        number = len(picks)
        first = F.least(F.min(drawn("dst", number)), F.min(drawn("src", number)))
        picks.append(stored(links.groupBy(F.col("src").alias("node")).agg(first["pick"].alias("pick")), f"picks-{number}"))
        chosen = picks[-1]
        links = stored(
            links.join(chosen.select(F.col("node").alias("src"), F.col("pick").alias("a")), "src")
            .join(chosen.select(F.col("node").alias("dst"), F.col("pick").alias("b")), "dst")
            .filter(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .distinct(),
            f"links-{number + 1}",
        )
    if not picks:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    last = picks.pop()
    for number in reversed(range(len(picks))):
        later = last.select(F.col("node").alias("pick"), F.col("pick").alias("end"))
        last = stored(
            picks[number].join(later, "pick", "left").select("node", F.coalesce("end", "pick").alias("pick")),
            f"ends-{number}",
        )
    smallest = last.groupBy("pick").agg(F.min("node").alias("component"))
    return last.join(smallest, "pick").select("node", "component")
