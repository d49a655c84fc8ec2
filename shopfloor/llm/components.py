"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import write_table


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """The smallest node each node is connected with, itself left out: node, root.

    ``links`` has two columns of node ids. Rounds of large-star and small-star
    steps hang every node below smaller neighbours until nothing changes; each
    round is an aggregation and a join on the links, written under ``work_dir``,
    so no component is ever gathered in one place.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    state, rounds = None, 0
    while True:
        edges = write_table(edges, f"{work_dir}/links-{rounds}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges
        state, rounds = now, rounds + 1
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        edges = (
            large.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionAll(least.select("node", F.col("least").alias("root"))).distinct()
        )
