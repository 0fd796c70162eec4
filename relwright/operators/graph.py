"""Connected components of a bipartite membership graph (members linked through groups).

Two members are connected when they share a group. Rather than emitting every pair of
members within a group, labels flow member -> group -> member: each group takes the
smallest label of its members, each member the smallest label of its groups. After
each such step every member also takes the label of its label (pointer jumping), so
chains collapse in a logarithmic number of rounds. Labels only decrease, so the loop
ends when no label changes. Each round is a few joins and partially pre-aggregated
``min`` aggregates, and labels are checkpointed every round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relwright.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component, size): component is the smallest node id reachable.

    ``nodes`` has column ``node``; ``edges`` has (node, group) memberships.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    links = edges.select(node, group).filter(F.col(node).isNotNull()).distinct().checkpoint(eager=True)
    labels = nodes.select(node).distinct().withColumn("label", F.col(node)).checkpoint(eager=True)
    while True:
        group_label = links.join(labels, node).groupBy(group).agg(F.min("label").alias("g"))
        pulled = links.join(group_label, group).groupBy(node).agg(F.min("g").alias("g"))
        stepped = labels.join(pulled, node, "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("g"), F.col("label"))).alias("label")
        )
        parents = stepped.select(F.col(node).alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(parents, "label", "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
        )
        new = (
            jumped.join(labels.select(node, F.col("label").alias("_old")), node)
            .withColumn("_moved", F.col("label") < F.col("_old"))
            .drop("_old")
            .checkpoint(eager=True)
        )
        moved = new.filter("_moved").limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"), "size")
