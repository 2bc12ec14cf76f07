"""Connected components of a bipartite graph, by minimum labels with pointer jumping.

Every left node starts labelled with its own id. A round (1) gives each right
node the smallest label among its left neighbours and each left node the
smallest label among its right neighbours, then (2) replaces every label by
the label of the node it names ("pointer jumping"), which halves the length of
label chains, so a long chain of shared values needs a logarithmic number of
rounds rather than one per link. Labels only decrease and always name a node of
the same component; a round that changes none ends the loop, and every node
then carries the smallest left id of its component.

Rounds are joins and grouped minimums (combined per task before the shuffle,
so a right node shared by a huge number of left nodes is cheap); labels are
checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom import session


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every left node of ``edges(left, right)``."""
    session.work_root(edges.sparkSession)  # makes sure a checkpoint folder is set
    edges = edges.select(left, right).distinct().checkpoint()
    labels = edges.select(left).distinct().withColumn("component", F.col(left)).checkpoint()
    while True:
        right_min = edges.join(labels, left).groupBy(right).agg(F.min("component").alias("_r"))
        spread = edges.join(right_min, right).groupBy(left).agg(F.min("_r").alias("_s"))
        hop = spread.select(F.col(left).alias("_via"), F.col("_s").alias("_hop"))
        jumped = (spread.join(hop, spread["_s"] == hop["_via"], "left")
                        .select(left, F.least("_s", F.coalesce("_hop", "_s")).alias("component"))
                        .checkpoint())
        changed = jumped.join(labels.withColumnRenamed("component", "_old"), left).where(
            F.col("component") < F.col("_old")).count()
        labels = jumped
        if changed == 0:
            return labels
