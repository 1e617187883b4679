"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every round a vertex takes the
smallest label among itself and its neighbours, then jumps to its label's
label.  Labels only decrease and always name a vertex of the same
component, so the fixpoint labels each component with its smallest id.
Pointer jumping halves long chains, so paths converge in logarithmically
many rounds rather than one round per hop.  The loop on the Spark driver
runs over rounds, never over data; lineage is cut each round with a
reliable ``checkpoint`` into the session's checkpoint folder, so a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex; ``component`` is the smallest id in it.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (direction is ignored).  Isolated vertices form their own component.
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst"))
            .distinct())
    both = both.checkpoint()
    labels = vertices.select("id").distinct().select("id", F.col("id").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label")
        propagated = offers.unionByName(labels).groupBy("id").agg(F.min("label").alias("label"))
        parent = propagated.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        jumped = (propagated.join(parent, "label", "left")
                  .select("id", F.least(F.col("label"), F.coalesce("jump", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))
