"""Connected components of a graph held as an edge table, by label hooking and shortcutting.

Every vertex holds the id of a vertex of its component as its label, at first its own. Each round, a vertex takes the
smallest label around it, the vertex it was labelled with is offered the same one, and labels are replaced by the labels
of the vertices they name. The last two steps let labels travel in strides that double (the FastSV method of Zhang, Azad
and Buluc), so long chains need few rounds. A round is a few joins and groupings; no vertex, however many neighbours it
has, needs its edges in one task. Labels are written to shared storage after every round, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import materialize, run_dir


def min_label_components(edges: DataFrame, groups: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """``(*groups, vertex, label)``: label is the smallest vertex id of the vertex's component.

    ``edges`` holds ``(*groups, src, dst)`` with integer vertex ids; edges are
    undirected and only join vertices of the same group. A self-edge
    ``(v, v)`` adds an isolated vertex.
    """
    folder = run_dir(edges.sparkSession, "components")
    one_way = edges.select(*groups, F.col(src).alias("v"), F.col(dst).alias("w"))
    both = one_way.unionByName(one_way.select(*groups, F.col("w").alias("v"), F.col("v").alias("w"))).distinct()
    both = materialize(both, f"{folder}/edges")
    labels = materialize(both.groupBy(*groups, "v").agg(F.least("v", F.min("w")).alias("label")), f"{folder}/0")
    total, turn = None, 0
    while True:
        # Labels only ever fall, so a round that leaves their sum as it was has changed nothing.
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.withColumnRenamed("v", "vertex")
        total, turn = now, turn + 1
        around = (
            both.join(labels.withColumnsRenamed({"v": "w", "label": "offer"}), [*groups, "w"])
            .groupBy(*groups, "v").agg(F.min("offer").alias("offer"))
            .join(labels, [*groups, "v"])
        )
        offers = around.select(*groups, F.explode(F.array("v", "label")).alias("v"), F.least("offer", "label").alias("label"))
        hooked = offers.groupBy(*groups, "v").agg(F.min("label").alias("label"))
        further = hooked.select(*groups, F.col("v").alias("label"), F.col("label").alias("next"))
        shortened = hooked.join(further, [*groups, "label"]).select(*groups, "v", F.col("next").alias("label"))
        labels = materialize(shortened, f"{folder}/{turn}")
