"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.plans.sizing import materialize


def connect(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component): linked nodes get the same component, one of its nodes.

    Each round every node joins the neighbour that draws the least number, or stays; the
    links between what remains are carried on.  That leaves a fraction of the nodes each
    time, whatever the shape of a component, and no component is gathered in one place.
    """
    labels = None
    links = materialize(links.filter("a <> b").distinct())
    turn = 0
    while not links.isEmpty():
        ends = links.union(links.select("b", "a")).toDF("node", "near")
        draw = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("draw"), F.col(c).alias("to"))
        joined = materialize(
            ends.groupBy("node").agg(F.min(draw("near")).alias("near")).select(
                "node", F.least(draw("node"), F.col("near"))["to"].alias("to")
            )
        )
        if labels is None:
            labels = joined.withColumnRenamed("to", "component")
        else:
            moved = joined.select(F.col("node").alias("component"), "to")
            labels = materialize(
                labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            )
        end = lambda name: joined.select(F.col("node").alias(name), F.col("to").alias(f"{name}_to"))
        links = materialize(
            links.join(end("a"), "a")
            .join(end("b"), "b")
            .filter("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct()
        )
        turn += 1
    return labels if labels is not None else links.toDF("node", "component")
