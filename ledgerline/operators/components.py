"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def checkpointed(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the checkpoint folder, where it outlives the executors that made it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def component_roots(links: DataFrame, stored: Callable[[DataFrame, str], DataFrame] = checkpointed) -> DataFrame:
    """For links (a, b): every linked node and the smallest node it can reach, as node and root.

    In each step a node finds the smallest root among its neighbours' and hands it to its own
    old root as well, so that whole groups move at once; then each takes the root of that
    root. A chain of n links takes about log n steps, whatever the order of its ids. ``stored``
    writes the table of each step.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root"))
                   .withColumn("moved", F.lit(True)), "roots")
    while not roots.where("moved").isEmpty():
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        found = stored(roots.join(near, "node").select("node", "root", F.least("root", "near").alias("via")), "nearer-roots")
        handed = found.select("node", "via").unionByName(found.select(F.col("root").alias("node"), "via"))
        via = stored(handed.groupBy("node").agg(F.min("via").alias("via")), "handed-roots")
        jumps = via.select(F.col("node").alias("via"), F.col("via").alias("next"))
        roots = stored(via.join(jumps, "via").join(roots.select("node", F.col("root").alias("old")), "node").select(
            "node", F.col("next").alias("root"), (F.col("next") != F.col("old")).alias("moved")), "roots")
    return roots.select("node", "root")
