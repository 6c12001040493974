"""PageRank of authors over the who-mentions-whom graph.

Power iteration with DataFrames: each step sends every node's rank over its
out-edges (join on the source, partial sum per target), spreads the rank of
nodes without out-edges uniformly, and adds the uniform teleport. The edge
list is written once to the shared folder; the rank table is checkpointed
there after every step, which cuts the lineage (a lost executor recomputes
one step). One small aggregate per step returns two numbers to the driver:
the total absolute change (the stopping rule) and the rank held by nodes
without out-edges, which the next step spreads over all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_dir, shared_dir

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 2000


def mention_edges(raw: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs: author to each mentioned id, no self-mentions."""
    return (raw.select(F.col("user.id_str").alias("src"),
                       F.explode(F.col("entities.user_mentions.id_str")).alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct())


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = TOLERANCE,
             max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Rank, in-degree and out-degree of every node of a directed edge list."""
    shared_dir(spark)
    edge_path = run_dir(spark, "pagerank-edges")
    edges.select("src", "dst").write.parquet(edge_path)
    edges = spark.read.parquet(edge_path)
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct()
             .join(out_deg, "node", "left").join(in_deg, "node", "left")
             .select("node", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                     F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("rank"), "in_degree", "out_degree")
    edges = edges.join(nodes.select(F.col("node").alias("src"), "out_degree"), "src") \
        .select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight"))
    edges = edges.checkpoint(eager=True)
    state = nodes.select("node", "out_degree", "in_degree", F.lit(1.0 / n).alias("rank"))
    teleport = (1.0 - damping) / n
    dangling = state.where(F.col("out_degree") == 0).count() / n
    for _ in range(max_iterations):
        sent = (edges.join(state.select(F.col("node").alias("src"), "rank"), "src")
                .select(F.col("dst").alias("node"), (F.col("rank") * F.col("weight")).alias("received"),
                        F.lit(None).cast("bigint").alias("out_degree"),
                        F.lit(None).cast("bigint").alias("in_degree"), F.lit(None).cast("double").alias("old")))
        own = state.select("node", F.lit(0.0).alias("received"), "out_degree", "in_degree",
                           F.col("rank").alias("old"))
        summed = (sent.unionByName(own).groupBy("node")
                  .agg(F.sum("received").alias("received"), F.max("out_degree").alias("out_degree"),
                       F.max("in_degree").alias("in_degree"), F.max("old").alias("old")))
        rank = F.lit(teleport) + F.lit(damping) * (F.col("received") + F.lit(dangling / n))
        nxt = summed.select("node", "out_degree", "in_degree", rank.alias("rank"), "old").checkpoint(eager=True)
        # one small aggregate per step: the change, and the rank held by nodes without out-edges
        change, dangling = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0))).first()
        state = nxt.drop("old")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still changed by {change} after {max_iterations} iterations")
    return state.select(F.col("node").alias("user_id"), "rank", "in_degree", "out_degree")


def mention_pagerank(spark: SparkSession, raw: DataFrame) -> DataFrame:
    return pagerank(spark, mention_edges(raw))
