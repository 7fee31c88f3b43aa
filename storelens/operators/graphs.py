"""Graph algorithms as iterated DataFrame joins.

Both algorithms keep the graph as an edge DataFrame and update a vertex
DataFrame per round with a join and a grouped aggregate. Lineage is cut
with ``checkpoint()`` every few rounds, and convergence is tested with one
scalar aggregate per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import checkpoint_root, job_folder


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, rounds_per_job: int = 10) -> DataFrame:
    """PageRank of weighted edges (src, dst, w): (node, rank), ranks summing to 1.

    Pages without out-weight spread their rank evenly over all pages. Teleports
    and these shares together give every page the same amount, so ranks are in
    proportion to the solution of ``x = 1 + damping * inflow(x)``. A round is thus
    one join and one grouped sum, without a total over all pages; the solution is
    scaled to sum to 1 at the end. ``rounds_per_job`` rounds are chained into one
    job, then checkpointed and tested for convergence (relative L1 change below tol).
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    if nodes.isEmpty():
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    # A zero-weight move from every page to itself makes every page appear in
    # each round's inflow, so a round needs no join with the node list.
    norm = (
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
    )
    # Stored as a table, the moves have a known size, by which Spark picks each round's join.
    path = job_folder(edges.sparkSession, "page_moves")
    norm.write.parquet(path)
    norm = edges.sparkSession.read.schema(norm.schema).parquet(path)
    ranks = nodes.select("node", F.lit(1 / (1 - damping)).alias("rank"))
    while True:
        previous = ranks
        for _ in range(rounds_per_job):
            ranks = ranks.join(norm, ranks["node"] == norm["src"]).groupBy(F.col("dst").alias("node")).agg(
                (F.lit(1.0) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank")
            )
        ranks = ranks.checkpoint(eager=True)
        total, change = ranks.join(previous.withColumnRenamed("rank", "_old"), "node").agg(
            F.sum("rank"), F.sum(F.abs(F.col("rank") - F.col("_old")))
        ).first()
        if change < tol * total:
            return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite graph given as (left, right) links.

    Returns (left, component) with the smallest left id of each component as
    its label. Labels flow left -> right -> left by min-propagation, and each
    round also replaces a label by its own label (pointer jumping), until no
    label changes.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.distinct().checkpoint(eager=True)
    labels = links.select("left").distinct().select("left", F.col("left").alias("label"))
    while True:
        right = links.join(labels, "left").groupBy("right").agg(F.min("label").alias("label"))
        back = links.join(right, "right").groupBy("left").agg(F.min("label").alias("_new"))
        hooked = labels.join(back, "left", "left").select(
            "left", F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label")
        )
        # Shortcut: a label is itself a left node of the same component, so
        # taking its label too halves chains each round instead of walking them.
        parent = hooked.select(F.col("left").alias("label"), F.col("label").alias("_up"))
        new = hooked.join(parent, "label", "left").select(
            "left", F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "left").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
