"""Iterative graph operators expressed as DataFrame joins and aggregations.

Each round is a join of the edge list with the current vertex values followed
by a grouped aggregation, so the edges stay partitioned across the cluster and
no vertex's neighbourhood is gathered in one place. Each round's result is
materialised with ``checkpoint()`` into the session's checkpoint folder, which
cuts lineage, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_root

# Rounds between convergence checks.
CHECK_EVERY = 10


def _cut(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 1000) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex id of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of that
    label (a label is always a vertex of the same component with a label no
    larger than its own), which roughly halves label distances along long
    paths. It stops when a round changes no label. Returns ``(vertex, component)``.
    """
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .union(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
            .distinct())
    both = _cut(both)
    labels = _cut(both.select(F.col("a").alias("vertex")).distinct().withColumn("component", F.col("vertex")))
    for _ in range(max_rounds):
        offers = both.join(labels, both["a"] == labels["vertex"]).select(F.col("b").alias("vertex"), "component")
        step = labels.unionByName(offers).groupBy("vertex").agg(F.min("component").alias("component"))
        parent = step.select(F.col("vertex").alias("component"), F.col("component").alias("jump"))
        new = _cut(step.join(parent, "component", "left")
                   .select("vertex", F.least(F.col("component"), F.coalesce(F.col("jump"), F.col("component")))
                           .alias("component")))
        changed = (new.join(labels.withColumnRenamed("component", "old"), "vertex")
                   .filter(F.col("component") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError("connected components did not converge")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``rank(v) = (1-d)/N + d * sum_u rank(u) * w(u,v) / out(u) + d * D / N``
    where ``D`` is the rank held by vertices without outgoing edges. Iterates
    from the uniform vector until the L1 change is below ``tol``. Returns
    ``(vertex, rank)`` summing to 1.
    """
    spark = edges.sparkSession
    e = (edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
         .agg(F.sum(F.col(weight).cast("double")).alias("w")))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = _cut(e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    vertices = _cut(e.select(F.col("src").alias("vertex")).union(e.select(F.col("dst").alias("vertex")))
                    .distinct()
                    .join(out.select(F.col("src").alias("vertex"), F.lit(False).alias("dangling")), "vertex", "left")
                    .select("vertex", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling")))
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "vertex int, rank double")
    base = (1.0 - damping) / n
    ranks = _cut(vertices.select("vertex", "dangling", F.lit(1.0 / n).alias("rank")))
    has_dangling = vertices.filter("dangling").limit(1).count() > 0
    for i in range(1, max_rounds + 1):
        # Rank held by vertices without outgoing edges, spread evenly; a graph
        # without such vertices needs no per-round sum.
        dangling_mass = (ranks.filter("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
                         if has_dangling else F.lit(0.0))
        flow = (trans.join(ranks.select(F.col("vertex").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ranks.select("vertex", "dangling", F.col("rank").alias("old"))
               .join(flow, "vertex", "left")
               .select("vertex", "dangling", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
                        + F.lit(damping) * dangling_mass / F.lit(float(n))).alias("rank")))
        # Each round is materialised, so the plan of the next one stays one round deep.
        new = _cut(new)
        ranks = new.drop("old")
        if i % CHECK_EVERY == 0:
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is not None and delta < tol:
                return ranks.select("vertex", "rank")
    raise RuntimeError("pagerank did not converge")
