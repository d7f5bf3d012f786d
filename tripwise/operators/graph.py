"""Graph analytics over the cell-to-cell trip graph, as iterative DataFrame jobs.

The graph is first collapsed to weighted edges (one row per directed cell
pair), so iterations touch cell pairs, never trips. Each iteration is a join
and an aggregate keyed by cell; lineage is cut every few iterations with
``checkpoint()`` into the session's shared checkpoint folder, so a lost
executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.enrich import enriched_trips
from tripwise.operators.window import DEFAULT_END, DEFAULT_START
from tripwise.schema import DROPOFF_CELL, PICKUP_CELL
from tripwise.session import checkpoint_root
from tripwise.sources.tables import read_trips

CHECKPOINT_EVERY = 10


def trip_edges(enriched: DataFrame) -> DataFrame:
    """Directed weighted edges (src, dst, weight) between non-NULL cells."""
    return (
        enriched.filter(F.col(PICKUP_CELL).isNotNull() & F.col(DROPOFF_CELL).isNotNull())
        .groupBy(F.col(PICKUP_CELL).alias("src"), F.col(DROPOFF_CELL).alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def graph_nodes(enriched: DataFrame) -> DataFrame:
    """Every cell of a trip whose two cells are both known."""
    known = enriched.filter(F.col(PICKUP_CELL).isNotNull() & F.col(DROPOFF_CELL).isNotNull())
    return known.select(F.explode(F.array(PICKUP_CELL, DROPOFF_CELL)).alias("cell")).distinct()


def _scalar_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    # one_row holds a single aggregate row, so broadcasting it is bounded
    return df.withColumn("_k", F.lit(0)).join(F.broadcast(one_row.withColumn("_k", F.lit(0))), "_k").drop("_k")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rel_tol: float = 5e-7, max_iter: int = 400
) -> DataFrame:
    """PageRank with uniform teleport; nodes without out-edges spread their
    score over all nodes.

    With the same uniform vector for teleport and dangling nodes, the fixed
    point is the normalised solution of ``y = d * P^T y + (1 - d) / N`` with
    dangling rows left empty, so an iteration needs no global sum and reads
    the previous scores once. Blocks of iterations therefore chain lazily in
    one plan; each block ends with a checkpoint (cutting lineage) and a
    convergence check on the largest relative change over the block. Scores
    contract by the damping factor per iteration, so once a block changes
    scores by less than ``rel_tol`` the remaining error is about a quarter of
    that. Scores that haven't settled after ``max_iter`` iterations are an error.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n_nodes = nodes.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "cell string, score double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint()
    base = F.lit((1.0 - damping) / n_nodes)
    y = nodes.select("cell", base.alias("score")).checkpoint()
    done = 0
    while done < max_iter:
        prev = y
        for _ in range(CHECKPOINT_EVERY):
            # Every node's base share is summed along with what it receives, so
            # an iteration shuffles once; the links' own shuffle is reused.
            y = (
                links.join(y.select(F.col("cell").alias("src"), "score"), "src")
                .select(F.col("dst").alias("cell"), (F.lit(damping) * F.col("p") * F.col("score")).alias("score"))
                .unionByName(nodes.select("cell", base.alias("score")))
                .groupBy("cell")
                .agg(F.sum("score").alias("score"))
            )
        y = y.checkpoint()
        done += CHECKPOINT_EVERY
        change = (
            y.join(prev.select("cell", F.col("score").alias("old")), "cell")
            .agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("old")).alias("d"))
            .first()["d"]
        )
        if change is not None and change < rel_tol:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {max_iter} iterations")
    total = y.agg(F.sum("score").alias("_total"))
    return _scalar_join(y, total).select("cell", (F.col("score") / F.col("_total")).alias("score"))


def component_roots(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): each linked node with
    the smallest node it can reach, as (node, root), the smallest one itself included.
    Nodes without a link to another node are left out.

    Links are redrawn until every component is a star around its smallest
    node. In turn, each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Each half turn groups and joins
    on the node at one end, with one row per node on the right, so a node with
    very many links is split by adaptive execution. It always ends: links only
    ever move to smaller nodes, and a turn that moves none ends it.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == mark:
            return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
        mark = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            stars.select(F.col("root").alias("node"), F.col("node").alias("other"))
            .join(least, "node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        stars = (
            larger.join(least, "node")
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("node"), F.col("least").alias("root")),
                        F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
                    )
                ).alias("link")
            )
            .select("link.node", "link.root")
            .filter(F.col("node") != F.col("root"))
            .distinct()
            .checkpoint()
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest cell id (text order) of its
    connected component in the undirected graph, and with the component's size."""
    roots = component_roots(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = nodes.join(roots.withColumnRenamed("node", "cell"), "cell", "left").select(
        "cell", F.coalesce("root", "cell").alias("component")
    )
    # One row per component on the right; a component of most cells is split.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "component").select("cell", "component", "size")


def _graph(spark: SparkSession, sf_dir: str):
    enriched = enriched_trips(read_trips(spark, sf_dir), DEFAULT_START, DEFAULT_END)
    cells = enriched.select(PICKUP_CELL, DROPOFF_CELL).checkpoint()
    return graph_nodes(cells).checkpoint(), trip_edges(cells).checkpoint()


def pagerank_cells_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint_root(spark)
    nodes, edges = _graph(spark, sf_dir)
    return pagerank(nodes, edges)


def connected_cell_components_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint_root(spark)
    nodes, edges = _graph(spark, sf_dir)
    return connected_components(nodes, edges)
