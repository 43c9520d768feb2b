"""PageRank and connected components as iterative joins, materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.sources.scratch import materialize

# Number of iterations that run as a single Spark plan between convergence checks.
_STEPS_PER_CHECK = 6


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    max_steps: int = 600,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from ``(source, target, weight)`` edges.

    Scores sum to 1. Teleport and dangling-node mass are distributed uniformly. Replacing them with
    any constant gives the same scores up to a factor (Del Corso, Gulli and Romani, 2005), so each
    iteration is a single join and sum. Iteration stops when no score changes by more than ``e``
    times that constant. This bounds every node's relative error by ``e``, and by ``tolerance``
    after normalization.

    ``nodes`` and ``edges`` are read several times and should be materialized.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    transitions = materialize(_build_transition_matrix(nodes, edges, damping))
    scores = nodes.withColumn("score", F.lit(1.0))
    teleport = 1 - damping
    if transitions.isEmpty():
        return scores
    for _ in range(0, max_steps, _STEPS_PER_CHECK):
        for _ in range(_STEPS_PER_CHECK):
            scores = _run_page_rank_iteration(transitions, scores, teleport)
        scores = materialize(scores)
        max_delta, total_score, avg_undistributed = scores.selectExpr(
            "max(abs(score - before))", "sum(score)", "avg(score * (1 - passed_on))"
        ).first()
        if max_delta <= teleport * tolerance / (2 + tolerance):
            return scores.select("node", (F.col("score") / total_score).alias("score"))
        # Teleporting only the undistributed mass keeps the total stable and speeds up convergence.
        teleport = avg_undistributed
    raise RuntimeError(f"the scores did not reach their tolerance in {max_steps} steps")


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node in its ``component``.

    Large-star and small-star passes (Kiveris et al., SoCC 2014) turn every component into a star.
    The number of passes grows with the logarithm of a component's size, not with its diameter.
    Edges are never broadcast, because they take many times their on-disk size in memory.
    """
    edges = undirected_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability (``share``) from each source to each target.

    Every node also gets a zero-weight self-loop. It keeps the node in each iteration's output,
    provides its previous score, and stores the total fraction it distributes in ``passed_on``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("share"),
    )
    self_loops = (
        nodes.select(F.col("node").alias("source"), F.col("node").alias("target"))
        .join(out_weights, "source", "left")
        .withColumn("passed_on", F.when(F.isnull("leaving"), 0.0).otherwise(damping))
        .select("source", "target", F.lit(0.0).alias("share"), "passed_on")
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _run_page_rank_iteration(
    transitions: DataFrame, scores: DataFrame, teleport: float
) -> DataFrame:
    source_scores = scores.selectExpr("node AS source", "score AS held")
    return (
        lookup_join(transitions, source_scores, ["source"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            (F.expr("sum(held * share)") + teleport).alias("score"),
            F.expr("max(held) FILTER (WHERE source = target) AS before"),
            F.max("passed_on").alias("passed_on"),
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the high endpoint of each edge to the smallest neighbour of its low endpoint."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined_df = lookup_join(edges, min_neighbours.hint("merge"), ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("least")).hint("merge")
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("hangs"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("hangs") == 1) & (F.col("degree") > 1)).isEmpty()
