"""Graph operators over edge-list DataFrames.

Iterative algorithms run one Spark job per round over the edge list; every
round's state is checkpointed to the shared checkpoint folder, which cuts the
lineage (plans stay small) and makes a lost executor recompute only the
current round. Hot vertices are handled by the partial aggregates and by
adaptive execution's skew-join splitting; no vertex's neighbourhood is ever
collected into one row.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.session import shared_dir, stored


# Tables of visited vertices that are read side by side before they become one.
FRONTIERS = 10
EDGES_PER_TASK = 500_000


def _check_rounds(done: int, limit: int | None) -> None:
    """Stop with an error, never with an unfinished result, at a caller's limit."""
    if limit is not None and done >= limit:
        raise RuntimeError(f"no final result after {done} rounds; raise the limit or omit it")


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Both directions of every non-loop edge, as distinct ``(u, v)``."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u != v")
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def nodes_of(edges: DataFrame, src: str, dst: str, node_col: str = "node") -> DataFrame:
    """Every vertex appearing on either side of an edge (self-loops included)."""
    return (edges.select(F.col(src).alias(node_col))
            .unionByName(edges.select(F.col(dst).alias(node_col))).distinct())


def degrees(edges: DataFrame, src: str, dst: str, node_col: str = "node") -> DataFrame:
    """``(node, out_degree, in_degree)`` over distinct edges."""
    e = edges.select(src, dst).distinct()
    out_deg = e.groupBy(F.col(src).alias(node_col)).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e.groupBy(F.col(dst).alias(node_col)).agg(F.count(F.lit(1)).alias("in_degree"))
    return (out_deg.join(in_deg, node_col, "full_outer")
            .select(node_col, F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def co_targets(edges: DataFrame, src: str, dst: str, a: str = "a", b: str = "b",
               count_col: str = "together") -> DataFrame:
    """Pairs of targets sharing a source, with the number of shared sources.

    The pairs are produced by an equi-join of the edge list with itself on the
    source, so the work is spread by the join's partitioning (and split by
    adaptive execution when one source has very many targets) rather than
    built inside one group; each pair is then counted with a partial
    aggregate. The result is, by definition, every co-cited pair.
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).distinct()
    left = e.select("s", F.col("t").alias(a))
    right = e.select("s", F.col("t").alias(b))
    pairs = left.join(right, "s").where(F.col(a) < F.col(b))
    return pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_col))


def connected_components(edges: DataFrame, src: str, dst: str, node_col: str = "node",
                         component_col: str = "component", max_rounds: int | None = None
                         ) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge
    in a logarithmic number of rounds. Each round is a group-by and a join on
    the edge list; the loop stops when a round leaves the edge set unchanged.
    Each round's edges are checkpointed, so the plan never grows.
    """
    shared_dir(edges.sparkSession)
    nodes = nodes_of(edges, src, dst, node_col)
    e = _undirected(edges, src, dst).checkpoint(eager=True)
    seen = _fingerprint(e)
    for done in count():
        _check_rounds(done, max_rounds)
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        now = _fingerprint(e)
        if now == seen:
            break
        seen = now
    # After convergence every edge joins a vertex to its component's minimum.
    label = e.groupBy(F.col("u").alias(node_col)).agg(F.min("v").alias("_m"))
    return (nodes.join(label, node_col, "left")
            .select(node_col, F.least(F.coalesce("_m", F.col(node_col)), F.col(node_col))
                    .alias(component_col)))


def _fingerprint(e: DataFrame) -> tuple:
    """Row count and two independent 64-bit hash sums of an edge set.

    Two edge sets with equal fingerprints are taken as equal; with two
    unrelated 64-bit hashes a false match is vanishingly unlikely, and the
    check costs one small aggregate instead of two set differences.
    """
    return tuple(e.agg(F.count(F.lit(1)),
                       F.sum(F.xxhash64("u", "v", F.lit(1)).cast("decimal(38,0)")),
                       F.sum(F.xxhash64("u", "v", F.lit(2)).cast("decimal(38,0)"))).first())


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest of ``u``'s closed neighbourhood."""
    m = e.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    out = e.where("v > u").join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = out.where("u != v")
    return out.unionByName(out.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    down = e.where("v < u")
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    out = linked.unionByName(own).where("u != v")
    return out.unionByName(out.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def pagerank(edges: DataFrame, src: str, dst: str, node_col: str = "node",
             score_col: str = "score", damping: float = 0.85, tol: float = 1e-10,
             max_iter: int | None = None) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    Solves ``r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) + D/N)`` where
    ``D`` is the total score of vertices without out-edges. What these vertices spread
    evenly only scales all scores alike, so it is left out until the end: every vertex
    starts with one unit and passes on ``d`` times what it has just received, until
    less than ``tol`` of all that was received is still on its way. Self-loops are
    dropped; their vertices stay.

    The edges are dealt out once, by their source, and stay in place; a round shuffles
    only what is passed on and one row per vertex.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u != v").distinct()
    nodes = nodes_of(edges, src, dst, "u")
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("u").alias(node_col), F.lit(0.0).alias(score_col))
    out_deg = e.groupBy("u").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, e.count() // EDGES_PER_TASK)
    e = e.join(out_deg, "u").repartition(tasks, "u").checkpoint()
    state = nodes.select("u", F.lit(1.0).alias("total"), F.lit(1.0).alias("new"))
    state = stored(state, "scores")
    for done in count():
        _check_rounds(done, max_iter)
        state = stored(_pagerank_step(state, e), "scores")
        total, new = state.agg(F.sum("total"), F.sum("new")).first()
        if new < tol * total:
            break
    return state.select(F.col("u").alias(node_col), (F.col("total") / total).alias(score_col))


def _pagerank_step(state: DataFrame, e: DataFrame) -> DataFrame:
    """What every vertex has received in all and in this round."""
    passed = state.where("new > 0").select("u", "new").join(e, "u").select(
        F.col("v").alias("u"), (F.col("new") * F.col("share")).alias("new"))
    own = state.select("u", "total", F.lit(0.0).alias("new"))
    return own.unionByName(passed.withColumn("total", F.lit(0.0))).groupBy("u").agg(
        (F.sum("total") + F.sum("new")).alias("total"), F.sum("new").alias("new"))


def hops_to_target(edges: DataFrame, src: str, dst: str, target: DataFrame,
                   node_col: str = "node", hops_col: str = "hops",
                   max_rounds: int | None = None) -> DataFrame:
    """Fewest edges from every vertex that can reach the target vertex.

    Breadth-first search backwards from the target: each round joins the
    frontier to the edge list on the edge's target and keeps sources not yet
    visited. ``target`` is a one-column DataFrame with the target vertex.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct() \
        .checkpoint(eager=True)
    frontier = target.select(F.col(target.columns[0]).alias("u"),
                             F.lit(0).alias("hops")).checkpoint(eager=True)
    parts = [frontier]
    for depth in count(1):
        visited = reduce(DataFrame.unionByName, parts)
        frontier = (e.join(frontier.select(F.col("u").alias("v")), "v")
                    .select("u").distinct()
                    .join(visited.select("u"), "u", "left_anti")
                    .withColumn("hops", F.lit(depth))).checkpoint(eager=True)
        if frontier.isEmpty():
            return visited.select(F.col("u").alias(node_col), F.col("hops").cast("int").alias(hops_col))
        _check_rounds(depth, max_rounds)
        parts.append(frontier)
        if len(parts) > FRONTIERS:
            parts = [reduce(DataFrame.unionByName, parts).checkpoint(eager=True)]


def triangles(edges: DataFrame, src: str, dst: str, node_col: str = "node") -> DataFrame:
    """Per vertex with a link: ``links``, ``triangles`` and ``clustering``.

    Directions and self-loops are ignored. ``clustering`` is the share of the pairs of
    linked vertices that are linked to each other, NULL with only one link.

    Every link points to the end with more links, so even a vertex that a large part of
    the graph is linked to has few links of its own to pair up: no more than the square
    root of twice the number of links.
    """
    shared_dir(edges.sparkSession)  # names the folder for checkpoints
    both = _undirected(edges, src, dst).checkpoint()
    links = both.groupBy("u").agg(F.count(F.lit(1)).alias("links"))
    size = lambda end: links.select(F.col("u").alias(end), F.col("links").alias(f"{end}_links"))
    rank = lambda end: F.struct(f"{end}_links", end)
    upward = both.join(size("u"), "u").join(size("v"), "v").where(rank("u") < rank("v")).select(
        "u", "v", "v_links").checkpoint()
    second = upward.select("u", F.col("v").alias("w"), F.col("v_links").alias("w_links"))
    pairs = upward.join(second, "u").where(rank("v") < rank("w")).select("u", "v", "w")
    closing = upward.select(F.col("u").alias("v"), F.col("v").alias("w"))
    found = pairs.join(closing, ["v", "w"]).select(F.explode(F.array("u", "v", "w")).alias("u")).groupBy("u").agg(
        F.count(F.lit(1)).alias("triangles"))
    possible = F.col("links") * (F.col("links") - 1) / 2
    return links.join(found, "u", "left").na.fill({"triangles": 0}).select(
        F.col("u").alias(node_col), "links", "triangles",
        F.when(F.col("links") > 1, F.col("triangles") / possible).alias("clustering"))
