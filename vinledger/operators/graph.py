"""Graph algorithms implemented as iterative joins and aggregations.

They run until convergence, with no iteration limit. Each iteration is materialized in the
shared directory until it is superseded, and a node's neighbours are never collected in
one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when, xxhash64

from vinledger.functions.columns import explode_variants
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.sources.scratch import materialize, materialize_and_count, release

# Number of iterations after which the accumulated routes are compacted into one table.
_PASSES_PER_CONTRACTION = 4


def _two_hop_min_labels(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node hash within two hops."""
    min_hash = least(xxhash64("a"), xxhash64("b"))
    one_hop_labels = edges.groupBy("b").agg(F.min(min_hash).alias("label"))
    return (
        balanced_join(edges, one_hop_labels, "b")
        .groupBy("a")
        .agg(F.min("label").alias("label"))
    )


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge nodes that share a label and return the distinct edges, excluding self-loops."""
    half_relabeled = (
        balanced_join(edges, labels, "a").select("b", "label").toDF("a", "b")
    )
    relabeled = (
        balanced_join(half_relabeled, labels, "a").select("label", "b").toDF("a", "b")
    )
    return relabeled.filter(col("a") != col("b")).distinct()


def _roots(levels: list[DataFrame]) -> DataFrame:
    """Resolve each node's `root` and the `level` at which its component contracted to it."""
    *lower_levels, top = levels
    roots = top.select(
        "a", lit(len(lower_levels)).alias("level"), col("label").alias("root")
    )
    for level, labels in reversed(list(enumerate(lower_levels))):
        parent_roots = roots.withColumnRenamed("a", "label")
        roots = balanced_join(labels, parent_roots, "label", "left").select(
            "a",
            coalesce("level", lit(level)).alias("level"),
            coalesce("root", "label").alias("root"),
        )
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (minimum node ID) and component `size`.

    `links` has the bigint columns `a` and `b`. The graph is contracted around random
    local minima, which takes O(log n) iterations even for a single long chain (Łącki,
    Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions",
    2018). xxhash64 is one-to-one on bigints, so labels never collide.
    """
    a, b = col("a"), col("b")
    symmetric = links.filter(a != b).select(
        explode_variants({"a": a, "b": b}, {"a": b, "b": a})
    )
    edges = materialize(symmetric.distinct())
    levels = []
    while True:
        levels.append(materialize(_two_hop_min_labels(edges)))
        contracted, num_edges = materialize_and_count(_contract(edges, levels[-1]))
        release(edges)
        edges = contracted
        if not num_edges:
            release(edges)
            break

    roots = _roots(levels)
    components = roots.groupBy("level", "root").agg(
        F.min(a).alias("component"), F.count("*").alias("size")
    )
    members = balanced_join(roots, components, ["level", "root"])
    return members.select(a.alias("node"), "component", "size")


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    """Return each node's shortest `route`, a struct of `distance` and `target`."""
    return routes.groupBy("node").agg(F.min("route").alias("route"))


def _extend_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    """Extend `routes` by prepending each incoming edge."""
    distance = (col("distance") + col("route.distance")).alias("distance")
    joined = balanced_join(edges, routes.withColumnRenamed("node", "via"), "via")
    return joined.select("node", struct(distance, col("route.target")).alias("route"))


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Extend each jump by the next one, if any (pointer jumping); `longer` flags those extended."""
    next_jumps = jumps.select("node", "via", "distance").toDF(
        "via", "beyond", "further"
    )
    return balanced_join(jumps, next_jumps, "via", "left").select(
        "node",
        coalesce("beyond", "via").alias("via"),
        (col("distance") + coalesce("further", lit(0))).alias("distance"),
        col("beyond").isNotNull().alias("longer"),
    )


def _improvements(candidates: DataFrame, known: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the best candidates that improve on the `known` routes.

    Known routes are considered only for nodes that have a candidate.
    """
    best = materialize(_select_shortest_routes(candidates))
    current = _select_shortest_routes(known.join(best, "node", "left_semi")).toDF(
        "node", "rival"
    )
    is_better = col("rival").isNull() | (col("route") < col("rival"))
    improved = best.join(current, "node", "left").filter(is_better).drop("rival")
    result = materialize_and_count(improved)
    release(best)
    return result


def find_nearest_targets(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """Return the nearest `target` and its `distance` for each `node` with a path to one.

    `edges` has `node`, `via` and a non-negative `distance`; `exits` pairs a `node` with a
    `target` at distance 0. Ties are broken by the smallest target.

    Edges are materialized once, and each iteration propagates only the routes improved by the
    previous one. Nodes with a single outgoing edge also use pointer jumping, so an
    unbranched chain of n nodes takes about log n iterations.
    """
    min_dist = F.min("distance").cast("bigint").alias("distance")
    edges = materialize(edges.groupBy("node", "via").agg(min_dist))
    sole_successor = when(F.count("*") == 1, F.min("via")).alias("via")
    jumps, num_jumps = materialize_and_count(
        edges.groupBy("node").agg(sole_successor, min_dist).dropna()
    )
    # After this many doublings, only jumps around a cycle would keep growing.
    doublings = num_jumps.bit_length()

    exit_route = struct(lit(0).cast("bigint").alias("distance"), "target").alias(
        "route"
    )
    frontier, count = materialize_and_count(
        _select_shortest_routes(exits.select("node", exit_route))
    )
    known = [frontier]
    while count:
        jump_routes = frontier
        if doublings:
            doubled, num_extended = materialize_and_count(
                _double_jumps(jumps), col("longer")
            )
            release(jumps)
            jumps = doubled
            doublings = doublings - 1 if num_extended else 0
            jump_routes = union_all(*known)
        candidates = union_all(
            _extend_routes(edges, frontier), _extend_routes(jumps, jump_routes)
        )
        frontier, count = _improvements(candidates, union_all(*known))
        if len(known) == _PASSES_PER_CONTRACTION:
            compacted = materialize(_select_shortest_routes(union_all(*known)))
            release(*known)
            known = [compacted]
        known.append(frontier)

    nearest = materialize(
        _select_shortest_routes(union_all(*known)).select("node", "route.*")
    )
    release(edges, jumps, *known)
    return nearest
