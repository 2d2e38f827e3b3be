"""Graph jobs over train identities and the location network, as iterated DataFrame joins.

Each round is a distributed join and aggregation; lineage is cut with
``checkpoint()`` into the cluster's checkpoint folder every round, so a lost
executor recomputes at most one round. Only convergence counts reach the
driver. The graphs are derived from the movement rows: train-rename links
and consecutive-report links between locations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# --- train identity changes ------------------------------------------------------


def rename_links(movements: DataFrame) -> DataFrame:
    """(node, nxt): each train identity's rename target, the smallest when several."""
    linked = movements.where(
        F.col("train_id").isNotNull() & F.col("current_train_id").isNotNull() & (F.col("train_id") != F.col("current_train_id"))
    )
    return linked.groupBy(F.col("train_id").alias("node")).agg(F.min("current_train_id").alias("nxt"))


# Largest node table sent whole to every task; larger graphs join by shuffle.
BROADCAST_MAX_NODES = 200_000


def _double(state: DataFrame, cols: dict[str, callable], small: bool = False) -> DataFrame:
    """One pointer-doubling round: follow ``p`` to the state of the node it points at.

    ``small`` says the node count is known to be at most ``BROADCAST_MAX_NODES``.
    """
    there = state.select(*[F.col(c).alias(f"t_{c}") for c in state.columns])
    joined = state.join(F.broadcast(there) if small else there, state["p"] == there["t_node"], "left")
    return joined.select("node", *[fn(F.col(c), F.col(f"t_{c}")).alias(c) for c, fn in cols.items()])


def resolve_train_renames(movements: DataFrame) -> DataFrame:
    """Every train identity with its final identity and the links followed to reach it.

    Links form a graph where each identity has at most one successor. Pointer
    doubling finds, after ``ceil(log2 n)`` rounds, where each walk settles: a
    terminal identity, or a cycle whose smallest member becomes final. Cycles
    are then cut at that member, and a second doubling pass gives every
    identity its final identity and hop count.
    """
    # Nodes and links both come from the distinct pairs, so the reports are read once.
    pairs = movements.select("train_id", "current_train_id").distinct().checkpoint(eager=True)
    ids = pairs.select(F.explode(F.array("train_id", "current_train_id")).alias("node"))
    nodes = ids.where(F.col("node").isNotNull()).distinct()
    links = rename_links(pairs)
    involved = links.select("node").union(links.select(F.col("nxt").alias("node"))).distinct()
    sub = involved.join(links, "node", "left").checkpoint(eager=True)
    n_sub = sub.count()
    small = n_sub <= BROADCAST_MAX_NODES
    rounds = max(1, math.ceil(math.log2(n_sub + 1)) + 1)

    # Phase 1: where each walk settles, and the smallest node over 2^k steps.
    state = sub.select("node", F.coalesce("nxt", "node").alias("p"), F.col("node").alias("m"), F.col("nxt").isNotNull().alias("linked"))
    for _ in range(rounds):
        state = _double(
            state,
            {"p": lambda a, b: b, "m": lambda a, b: F.least(a, b), "linked": lambda a, b: a},
            small,
        ).checkpoint(eager=True)
    # A walk still on a linked node after n steps is on a cycle; its window minimum is the cycle's minimum.
    settled = state.select("node", F.col("p").alias("y"))
    at_y = state.select(F.col("node").alias("y"), F.col("m").alias("cycle_min"), F.col("linked").alias("y_linked"))
    cycle_mins = settled.join(at_y, "y").where("y_linked").select(F.col("cycle_min").alias("node")).distinct().withColumn("is_root", F.lit(True))

    # Phase 2: cut each cycle at its minimum, then double to the terminal counting links.
    cut = sub.join(cycle_mins, "node", "left").withColumn(
        "nxt", F.when(F.col("is_root"), F.lit(None)).otherwise(F.col("nxt"))
    )
    state = cut.select("node", F.coalesce("nxt", "node").alias("p"), F.col("nxt").isNotNull().cast("int").alias("d"))
    terminals = cut.where(F.col("nxt").isNull()).select(F.col("node").alias("p"))
    for _ in range(rounds):
        if state.join(terminals, "p", "left_anti").isEmpty():
            break
        state = _double(state, {"p": lambda a, b: b, "d": lambda a, b: a + b}, small).checkpoint(eager=True)
    resolved = state.select("node", F.col("p").alias("final_train_id"), F.col("d").alias("hops"))
    return nodes.join(resolved, "node", "left").select(
        F.col("node").alias("train_id"),
        F.coalesce("final_train_id", "node").alias("final_train_id"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
    )


# --- the location network --------------------------------------------------------------


def location_pairs(movements: DataFrame) -> DataFrame:
    """(src, dst, weight): reports per location and next reported location, nulls included; fixed, as nodes and edges both come from it."""
    pairs = movements.groupBy(F.col("loc_stanox").alias("src"), F.col("next_report_stanox").alias("dst"))
    return pairs.agg(F.count(F.lit(1)).alias("weight")).checkpoint(eager=True)


def location_edges(pairs: DataFrame) -> DataFrame:
    """The ``pairs`` that link a location to another one, both known."""
    return pairs.where(F.col("src") != F.col("dst"))


def location_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("src", "dst")).alias("node")).where(F.col("node").isNotNull()).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(adj: DataFrame, small: bool = False) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    m = F.broadcast(m) if small else m
    return adj.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(adj: DataFrame, small: bool = False) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    lower = adj.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(F.broadcast(m) if small else m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return spokes.union(own).where(F.col("u") != F.col("v"))


def location_network_components(movements: DataFrame) -> DataFrame:
    """Each location with its component's smallest code and the component's size.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node in
    O(log^2 n) rounds, using only joins and min-aggregations. Rounds go on until
    nothing changes.
    """
    pairs = location_pairs(movements)
    nodes = location_nodes(pairs).checkpoint(eager=True)
    small = nodes.count() <= BROADCAST_MAX_NODES
    edges = location_edges(pairs).select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    adj = _both_ways(edges).checkpoint(eager=True)
    same = False
    while not same:
        nxt = _both_ways(_small_star(_both_ways(_large_star(adj, small)), small)).checkpoint(eager=True)
        same = nxt.exceptAll(adj).union(adj.exceptAll(nxt)).isEmpty()
        adj = nxt
    root = adj.groupBy("u").agg(F.min("v").alias("m"))
    labelled = nodes.join(root, nodes["node"] == root["u"], "left").select(
        "node", F.least(F.coalesce("m", "node"), F.col("node")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(F.col("node").alias("stanox"), "component", "component_size")


def location_importance_rank(
    movements: DataFrame,
    damping: float = 0.85,
    tol: float = 5e-5,
    max_rounds: int = 300,
    check_every: int = 5,
    broadcast_max_nodes: int = BROADCAST_MAX_NODES,
) -> DataFrame:
    """PageRank of locations over weighted consecutive-report links, dangling mass spread evenly.

    Iterates score(v) = (1-d)/N + d (sum of in-link shares + dangling/N)
    until the largest relative change in a round is below ``tol``; the
    remaining error is then at most about tol x d / (1 - d). When the node
    count N is at most ``broadcast_max_nodes``, the score vector is broadcast
    to the link table each round, so a round shuffles only the per-node sums.
    Each round is checkpointed, which cuts the lineage, and convergence is
    checked every ``check_every`` rounds. Scores that haven't converged after
    ``max_rounds`` raise an error.
    """
    pairs = location_pairs(movements)
    nodes = location_nodes(pairs).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("stanox"), F.lit(0.0).alias("score"))
    small = n <= broadcast_max_nodes

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    edges = location_edges(pairs)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    shares = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share")).checkpoint(eager=True)
    has_out = out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    base = nodes.join(has_out, "node", "left").select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    scores = base.withColumn("score", F.lit(1.0 / n)).checkpoint(eager=True)
    for i in range(1, max_rounds + 1):
        dangling = scores.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("dm")).withColumn("__k", F.lit(1))
        inflow = (
            shares.join(maybe_broadcast(scores.select(F.col("node").alias("src"), "score")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
        nxt = (
            scores.select("node", "dangling", F.col("score").alias("prev"))
            .join(maybe_broadcast(inflow), "node", "left")
            .withColumn("__k", F.lit(1))
            .join(F.broadcast(dangling), "__k")
            .select(
                "node",
                "dangling",
                "prev",
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("dm") / F.lit(n))).alias("score"),
            )
        )
        nxt = nxt.checkpoint(eager=True)
        scores = nxt.drop("prev")
        if i % check_every == 0:
            delta = nxt.agg(F.max(F.abs(F.col("score") - F.col("prev")) / F.col("score")).alias("d")).first()["d"]
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"location scores have not converged after {max_rounds} rounds")
    return scores.select(F.col("node").alias("stanox"), "score")
