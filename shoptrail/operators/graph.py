"""Graph analytics over sessions: identity stitching, co-occurrence, PageRank.

Iterative algorithms run as DataFrame joins and aggregates and cut their
lineage by storing each round as a table in the shared checkpoint folder.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ordered import consecutive_pair_counts, time_bucket
from shoptrail.operators.sessions import NAVIGATION_ORDER, navigation_rows
from shoptrail.session import materialize, shared_dir


def identity_clusters(silver: DataFrame) -> DataFrame:
    """Connected components of user ids linked by shared sessions.

    cluster_id is the smallest user id (ordinal order) of the component.
    Only sessions with at least two users link anyone, so the propagation
    runs on that (small) subgraph; every other user is alone with itself.
    Labels spread as minimum labels user -> session -> user, with one
    pointer-jumping step per round to shorten long chains.
    """
    shared_dir(silver.sparkSession)
    # Distinct (user, session) pairs, stored once: every later step reads them.
    edges = materialize(silver.select("user_id", "session_id").distinct(), "user-sessions")
    shared = (
        edges.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("session_id")
    )
    links = materialize(edges.join(shared, "session_id"), "shared-links")
    labels = materialize(links.select("user_id").distinct().withColumn("label", F.col("user_id")), "labels")
    while True:
        by_session = links.join(labels, "user_id").groupBy("session_id").agg(
            F.min("label").alias("label")
        )
        by_user = links.join(by_session, "session_id").groupBy("user_id").agg(
            F.min("label").alias("label")
        )
        hop = by_user.select(F.col("user_id").alias("label"), F.col("label").alias("label2"))
        jumped = by_user.join(hop, "label", "left").select(
            "user_id", F.least("label", F.coalesce("label2", "label")).alias("label")
        )
        new = materialize(jumped, "labels")
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "user_id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    users = edges.select("user_id").distinct()
    assigned = users.join(labels, "user_id", "left").select(
        "user_id", F.coalesce("label", "user_id").alias("cluster_id")
    )
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")


def _session_items(rows: DataFrame) -> DataFrame:
    """Distinct (session, product) pairs, stored once: several steps read them."""
    shared_dir(rows.sparkSession)
    return materialize(
        rows.where(F.col("product_id").isNotNull()).select("session_id", "product_id").distinct(),
        "session-items",
    )


# Products per block when a session's product list is split for pairing.
PAIR_BLOCK = 64


def _pair_sessions(items: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(product_a < product_b, sessions containing both) from distinct
    (session, product) rows.

    A session with k products yields k(k-1)/2 pairs. To keep a hot session
    (a crawler viewing the whole catalog) from landing in one task, its
    products are hashed into ceil(k / block) blocks and the self-join runs on
    (session, lower block, higher block): each block pair is its own join key
    and occurs once, so the session's pairs are spread over many tasks. A
    session with at most ``block`` products is one block and is joined as it is.
    """
    sizes = items.groupBy("session_id").agg(F.count(F.lit(1)).alias("_k"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(block))).cast("int")
    keyed = items.join(sizes, "session_id").withColumn("_nb", blocks).withColumn(
        "_blk", F.pmod(F.xxhash64("product_id"), F.col("_nb")).cast("int")
    )
    left = keyed.select(
        "session_id", F.col("product_id").alias("_p"), F.col("_blk").alias("_i"),
        F.explode(F.sequence("_blk", F.col("_nb") - 1)).alias("_j"),
    )
    right = keyed.select(
        "session_id", F.col("product_id").alias("_q"), F.col("_blk").alias("_j"),
        F.explode(F.sequence(F.lit(0), "_blk")).alias("_i"),
    )
    return (
        left.join(right, ["session_id", "_i", "_j"])
        .where((F.col("_i") < F.col("_j")) | (F.col("_p") < F.col("_q")))
        .groupBy(F.least("_p", "_q").alias("product_a"), F.greatest("_p", "_q").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def _frequent_pairs(items: DataFrame, per_product: DataFrame, least: int) -> DataFrame:
    """Pairs in at least ``least`` sessions; products in fewer sessions are not paired at all."""
    often = per_product.where(F.col("n") >= least).select("product_id")
    return _pair_sessions(items.join(often, "product_id", "left_semi")).where(F.col("sessions") >= least)


def product_co_views(silver: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Unordered product pairs viewed in the same sessions, with session counts."""
    items = _session_items(silver.where(F.col("event_type") == "page_view"))
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = _frequent_pairs(items, per_product, min_sessions)
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("a_sessions"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("b_sessions"))
    return pairs.join(pa, "product_a").join(pb, "product_b").select(
        "product_a", "product_b", "sessions", "a_sessions", "b_sessions"
    )


def co_purchase_rules(silver: DataFrame, min_together: int = 2) -> DataFrame:
    """Association rules between products bought in the same session."""
    items = _session_items(silver.where(F.col("event_type") == "purchase"))
    baskets = items.select("session_id").distinct().agg(F.count(F.lit(1)).alias("b"))
    total = baskets.scalar()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = _frequent_pairs(items, per_product, min_together)
    # Each unordered pair gives both rules, from one pass over the pairs.
    both_ways = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent")),
                F.struct(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent")),
            )
        ).alias("rule"),
        "sessions",
    ).select("rule.antecedent", "rule.consequent", "sessions")
    ante = per_product.select(F.col("product_id").alias("antecedent"), F.col("n").alias("n_a"))
    cons = per_product.select(F.col("product_id").alias("consequent"), F.col("n").alias("n_c"))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("sessions") / F.col("n_a")
    return rules.select(
        "antecedent",
        "consequent",
        F.col("sessions").alias("together"),
        (F.col("sessions") / total).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_c") / total)).alias("lift"),
    )


def navigation_edges(nav: DataFrame) -> DataFrame:
    """Weighted edges between consecutive different products viewed in a session."""
    views = nav.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    pairs = consecutive_pair_counts(
        views,
        group=["session_id"],
        order=NAVIGATION_ORDER,
        value="product_id",
        bucket=time_bucket(F.col("event_ts")),
    )
    return pairs.where(F.col("prev_product_id") != F.col("product_id")).select(
        F.col("prev_product_id").alias("src"),
        F.col("product_id").alias("dst"),
        F.col("pairs").cast("double").alias("weight"),
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted ``edges`` (src, dst, weight).

    Nodes without out-edges spread their score evenly over all nodes, so the
    scores sum to 1. Each iteration is one join and aggregate, stored as a
    table; the dangling mass enters the next iteration as a scalar subquery
    over that table. Every ``check_every`` iterations the L1 change of the
    scores is checked against ``tol``, which it falls below for any damping under 1: that sum is the only value brought to
    the driver.
    """
    shared_dir(nodes.sparkSession)
    edges = materialize(edges, "pagerank-input")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    flagged = materialize(
        nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling")),
        "pagerank-nodes",
    )
    n = flagged.count()
    if n == 0:
        return flagged.select("node", F.lit(0.0).alias("score"))
    trans = materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")),
        "pagerank-edges",
    )
    rank = flagged.withColumn("score", F.lit(1.0 / n))
    base = (1.0 - damping) / n
    for done in itertools.count(1):
        # Mass of nodes without out-edges, read from the stored previous round.
        dangling = rank.agg(
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0))
        ).scalar()
        flow = (
            trans.join(rank.select(F.col("node").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        inflow = F.coalesce(F.col("inflow"), F.lit(0.0))
        rank = materialize(
            rank.select("node", "dangling", F.col("score").alias("old"))
            .join(flow, "node", "left")
            .select(
                "node",
                "dangling",
                "old",
                (F.lit(base) + F.lit(damping) * (inflow + dangling / F.lit(float(n)))).alias("score"),
            ),
            "pagerank-round",
        )
        if done % check_every == 0:
            change = rank.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
            if change is None or change < tol:
                break
        rank = rank.drop("old")
    return rank.select("node", "score")


def product_navigation_rank(clean_with_origin: DataFrame, files: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of products over page-view navigation in sessions."""
    nodes = (
        clean_with_origin.where(
            (F.col("event_type") == "page_view") & F.col("product_id").isNotNull()
        )
        .select(F.col("product_id").alias("node"))
        .distinct()
    )
    edges = navigation_edges(navigation_rows(clean_with_origin, files))
    return pagerank(nodes, edges).select(F.col("node").alias("product_id"), "score")
