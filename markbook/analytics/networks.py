"""Graph analytics on investors, linked by jointly owned portfolios and by the tickers they hold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from markbook.operators.skew import salted_join, salt_count_expr
from markbook.schemas import PORTFOLIO_KEY
from markbook.sources.scratch import cached, checkpoint

# Iterations between checkpoints, which limit both query plan size and recomputation after an executor failure.
CHECKPOINT_INTERVAL = 5


def ownership_groups(investors: DataFrame, ownership: DataFrame) -> DataFrame:
    """Group investors into connected components by joint portfolio ownership, each labelled with its lowest id."""
    valid_ownership = ownership.select(*PORTFOLIO_KEY).join(
        investors, "investor_id", "left_semi"
    )
    # Linking co-owners to the portfolio's lowest owner id needs one edge per owner instead of one per pair.
    min_owners = valid_ownership.groupBy("portfolio_id").agg(
        F.min("investor_id").alias("low")
    )
    edges = salted_join(valid_ownership, min_owners, ["portfolio_id"]).selectExpr(
        "investor_id as high", "low"
    )
    portfolio_counts = min_owners.groupBy(col("low").alias("investor_id")).count()
    members = checkpoint(
        investors.join(
            connected_components(edges).toDF("investor_id", "root"),
            "investor_id",
            "left",
        )
        .join(portfolio_counts, "investor_id", "left")
        .selectExpr(
            "investor_id",
            "coalesce(root, investor_id) as group_id",
            "coalesce(count, 0) as count",
        )
    )
    group_counts = members.groupBy("group_id").agg(
        count("*").alias("investor_count"), F.sum("count").alias("portfolio_count")
    )
    members_with_counts = salted_join(members, group_counts, ["group_id"])
    return members_with_counts.select(
        "investor_id", "group_id", "investor_count", "portfolio_count"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `(high, low)` edges, `high >= low`, to one edge from each non-root node to its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). Each pass roughly halves path
    lengths, and a high-degree node's neighbours are only aggregated, never collected into a list.
    """
    edges = checkpoint(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        with cached(_large_star(edges)) as large_star_edges:
            edges = checkpoint(_small_star(large_star_edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return salted_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    edges = salted_join(edges, min_neighbours, ["high"])
    return edges.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) and count(*) > 1 as open"))
        .filter("open")
        .isEmpty()
    )


def compute_holdings_page_rank(
    holdings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the bipartite graph of investors and tickers linked by non-zero positions."""
    investor = "struct('investor' as type, investor_id as id)"
    ticker = "struct('ticker' as type, ticker as id)"
    edges = (
        holdings.filter("quantity != 0")
        .select("investor_id", "ticker")
        .distinct()
        .selectExpr(
            f"stack(2, {investor}, {ticker}, {ticker}, {investor}) as (node, neighbour)"
        )
    )
    ranks = page_rank(edges, iterations, damping)
    return ranks.selectExpr(
        "node.type as node_type", "node.id as node_id", "neighbour_count", "score"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `(node, neighbour_count, score)` for distinct `(node, neighbour)` edges listed in both directions.

    To handle skew, a high-degree node's edges are salted once, and its score is replicated to each salt per iteration.
    """
    num_salts = salt_count_expr("neighbour_count", edges)
    nodes = checkpoint(edges.groupBy("node").agg(count("*").alias("neighbour_count")))
    edges = salted_join(edges, nodes, ["node"])
    edges = checkpoint(
        edges.selectExpr(
            "node", "neighbour", f"pmod(hash(neighbour), {num_salts}) as salt"
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    updated_score = (1 - damping) * uniform_score + damping * F.sum("offer")
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = checkpoint(scores)
        contributions = scores.selectExpr(
            "node",
            "score / neighbour_count as offer",
            f"explode(sequence(0, {num_salts} - 1)) as salt",
        )
        scores = (
            edges.join(contributions, ["node", "salt"])
            .groupBy(col("neighbour").alias("node"))
            .agg(count("*").alias("neighbour_count"), updated_score.alias("score"))
        )
    return scores
