"""Graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_zero
from chartloom.operators.joins import lookup_join
from chartloom.session import get_shuffle_partitions
from chartloom.storage.workspace import IterationCheckpointer, materialize

# Number of PageRank iterations between the checkpoints that truncate the lineage.
_ITERATIONS_PER_PLAN = 4

# Only groups up to this size are expanded into node pairs.
_SMALL_GROUP_THRESHOLD = 16
_MEMBERS_PER_BLOCK = 256


def _parents(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("parent")
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step.

    These reconnect each node's larger and then its smaller neighbors to its smallest neighbor.
    """
    large_star_df = lookup_join(edges, _parents(edges, "low"), "low").select(
        "high", F.coalesce("parent", "low").alias("low")
    )
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    with_parent_df = lookup_join(large_star_df, _parents(large_star_df, "high"), "high")
    return with_parent_df.select(*alias_columns(high=child, low="parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *alias_columns(is_child=F.max("is_child"), links=F.count("*"))
    )
    return degrees_df.filter((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component` and component `size`.

    A component is identified by its smallest node. A self-loop declares a node without connecting
    it. The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never exceeds that of the input, and
    even long chains converge in a few iterations.
    """
    endpoint_cols = edges.columns
    oriented_df = edges.select(
        *alias_columns(high=F.greatest(*endpoint_cols), low=F.least(*endpoint_cols))
    )
    distinct_edges_df = materialize(oriented_df.distinct())
    edges_df = distinct_edges_df.filter(F.col("high") != F.col("low"))
    checkpointer = IterationCheckpointer()
    while not _is_star_forest(edges_df):
        edges_df = checkpointer.advance(_contract_stars(edges_df))
    nodes_df = distinct_edges_df.select(F.explode(F.array("high", "low")).alias("node"))
    components_df = (
        nodes_df.withColumn("component", F.col("node"))
        .unionByName(edges_df.select(*alias_columns(node="high", component="low")))
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    child_counts_df = edges_df.groupBy(F.col("low").alias("component")).count()
    joined_df = lookup_join(components_df, child_counts_df, "component")
    return joined_df.select(
        "node", "component", (coalesce_zero("count") + 1).alias("size")
    )


def _cooccurring_kind_pairs(
    large_groups_df: DataFrame, kinds_df: DataFrame
) -> DataFrame:
    """Return the (`kind`, `partner_kind`) pairs that share a large group, via a salted self-join."""
    num_blocks = F.ceil(F.col("size") / _MEMBERS_PER_BLOCK)
    group_kinds_df = (
        lookup_join(large_groups_df, kinds_df, "node")
        .select("group", "size", "kind")
        .distinct()
    )
    salted_df = group_kinds_df.select(
        "group", "kind", F.pmod(F.xxhash64("kind"), num_blocks).alias("block")
    )
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    replicated_df = group_kinds_df.select(
        "group", *alias_columns(partner_kind="kind", block=all_blocks)
    )
    partitioned_df = salted_df.repartition(
        get_shuffle_partitions(large_groups_df.sparkSession), "group", "block"
    )
    pairs_df = partitioned_df.join(replicated_df.hint("merge"), ["group", "block"])
    return pairs_df.select("kind", "partner_kind").distinct()


def count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Count the distinct `partners` that each `node` shares a group with.

    `memberships` has distinct rows of `group`, `node` and group `size`. Large groups are never
    expanded into node pairs. Nodes in the same set of large groups form an equivalence class
    (`kind`) and have the same partners in those groups, so classes are paired instead. For example,
    two huge overlapping groups yield only three classes.
    """
    large_groups_df = memberships.filter(F.col("size") > _SMALL_GROUP_THRESHOLD)
    group_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2))
    )
    kinds_df = large_groups_df.groupBy("node").agg(group_set_hash.alias("kind"))
    partner_kinds_df = kinds_df.toDF("partner", "partner_kind")
    kind_pairs_df = materialize(_cooccurring_kind_pairs(large_groups_df, kinds_df))
    partner_counts_df = (
        lookup_join(
            kind_pairs_df,
            partner_kinds_df.groupBy("partner_kind").count(),
            "partner_kind",
        )
        .groupBy("kind")
        .agg((F.sum("count") - 1).alias("partners"))
    )
    small_groups_df = memberships.filter(
        F.col("size").between(2, _SMALL_GROUP_THRESHOLD)
    ).select("group", "node")
    pairs_df = small_groups_df.join(
        small_groups_df.toDF("group", "partner"), "group"
    ).filter("node != partner")
    labeled_pairs_df = lookup_join(
        pairs_df.select("node", "partner").distinct(), kinds_df, "node"
    )
    labeled_pairs_df = lookup_join(labeled_pairs_df, partner_kinds_df, "partner")
    both_in_large = F.isnotnull("kind") & F.isnotnull("partner_kind")
    uncounted_pairs_df = labeled_pairs_df.filter(~both_in_large).unionByName(
        lookup_join(
            labeled_pairs_df.filter(both_in_large),
            kind_pairs_df,
            ("kind", "partner_kind"),
            "left_anti",
        )
    )
    return (
        lookup_join(kinds_df, partner_counts_df, "kind")
        .select("node", "partners")
        .union(uncounted_pairs_df.select("node", F.lit(1)))
        .union(memberships.select("node", F.lit(0)))
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def group_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank, weighting each edge by the total `strength` of the groups its nodes share.

    `memberships` is as in `count_distinct_partners`, plus each group's `strength`. Returns each
    `node` with its total `weight` and its `score`.

    Scores propagate through groups rather than pairwise edges: each member contributes to its group
    and receives the other members' contributions, which is linear in the number of memberships.
    Dangling nodes (those without partners) distribute their score evenly over all nodes. They all
    have the same score, so it is updated by formula each iteration without a pass over the data.
    """
    weight = F.sum((F.col("size") - 1) * F.col("strength"))
    nodes_df = materialize(memberships.groupBy("node").agg(weight.alias("weight")))
    num_nodes, num_dangling = nodes_df.agg(
        F.count("*"), F.count_if(F.col("weight") == 0)
    ).first()
    num_nodes = max(num_nodes, 1)
    shared_groups_df = memberships.filter(F.col("size") > 1).select(
        "group", "strength", "node"
    )
    members_df = materialize(lookup_join(shared_groups_df, nodes_df, "node"))

    base_score = 1 / num_nodes
    checkpointer = IterationCheckpointer()
    scores_df = nodes_df.filter(F.col("weight") > 0).withColumn(
        "score", F.lit(base_score)
    )
    incoming_score = F.expr("strength * (sum(paid) OVER (PARTITION BY group) - paid)")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores_df = checkpointer.advance(scores_df)
        base_score = (1 - damping + damping * num_dangling * base_score) / num_nodes
        contributions_df = scores_df.selectExpr("node", "score / weight AS paid")
        scores_df = (
            lookup_join(members_df, contributions_df, "node", "inner")
            .withColumn("received", incoming_score)
            .groupBy("node", "weight")
            .agg((base_score + damping * F.sum("received")).alias("score"))
        )
    return scores_df.unionByName(
        nodes_df.filter(F.col("weight") == 0).withColumn("score", F.lit(base_score))
    )
