"""Connected components, used to group policyholders linked by shared vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.frames import alias_columns
from claimflow.operators.skew import join_summary
from claimflow.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no output row. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge list never grows, no adjacency
    list is collected in one place, and a chain of n nodes converges in about log n iterations.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links = materialize(links.filter("node > root").distinct(), "components")
    while not _is_settled(links):
        links = materialize(_small_star(_large_star(links)), "components")
    return links


def group_customers(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each policyholder's group, with the group's size and distinct claim count."""
    valid_policies_df = policies.filter("cust_id IS NOT NULL")
    owners_df = valid_policies_df.filter("chassis_no IS NOT NULL").select(
        "chassis_no", "cust_id"
    )
    # Link a vehicle's owners to its minimum owner ID to connect them without generating all pairs.
    hubs_df = owners_df.groupBy("chassis_no").agg(F.min("cust_id").alias("hub"))
    roots_df = connected_components(
        join_summary(owners_df, hubs_df, "chassis_no").select("cust_id", "hub")
    )

    def with_group_id(df: DataFrame) -> DataFrame:
        joined_df = df.join(roots_df, F.expr("cust_id = node"), "left")
        return joined_df.withColumn("group_id", F.coalesce("root", "cust_id")).drop(
            "node", "root"
        )

    members_df = with_group_id(valid_policies_df.select("cust_id").distinct())
    group_policies_df = (
        with_group_id(valid_policies_df.select("cust_id", "policy_no"))
        .drop("cust_id")
        .distinct()
    )
    group_stats_df = (
        members_df.unionByName(
            _count_claims_per_group(claims, group_policies_df), allowMissingColumns=True
        )
        .groupBy("group_id")
        .agg(
            *alias_columns(
                group_size=F.count("cust_id"),
                group_claims=F.zeroifnull(F.sum("claims")),
            )
        )
    )
    return join_summary(members_df, group_stats_df, "group_id").select(
        "cust_id", "group_id", "group_size", "group_claims"
    )


def _count_claims_per_group(claims: DataFrame, group_policies: DataFrame) -> DataFrame:
    """Return partial ``claims`` counts that sum to each group's distinct claim count.

    Single-policy claims cannot be double-counted, so they are pre-aggregated by policy before the
    join to groups. Only the few multi-policy claims are joined and deduplicated individually.
    """
    claim_policies_df = claims.select("claim_no", "policy_no").dropna()
    per_claim_df = claim_policies_df.groupBy("claim_no").agg(
        *alias_columns(
            policy_no=F.min("policy_no"),
            several=F.min("policy_no") != F.max("policy_no"),
        )
    )
    policy_counts_df = (
        per_claim_df.filter("NOT several")
        .groupBy("policy_no")
        .agg(F.count("*").alias("claims"))
    )
    partial_counts_df = join_summary(
        group_policies, policy_counts_df, "policy_no"
    ).select("group_id", "claims")
    multi_policy_df = join_summary(
        claim_policies_df, per_claim_df.filter("several").select("claim_no"), "claim_no"
    ).distinct()
    group_claims_df = (
        multi_policy_df.join(group_policies, "policy_no")
        .select("group_id", "claim_no")
        .distinct()
    )
    return partial_counts_df.union(
        group_claims_df.selectExpr("group_id", "1 AS claims")
    )


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots_df = _get_min_roots(links).withColumnRenamed("node", "root")
    return join_summary(links, min_roots_df, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and attach the node's other roots to that minimum."""
    return (
        join_summary(links, _get_min_roots(links), "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_settled(links: DataFrame) -> bool:
    """Check for convergence to stars: a node that has a root appears in no other edge."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_root)"
    )
    conflicts_df = endpoints_df.groupBy("id").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS conflict")
    )
    return conflicts_df.filter("conflict").isEmpty()
