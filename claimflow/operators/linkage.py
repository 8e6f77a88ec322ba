"""Referential integrity audits across claims, policies, customers and photos.

Lookup tables are deduplicated before each join, so duplicate rows never cause fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.frames import alias_columns
from claimflow.operators.skew import join_summary, skew_left_join, group_after_join
from claimflow.runtime import materialize

# Reasons the joins can drop a claim, in pipeline order.
_DROP_REASONS = {
    "no policy": "has_customer IS NULL",
    "no customer": "NOT has_customer",
    "no borough": "NOT has_borough",
    "no claim number": "claim_no IS NULL",
    "no photo listed": "has_file IS NULL",
    "no photo file": "NOT has_file",
}

_PHOTO_FINDINGS = {
    "no metadata": "line_count = 0",
    "no file": "file_count = 0",
    "several files": "file_count > 1",
    "several claims": "several_claims",
    "unknown claim": "unknown_claim",
    "other vehicle": "other_vehicle",
}


def find_dropped_claims(
    claims: DataFrame,
    policies: DataFrame,
    customers: DataFrame,
    photos: DataFrame,
    metadata: DataFrame,
) -> DataFrame:
    """Return claims dropped before rule evaluation, each with the first applicable ``reason``."""
    customer_flags = customers.groupBy(F.col("customer_id").alias("cust_id")).agg(
        F.expr("bool_or(borough IS NOT NULL) AS has_borough")
    )
    policy_flags = (
        join_summary(policies, customer_flags, "cust_id", "left")
        .groupBy("policy_no")
        .agg(
            *alias_columns(
                has_customer=F.count("has_borough") > 0,
                has_borough=F.bool_or("has_borough"),
            )
        )
    )
    photo_flags = (
        join_summary(metadata, _count_files(photos), "image_name", "left")
        .groupBy("claim_no")
        .agg(F.expr("count(files) > 0 AS has_file"))
    )
    joined_df = join_summary(claims, policy_flags, "policy_no", "left")
    cases = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in _DROP_REASONS.items()
    )
    return (
        join_summary(joined_df, photo_flags, "claim_no", "left")
        .selectExpr("claim_no", "policy_no", "total", f"CASE {cases} END AS reason")
        .filter("reason IS NOT NULL")
    )


def audit_photo_links(
    photos: DataFrame, metadata: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return one row per image name and ``finding``, with its file and metadata line counts."""
    image_summary = (
        _validate_links(metadata, claims, policies)
        .unionByName(_count_files(photos), allowMissingColumns=True)
        .groupBy("image_name")
        .agg(
            *alias_columns(
                file_count=F.zeroifnull(F.sum("files")),
                line_count=F.zeroifnull(F.sum("lines")),
                several_claims=F.min("claim_no") != F.max("claim_no"),
                unknown_claim=F.bool_or("unknown_claim"),
                other_vehicle=F.bool_or("other_vehicle"),
            )
        )
    )
    findings = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in _PHOTO_FINDINGS.items()
    )
    return image_summary.selectExpr(
        "image_name",
        f"explode(array({findings})) AS finding",
        "file_count",
        "line_count",
    ).filter("finding IS NOT NULL")


def find_reused_photos(photos: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per file content and claim, for the contents that several claims rest on.

    Contents are compared by digest, so no bytes are shuffled, and claims are counted, not paired.
    A name that different pictures share proves no reuse; ``audit_photo_links`` reports those.
    """
    image_hashes = (
        photos.withColumn("digest", F.sha2("image_content", 256))
        .groupBy("image_name")
        .agg(
            *alias_columns(
                content_sha256=F.min("digest"),
                image_path=F.min("image_path"),
                one_picture=F.min("digest") == F.max("digest"),
            )
        )
        .filter("one_picture")
    )
    links = metadata.select("image_name", "claim_no").dropna()
    usages = join_summary(links, image_hashes, "image_name").groupBy(
        "content_sha256", "claim_no"
    )
    # Materialize so that the count and the final join do not each scan all the photos.
    usages = materialize(
        usages.agg(F.min("image_path").alias("image_path")), "photo-uses"
    )
    claim_counts = usages.groupBy("content_sha256").agg(
        F.count("*").alias("claims_sharing")
    )
    return join_summary(
        usages, claim_counts.filter("claims_sharing > 1"), "content_sha256"
    )


def _count_files(photos: DataFrame) -> DataFrame:
    return photos.groupBy("image_name").agg(F.count("*").alias("files"))


def _validate_links(
    metadata: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Count each distinct metadata line and flag unknown claims and mismatched vehicles."""
    link_keys = ("image_name", "claim_no", "chassis_no")
    line_counts = (
        metadata.filter("image_name IS NOT NULL")
        .groupBy(*link_keys)
        .agg(F.count("*").alias("lines"))
    )
    known_claims = claims.selectExpr(
        "claim_no", "policy_no", "true AS known"
    ).distinct()
    insured_vehicles = policies.select("policy_no", "chassis_no").dropna().distinct()
    policy_flags = insured_vehicles.groupBy("policy_no").agg(
        F.lit(True).alias("any_vehicle")
    )
    # Include the chassis number in the join key to avoid fan-out on fleet policies.
    joined_df = join_summary(
        join_summary(
            skew_left_join(line_counts, known_claims, "claim_no"),
            policy_flags,
            "policy_no",
            "left",
        ),
        insured_vehicles.withColumn("same_vehicle", F.lit(True)),
        ["policy_no", "chassis_no"],
        "left",
    )
    vehicle_mismatch = (
        "chassis_no IS NOT NULL AND count(any_vehicle) > 0 AND count(same_vehicle) = 0"
    )
    return group_after_join(joined_df, *link_keys).agg(
        *alias_columns(
            lines=F.max("lines"),
            unknown_claim=F.count("known") == 0,
            other_vehicle=F.expr(vehicle_mismatch),
        )
    )
