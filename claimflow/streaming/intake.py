"""Streaming jobs that process claims and photos on arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators import decisions
from claimflow.operators.cleaning import (
    clean_claim_images,
    clean_claims,
    clean_policies,
    clean_telemetry,
)
from claimflow.operators.frames import alias_columns
from claimflow.operators.models import PROD, load_models, get_latest_model
from claimflow.operators.scoring import with_prediction
from claimflow.operators.telematics import aggregate_telematics
from claimflow.runtime import cached, materialize
from claimflow.sources.inputs import Inputs, Location
from claimflow.sources.warehouse import Warehouse

_STATUS_SQL = """
    CASE WHEN claim_rows = 0 THEN 'waiting for claim'
         WHEN photos = 0 THEN 'waiting for photos'
         ELSE 'ready' END
"""


def stream_score_claim_images(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    alias: str = PROD,
) -> DataFrame:
    """Score each new claim photo once and record the model version used.

    A photo that arrives before its feature vector stays unscored, so deliver the vectors first.
    """
    source = Inputs(spark, inputs, ["claim_images", "image_features", "damage_models"])
    model = get_latest_model(load_models(source["damage_models"]), alias)
    features_df = source["image_features"].selectExpr("path AS image_path", "features")
    photos_df = clean_claim_images(source.stream("claim_images")).join(
        features_df, "image_path", "left"
    )
    scored_df = with_prediction(photos_df, model).select(
        "image_path",
        "image_name",
        F.lit(model.version if model else None).cast("bigint").alias("model_version"),
        "damage_prediction.*",
    )
    return Warehouse(spark, output_dir).append_stream(tables.SCORED_PHOTOS, scored_df)


def stream_claim_prechecks(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Check each new claim's date, amount and vehicle speed without waiting for photos.

    Each claim is checked once, against the policies and telemetry available at processing time.
    """
    source = Inputs(spark, inputs, ["claims", "policies", "telemetry"])
    means_df = aggregate_telematics(clean_telemetry(source["telemetry"]))
    # Materialize the static side to avoid re-aggregating all telemetry for every micro-batch.
    terms_df = materialize(
        decisions.build_policy_terms(clean_policies(source["policies"]), means_df),
        "terms",
    )
    checked_df = decisions.precheck_claims(
        clean_claims(source.stream("claims")), terms_df
    )
    return Warehouse(spark, output_dir).append_stream(
        tables.CLAIM_PRECHECKS, checked_df
    )


def match_claims_and_photos(
    warehouse: Warehouse, claims: DataFrame, photo_metadata: DataFrame
) -> DataFrame:
    """Upsert each claim's readiness status from the claim and photo metadata streams.

    Either stream can lag indefinitely, so a stream-stream join would need unbounded state. Instead,
    their union increments stored counts, and a claim-photo link table deduplicates metadata rows.
    """
    links_table = warehouse.keyed(
        tables.CLAIM_PHOTO_LINKS, "claim_no string, image_name string"
    )
    readiness_table = warehouse.keyed(
        tables.CLAIM_READINESS,
        "claim_no string, claim_rows bigint, photos bigint, status string",
    )
    link_key = links_table.key

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(*link_key).agg(F.sum("claim_rows").alias("claim_rows"))
        ) as incoming_df:
            links_df = incoming_df.filter("image_name IS NOT NULL").select(*link_key)
            links_table.merge(
                batch_id,
                links_df.join(
                    links_table.before(batch_id, links_df), link_key, "left_anti"
                ),
            )
            existing_df = readiness_table.before(
                batch_id, incoming_df.select("claim_no").distinct()
            )
            counts_df = (
                incoming_df.selectExpr("claim_no", "claim_rows", "0L AS photos")
                .union(
                    links_table.merged_in(batch_id).selectExpr("claim_no", "0L", "1L")
                )
                .union(existing_df.select("claim_no", "claim_rows", "photos"))
                .groupBy("claim_no")
                .agg(
                    *alias_columns(
                        claim_rows=F.sum("claim_rows"), photos=F.sum("photos")
                    )
                )
            )
            readiness_table.merge(
                batch_id, counts_df.withColumn("status", F.expr(_STATUS_SQL))
            )

    claim_events_df = claims.selectExpr(
        "claim_no", "string(NULL) AS image_name", "1 AS claim_rows"
    )
    events_df = claim_events_df.union(photo_metadata.selectExpr(*link_key, "0")).filter(
        "claim_no IS NOT NULL"
    )
    return readiness_table.feed(events_df, merge_batch)


def stream_claim_photo_match(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Report whether each claim is ready for adjudication, awaiting photos or not yet filed."""
    source = Inputs(spark, inputs, ["claims", "claim_images_metadata"])
    claims = source.stream("claims")
    photo_metadata = source.stream("claim_images_metadata")
    return match_claims_and_photos(Warehouse(spark, output_dir), claims, photo_metadata)
