"""Definitions of all tables written by the jobs, grouped by layer."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from claimflow.schemas import SOURCE_KEYS


@dataclass(frozen=True)
class Table:
    """A table definition. ``layer`` is both its namespace and its quality tier.

    Tables with a ``key`` support upserts. Key conflicts are resolved by the highest ``sequence``
    value, falling back to the most recently merged row. With ``by_day``, files are organized by
    the ``day`` column so that date-filtered lookups can skip the other days.
    """

    layer: str
    name: str
    comment: str | None = None
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    sequence: str | None = None
    by_day: bool = False
    write_options: Mapping[str, str] = field(default_factory=dict, compare=False)


# Photos are large values, so Parquet must check its buffer sizes far more often than by default.
# These options only apply to batch writes; streaming writes read them from the session config.
PHOTO_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "50",
}

LANDING_SNAPSHOTS = {
    name: Table("landing", name, f"Latest full copy of the source's {name}")
    for name in SOURCE_KEYS
}
LANDING_MIRRORS = {
    name: Table(
        "landing",
        f"{name}_current",
        f"The source's {name}, kept current from its changes",
    )
    for name in SOURCE_KEYS
}
LATEST_CHANGES = {
    name: Table(
        "landing",
        f"{name}_latest_changes",
        f"The latest change to each key of the source's {name}",
        key=(key,),
        sequence="change_no",
    )
    for name, key in SOURCE_KEYS.items()
}
REJECTED_CHANGES = {
    name: Table(
        "landing",
        f"{name}_rejected_changes",
        "Changes without a key or a known operation",
    )
    for name in SOURCE_KEYS
}
LANDING_TELEMETRY = Table(
    "landing",
    "telemetry",
    "Readings decoded from broker records",
    ("broker_date", "load_id"),
)
LANDING_MALFORMED = Table(
    "landing",
    "telemetry_malformed",
    "Unreadable broker records, raw",
    ("broker_date", "load_id"),
)

# Bronze and silver tables are keyed by input name.
BRONZE = {
    "telemetry": Table("bronze", "telemetry", "Vehicle readings as landed"),
    "customers": Table("bronze", "customer", "Policyholders as landed"),
    "policies": Table("bronze", "policies", "Policies as landed"),
    "claims": Table("bronze", "claims", "Claims as landed"),
    "claim_images": Table(
        "bronze",
        "claim_images",
        "Files sent in with claims",
        write_options=PHOTO_WRITE_OPTIONS,
    ),
    "training_images": Table(
        "bronze",
        "training_images",
        "Labelled accident photo files",
        write_options=PHOTO_WRITE_OPTIONS,
    ),
    "claim_images_metadata": Table(
        "bronze", "claim_images_metadata", "CSV lines that tie photos to claims"
    ),
}

SILVER = {
    "telemetry": Table("silver", "telemetry", "Vehicle readings with parsed times"),
    "customers": Table(
        "silver", "customer", "Policyholders with split names and an address"
    ),
    "policies": Table("silver", "policy", "Policies with positive premiums"),
    "claims": Table("silver", "claims", "Claims with parsed dates"),
    "claim_images": Table(
        "silver",
        "claim_images",
        "Claim photos with their image names",
        write_options=PHOTO_WRITE_OPTIONS,
    ),
    "training_images": Table(
        "silver", "training_images", "Training photos with their labels"
    ),
}
EXPECTATION_COUNTS = Table(
    "silver",
    "expectation_counts",
    "Rows that passed and failed each expectation, per batch",
    ("table_name", "table_version", "batch_id"),
)
# Limit row group size: readers decompress up to 4096 rows at once, or 600 MB for these images.
RESIZED_TRAINING_IMAGES = Table(
    "silver",
    "training_images_resized",
    "Training photos cropped and resized for the classifier",
    write_options={
        "parquet.block.row.count.limit": "128",
        "parquet.compression": "zstd",
    },
)
DAMAGE_LABELS = Table("silver", "damage_labels", "Damage labels and their numbers")
RULES = Table(
    "silver", "claims_rules", "Adjudication rules, applied in the order of their ids"
)
POLICY_HISTORY = Table(
    "silver", "policy_history", "Every version of each policy, deletes included"
)
ADDRESS_LOOKUP = Table(
    "silver", "address_lookup", "Coordinates of the customers' addresses"
)

TELEMATICS = Table(
    "gold", "aggregated_telematics", "Mean speed and position of each vehicle"
)
INSURED_CLAIMS = Table(
    "gold", "customer_claim_policy", "Claims with policy and policyholder"
)
ENRICHED_CLAIMS = Table(
    "gold",
    "customer_claim_policy_telematics",
    "Claims with policy, policyholder, home coordinates and mean telemetry",
)
PREDICTED_PHOTOS = Table(
    "gold", "claim_images_predicted", "Scored claim photos with their claims"
)
CLAIMS_WITH_PREDICTIONS = Table(
    "gold",
    "customer_claim_policy_telematics_predicted",
    "Enriched claims, once per scored photo",
)
CLAIM_INSIGHTS = Table(
    "gold", "claim_insights", "Outcome of every rule for each claim and photo"
)
DAMAGE_PREDICTIONS = Table(
    "gold", "damage_predictions", "Training photos with predicted damage"
)
CONFUSION_MATRIX = Table(
    "gold", "confusion_matrix", "Held-out photos by true and predicted label"
)
DAMAGE_MODELS = Table(
    "gold", "damage_models", "Classifiers over the image network's features"
)
PIXEL_MODELS = Table("gold", "pixel_models", "Classifiers over the photos' own pixels")
MODEL_EPOCHS = Table(
    "gold",
    "model_epochs",
    "Classifiers as they stood after each epoch",
    ("training_id", "epoch"),
)

SCORED_PHOTOS = Table(
    "gold", "claim_images_scored", "Claim photos, scored as they arrived"
)
CLAIM_PRECHECKS = Table(
    "gold", "claim_prechecks", "Checks that need no photo, made at filing"
)
LIVE_TELEMATICS = Table(
    "gold",
    "live_telematics",
    "Running mean speed and position per vehicle",
    key=("chassis_no",),
)
VEHICLE_HOURS = Table(
    "gold",
    "vehicle_hours",
    "Speeds per vehicle and clock hour",
    key=("chassis_no", "hour_start"),
    by_day=True,
)
VEHICLE_TRIPS = Table(
    "gold",
    "vehicle_trips",
    "Unbroken runs of readings, with the speed rule's verdict",
    key=("chassis_no", "trip_start"),
    by_day=True,
)
FEED_OFFSETS = Table(
    "gold",
    "feed_offsets",
    "Bitmaps of the broker offsets seen so far",
    key=("shard", "hour_start", "block"),
    by_day=True,
)
FEED_HEALTH = Table(
    "gold",
    "feed_health",
    "Repeated, unreadable and late messages",
    key=("shard", "hour_start"),
)
CLAIM_PHOTO_LINKS = Table(
    "gold",
    "claim_photo_links",
    "The photos listed for a claim",
    key=("claim_no", "image_name"),
)
CLAIM_READINESS = Table(
    "gold",
    "claim_readiness",
    "Whether a claim and its photos have arrived",
    key=("claim_no",),
)
CLAIM_DECISIONS = Table(
    "gold", "claim_decisions", "One payable decision per claim", key=("claim_no",)
)


def violations_table(input_name: str) -> Table:
    """Return the table definition for an input's rows that fail an expectation."""
    return Table(
        "silver", f"{input_name}_violations", f"Rows of {input_name} that need repair"
    )


def report_table(report_name: str) -> Table:
    """Return the table definition for a dashboard report."""
    return Table(
        "gold",
        f"report_{report_name}",
        f"Dashboard dataset: {report_name.replace('_', ' ')}",
    )


def find_table(layer: str, name: str) -> Table:
    """Look up a table definition by layer and name, falling back to a default with no comment."""
    landing_groups = (
        LANDING_SNAPSHOTS,
        LANDING_MIRRORS,
        LATEST_CHANGES,
        REJECTED_CHANGES,
    )
    groups = (*landing_groups, BRONZE, SILVER, globals())
    candidates = [
        table
        for group in groups
        for table in group.values()
        if isinstance(table, Table)
    ]
    candidates.append(violations_table(name.removesuffix("_violations")))
    candidates.append(report_table(name.removeprefix("report_")))
    matches = (
        table for table in candidates if (table.layer, table.name) == (layer, name)
    )
    return next(matches, Table(layer, name))
