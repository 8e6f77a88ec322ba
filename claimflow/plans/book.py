"""The insurer's book of business: cleaned inputs and the joined views shared across jobs."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import enrichment, scoring
from claimflow.operators.cleaning import CLEANERS
from claimflow.operators.models import (
    NETWORK_FEATURES,
    PROD,
    DamageModel,
    load_models,
    get_latest_model,
)
from claimflow.operators.telematics import aggregate_telematics
from claimflow.sources.freshness import Source
from claimflow.sources.inputs import Inputs, Location

CLAIM_INPUTS = ("claims", "policies", "customers")
PHOTO_INPUTS = ("claim_images", "claim_images_metadata")
MODEL_INPUTS = ("image_features", "damage_models")
VECTOR_INPUTS = ("training_images", "image_features")
DECISION_INPUTS = (*CLAIM_INPUTS, *PHOTO_INPUTS, *MODEL_INPUTS, "telemetry")
ADJUDICATION_INPUTS = (*DECISION_INPUTS, "gazetteer")


class Book:
    """Cleaned tables keyed by input name. Views are lazy, so a job computes only what it selects.

    ``versions`` identifies each table's current state, so jobs can skip up-to-date outputs.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        versions: Mapping[str, Source] | None = None,
    ):
        self._tables = tables
        self._versions = versions

    @classmethod
    def open(
        cls, spark: SparkSession, inputs: Location, names: Iterable[str]
    ) -> "Book":
        """Create a book from the named raw inputs, cleaning them on read."""
        names = list(names)
        raw = Inputs(spark, inputs, names)
        return cls(
            {name: CLEANERS.get(name, lambda df: df)(raw[name]) for name in names}
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def sources(self, *names: str) -> list[Source] | None:
        """Return the versions of the named tables, or None if versions are not tracked."""
        return self._versions and [self._versions[name] for name in names]

    def with_tables(self, **tables: DataFrame) -> "Book":
        """Return a new book with the given tables added or replaced."""
        return Book({**self._tables, **tables})

    @cached_property
    def models(self) -> list[DamageModel]:
        """The saved damage classifiers."""
        return load_models(self["damage_models"])

    def labelled_vectors(self) -> DataFrame:
        """Return the training photos that have a valid feature vector from the image network."""
        vectors = self["image_features"].filter(
            scoring.has_valid_features(NETWORK_FEATURES)
        )
        return (
            self["training_images"]
            .join(vectors, "path")
            .select("path", "label", "features")
        )

    def telematics(self) -> DataFrame:
        """Return mean telemetry per vehicle."""
        return aggregate_telematics(self["telemetry"])

    def insured_claims(self) -> DataFrame:
        """Join claims to their policy and policyholder."""
        with_policy = enrichment.join_claim_policy(self["claims"], self["policies"])
        return enrichment.join_customer(with_policy, self["customers"])

    def located_claims(self, insured_claims: DataFrame | None = None) -> DataFrame:
        """Return insured claims with a known borough, geocoded if the book has a gazetteer."""
        insured_claims = (
            self.insured_claims() if insured_claims is None else insured_claims
        )
        claims = enrichment.filter_known_borough(insured_claims)
        if "gazetteer" in self._tables:
            claims = enrichment.geocode_addresses(claims, self["gazetteer"])
        return claims

    def predicted_photos(self, **models: DamageModel | None) -> DataFrame:
        """Return claim photos with their claim metadata and one prediction column per named model.

        Defaults to a single ``damage_prediction`` column from the prod model.
        """
        vectors = self["image_features"].select("path", "features")
        for column, model in (
            models or {scoring.PREDICTION_COLUMN: get_latest_model(self.models, PROD)}
        ).items():
            vectors = scoring.with_prediction(vectors, model, column)
        photos = self["claim_images"].select("image_name", "image_path")
        with_metadata = enrichment.join_image_metadata(
            photos, self["claim_images_metadata"]
        )
        return scoring.join_scores(with_metadata, vectors, "image_path")

    def claims_with_predictions(self, **models: DamageModel | None) -> DataFrame:
        """Build the rule input: located claims, one row per photo, with telemetry if available."""
        claims = self.located_claims()
        if "telemetry" in self._tables:
            claims = enrichment.join_telematics(claims, self.telematics())
        return enrichment.join_predictions(claims, self.predicted_photos(**models))

    def claims_per_photo(self) -> DataFrame:
        """Return the claims in ``claims_with_predictions`` without scoring them.

        Each claim is weighted by its photo count instead of being repeated once per photo.
        """
        return enrichment.weight_by_photo_count(
            self.located_claims(), self["claim_images"], self["claim_images_metadata"]
        )
