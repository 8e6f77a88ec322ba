"""Saved damage classifiers and their model registry tables, with one version per row."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from claimflow.runtime import collect_bounded, create_local_dataframe
from claimflow.schemas import INPUT_COLUMNS, get_input_ddl

# Aliases for the production version and the candidate awaiting evaluation against it.
PROD, CANDIDATE = "prod", "candidate"
MAX_VERSIONS = 1_000
# Embedding dimension of the pretrained image network.
NETWORK_FEATURES = 16


@dataclass(frozen=True)
class DamageModel:
    """A softmax classifier with a bias and a feature weight vector for each label."""

    labels: Sequence[str]
    biases: Sequence[float]
    weights: Sequence[Sequence[float]]
    version: int = 0
    aliases: Sequence[str] = ()

    @property
    def width(self) -> int:
        """The number of input features."""
        return len(self.weights[0])


def load_models(registry: DataFrame) -> list[DamageModel]:
    """Load all model versions from a registry, oldest first."""
    models_df = registry.selectExpr(*INPUT_COLUMNS["damage_models"])
    models = map(_from_row, collect_bounded(models_df, MAX_VERSIONS, "model versions"))
    return sorted(models, key=lambda model: model.version)


def get_latest_model(
    models: Sequence[DamageModel], alias: str | None = None
) -> DamageModel | None:
    """Return the latest version, optionally filtered by ``alias``, or None if there is no match."""
    matching = (model for model in models if alias is None or alias in model.aliases)
    return max(matching, key=lambda model: model.version, default=None)


def add_version(
    models: Sequence[DamageModel], model: DamageModel, alias: str
) -> list[DamageModel]:
    """Return the registry with ``model`` added as the next version and ``alias`` moved to it."""
    next_version = max((existing.version for existing in models), default=0) + 1
    return move_alias(
        [*models, replace(model, version=next_version)], alias, next_version
    )


def move_alias(
    models: Sequence[DamageModel], alias: str, version: int
) -> list[DamageModel]:
    """Return the registry with ``alias`` assigned to ``version`` and removed from all others."""
    if version not in (model.version for model in models):
        raise LookupError(f"there is no model version {version}")

    def get_updated_aliases(model: DamageModel) -> list[str]:
        other_aliases = [name for name in model.aliases if name != alias]
        return [*other_aliases, alias] if model.version == version else other_aliases

    return [replace(model, aliases=get_updated_aliases(model)) for model in models]


def build_registry_table(
    spark: SparkSession, models: Iterable[DamageModel]
) -> DataFrame:
    """Serialize models to a registry DataFrame that ``load_models`` can read."""
    rows = [
        {
            "model_version": model.version,
            "aliases": list(model.aliases),
            "classes": [
                {"label": label, "bias": bias, "weights": list(weights)}
                for label, bias, weights in zip(
                    model.labels, model.biases, model.weights
                )
            ],
        }
        for model in models
    ]
    return create_local_dataframe(spark, rows, get_input_ddl("damage_models"))


def _from_row(row: Row) -> DamageModel:
    return DamageModel(
        labels=[entry.label for entry in row.classes],
        biases=[entry.bias for entry in row.classes],
        weights=[entry.weights for entry in row.classes],
        version=row.model_version,
        aliases=row.aliases,
    )
