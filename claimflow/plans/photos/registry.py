"""Warehouse model registries. Version numbers continue from those of the input models."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimflow import tables
from claimflow.operators import models
from claimflow.operators.models import DamageModel
from claimflow.sources.inputs import Inputs, Location, has_input
from claimflow.sources.warehouse import Warehouse


def load_input_models(spark: SparkSession, inputs: Location) -> list[DamageModel]:
    """Load the model versions from the ``damage_models`` input, if it exists."""
    if not has_input(spark, inputs, "damage_models"):
        return []
    return models.load_models(Inputs(spark, inputs, ["damage_models"])["damage_models"])


def load_all_models(
    warehouse: Warehouse,
    input_models: Sequence[DamageModel] = (),
    registry: tables.Table = tables.DAMAGE_MODELS,
) -> list[DamageModel]:
    """Merge registered models with ``input_models``. For versions in both, use registry aliases."""
    by_version = {model.version: model for model in input_models}
    for model in (
        models.load_models(warehouse.read(registry))
        if warehouse.exists(registry)
        else []
    ):
        if by_version.get(model.version, model).weights != model.weights:
            raise ValueError(f"two different models are both numbered {model.version}")
        by_version[model.version] = model
    return [by_version[version] for version in sorted(by_version)]


def register_model(
    warehouse: Warehouse,
    registry: tables.Table,
    model: DamageModel,
    alias: str,
    input_models: Sequence[DamageModel] = (),
) -> DamageModel:
    """Save a model as the next version under ``alias``, and return the reloaded copy."""
    versions = models.add_version(
        load_all_models(warehouse, input_models, registry), model, alias
    )
    stored = warehouse.replace(
        registry, models.build_registry_table(warehouse.spark, versions)
    )
    return models.get_latest_model(models.load_models(stored), alias)
