"""Job registry: the job modules' public functions that take a ``spark`` session, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimflow.plans import end_to_end, updates
from claimflow.plans.adjudication import insights, outcomes, redecision
from claimflow.plans.audits import data_quality, evidence, policy_history
from claimflow.plans.layers import bronze, gold, landing, silver, upkeep
from claimflow.plans.photos import by_epoch, prediction, preparation, training
from claimflow.plans.reporting import dashboard, distributions, losses
from claimflow.streaming import broker_feed, intake, source_changes, vehicles

_MODULES = (
    *(
        end_to_end,
        updates,
        landing,
        source_changes,
        broker_feed,
        bronze,
        silver,
        gold,
        upkeep,
    ),
    *(preparation, training, by_epoch, prediction),
    *(insights, outcomes, redecision),
    *(dashboard, losses, distributions),
    *(data_quality, evidence, policy_history),
    *(vehicles, intake),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "spark" in inspect.signature(function).parameters
}
