"""Address geocoding with a caller-supplied lookup service."""

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimflow.runtime import collect_bounded, enable_pickle_by_value

Coordinates = tuple[float | None, float | None]
# Maps an address to (latitude, longitude). Returns None or raises for an unknown address.
Resolver = Callable[[str], Coordinates | None]

MAX_BROADCAST_ADDRESSES = 1_000_000

_UNKNOWN_COORDINATES: Coordinates = (None, None)
_COORDINATE_COLUMNS = "latitude float, longitude float"

log = logging.getLogger(__name__)


def resolve(
    addresses: DataFrame,
    make_resolver: Callable[[], Resolver],
    num_partitions: int | None = None,
) -> DataFrame:
    """Geocode each row's ``address``, adding ``latitude`` and ``longitude``.

    ``make_resolver`` runs once per task, so it may open a connection. A failed lookup is logged
    and produces nulls. ``num_partitions`` sets the number of tasks, which limits the load on the
    service; it defaults to one per core.
    """

    def geocode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolver = make_resolver()
        for batch in batches:
            coordinates = [
                _lookup_coordinates(resolver, address)
                for address in batch["address"].to_pylist()
            ]
            for axis, name in enumerate(("latitude", "longitude")):
                values = pa.array([point[axis] for point in coordinates], pa.float32())
                batch = batch.append_column(name, values)
            yield batch

    enable_pickle_by_value()
    num_partitions = (
        num_partitions or addresses.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType([*addresses.schema, *StructType.fromDDL(_COORDINATE_COLUMNS)])
    return addresses.repartition(num_partitions, "address").mapInArrow(
        geocode_partition, schema
    )


def gazetteer_resolver(gazetteer: DataFrame) -> Callable[[], Resolver]:
    """Return an offline resolver factory. Raises if the gazetteer is too large to broadcast."""
    lookup_df = gazetteer.select("address", "latitude", "longitude")
    rows = collect_bounded(lookup_df, MAX_BROADCAST_ADDRESSES, "gazetteer addresses")
    lookup = {address: (latitude, longitude) for address, latitude, longitude in rows}
    broadcast_lookup = gazetteer.sparkSession.sparkContext.broadcast(lookup)
    return lambda: broadcast_lookup.value.__getitem__


def _lookup_coordinates(resolver: Resolver, address: str) -> Coordinates:
    try:
        coordinates = resolver(address) or _UNKNOWN_COORDINATES
        latitude, longitude = (
            None if value is None else float(value) for value in coordinates
        )
    except LookupError:
        return _UNKNOWN_COORDINATES
    except Exception as error:
        log.warning("an address lookup failed with %s", type(error).__name__)
        return _UNKNOWN_COORDINATES
    return latitude, longitude
