"""Approximate aggregations using mergeable sketches, whose size does not grow with row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from claimflow.functions.dates import utc_date
from claimflow.operators.frames import with_subtotals
from claimflow.operators.telematics import filter_valid_readings

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# KLL sketch size that gives comparable accuracy.
KLL_SIZE = 4_096
# Theta sketches with 2^14 entries: exact below that many vehicles, about 0.8% error above.
SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named approximate quantiles and exact non-null count (``count_col``) per group.

    Each quantile is an actual value from the group. Doubles would lose precision on large amounts,
    so decimals of up to 18 digits are sketched as unscaled integers.
    """
    dtype = df.select(value_col).schema[0].dataType
    ranks = F.lit(list(quantiles.values()))
    if isinstance(dtype, DecimalType):
        sketch = F.kll_sketch_agg_bigint(
            (F.col(value_col) * 10**dtype.scale).cast("long"), KLL_SIZE
        )
        unscaled = F.kll_sketch_get_quantile_bigint(sketch, ranks).cast(
            "array<decimal(18)>"
        )
        estimates = F.transform(unscaled, lambda x: (x / 10**dtype.scale).cast(dtype))
    else:
        estimates = F.percentile_approx(value_col, ranks, QUANTILE_ACCURACY)
    quantile_cols = (
        F.col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys)
        .agg(F.count("*").alias(count_col), estimates.alias("_estimates"))
        .select(*keys, count_col, *quantile_cols)
    )


def estimate_active_vehicles(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct vehicles per UTC month and overall (period ``all``).

    The overall estimate merges the monthly sketches, so the readings are scanned only once.
    """
    monthly_df = (
        filter_valid_readings(readings)
        .groupBy(F.trunc(utc_date("event_timestamp"), "month").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            # Hash first: sketches skip empty strings, which count as chassis numbers here.
            F.theta_sketch_agg(F.xxhash64("chassis_no"), SKETCH_BITS).alias("sketch"),
        )
    )
    vehicle_count = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return with_subtotals(
        monthly_df, ["month"], "readings", vehicle_count.alias("vehicles")
    ).selectExpr(
        "nvl(date_format(month, 'yyyy-MM'), 'all') AS period", "readings", "vehicles"
    )
