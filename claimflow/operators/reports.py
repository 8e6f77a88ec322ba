"""Claim frequency and loss reports.

Each report accepts any DataFrame with the required claim columns. A claim counts once per photo
in rule results, and once in enriched claims. If ``ROW_WEIGHT_COLUMN`` is present, each row is
weighted by its value. Sums ignore nulls and are null if there are no non-null values.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.enrichment import ROW_WEIGHT_COLUMN
from claimflow.operators.frames import alias_columns, with_subtotals
from claimflow.operators.ranking import with_global_row_number
from claimflow.operators.skew import join_summary
from claimflow.schemas import MONEY_TOTAL_TYPE

# Plausible driver age range: lower bound inclusive, upper bound exclusive.
DRIVING_AGES = (14, 110)


def filed_between_exclusive(start: date, end: date) -> Column:
    """Return a predicate for claims filed strictly between ``start`` and ``end``."""
    return (F.col("claim_date") > start) & (F.col("claim_date") < end)


def filed_between_inclusive(start: date, end: date) -> Column:
    """Return a predicate for claims filed between ``start`` and ``end``, inclusive."""
    return F.col("claim_date").between(start, end)


def claims_by_type(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Count claims with a reported severity per incident type. Date bounds are exclusive."""
    period_df = rows.filter(filed_between_exclusive(start, end))
    return period_df.groupBy("type").agg(
        _weighted_count(rows, F.isnotnull("severity")).alias("claim_count")
    )


def claims_summary(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Break down ``claims_by_type`` by severity. A null severity is included with a count of 0."""
    return (
        rows.filter(filed_between_exclusive(start, end))
        .groupBy(
            *alias_columns(
                incident_type=F.col("type"), incident_severity=F.col("severity")
            )
        )
        .agg(_weighted_count(rows, F.isnotnull("severity")).alias("count_severity"))
    )


def claims_by_vehicle(rows: DataFrame) -> DataFrame:
    """Count claims per make and model year."""
    return rows.groupBy("make", "model_year").agg(_weighted_count(rows).alias("count"))


def claims_by_model_year(rows: DataFrame) -> DataFrame:
    """Count claims per model year across all makes."""
    return rows.groupBy("model_year").agg(_weighted_count(rows).alias("count"))


def claims_by_hour(rows: DataFrame) -> DataFrame:
    """Aggregate incidents, liability loss and property loss per hour of day, sorted by hour."""
    return (
        rows.groupBy(F.col("hour").alias("incident_hour"))
        .agg(_weighted_count(rows).alias("incidents"), *_damage_amounts(rows))
        .orderBy("incident_hour")
    )


def claims_by_driver_age(rows: DataFrame) -> DataFrame:
    """Count claims per driver age within ``DRIVING_AGES``, sorted by age."""
    min_age, max_age_exclusive = DRIVING_AGES
    return (
        rows.filter(f"age >= {min_age} AND age < {max_age_exclusive}")
        .groupBy(F.col("age").alias("driver_age"))
        .agg(_weighted_count(rows).alias("count"))
        .orderBy("driver_age")
    )


def claims_by_zip(rows: DataFrame) -> DataFrame:
    """Count claims per policyholder zip code, ranked and sorted by ascending count."""
    counts = rows.groupBy("zip_code").agg(_weighted_count(rows).alias("count"))
    return with_global_row_number(counts, "count", "zip_code").orderBy("position")


def damage_by_type(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Two rows per incident type, for liability and property damage; the period's ends count."""
    return _damage_per_type(rows, start, end).selectExpr(
        "stack(2, 'liability damage', incident_type, liability_amount, "
        "'property damage', incident_type, property_amount) AS (type, incident_type, amount)"
    )


def loss_by_incident_type(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Return each incident type's combined liability and property loss and share of the total."""
    loss_sql = "coalesce(liability_amount + property_amount, liability_amount, property_amount)"
    losses = _damage_per_type(rows, start, end).selectExpr(
        "incident_type", f"{loss_sql} AS amount"
    )
    total_loss = losses.agg(F.sum("amount")).scalar()
    return losses.withColumn("share", _ratio(F.col("amount"), total_loss))


def facet_counts(rows: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """For every value of each filtered column, count the rows that pass all the other filters."""

    def build_facet(column: str) -> Column:
        other_filters = (
            predicate for name, predicate in filters.items() if name != column
        )
        value = F.col(column).cast("string")
        passes = reduce(operator.and_, other_filters, F.lit(True))
        return F.struct(
            *alias_columns(facet=F.lit(column), facet_value=value, _passes=passes)
        )

    return (
        rows.select("*", F.inline(F.array(*map(build_facet, filters))))
        .groupBy("facet", "facet_value")
        .agg(_weighted_count(rows, F.col("_passes")).alias("matching"))
    )


def reaggregate(
    report: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum a report's measures by a subset of its keys, matching how its charts aggregate."""
    return report.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def loss_rollup(rows: DataFrame) -> DataFrame:
    """Roll up claim counts and losses by year, type and severity; ``depth`` 0 is the grand total.

    Subtotals are summed from the finest-grained groups, so each claim is aggregated only once.
    """
    levels = ("claim_year", "type", "severity")
    amounts = {
        f"{name}_amount": _weighted_sum(rows, name)
        for name in ("injury", "property", "vehicle")
    }
    aggregated_df = (
        rows.withColumn("claim_year", F.year("claim_date"))
        .groupBy(*levels)
        .agg(*alias_columns(claim_count=_weighted_count(rows), **amounts))
    )
    sums = (F.sum(amount_col).alias(amount_col) for amount_col in amounts)
    totals = with_subtotals(aggregated_df, levels, "claim_count", *sums)
    return totals.select("depth", *levels, "claim_count", *amounts)


def loss_ratios(
    claims: DataFrame, policies: DataFrame, start: date, end: date
) -> DataFrame:
    """Divide losses filed in the period by the premiums of policies whose term overlaps it.

    Losses and premiums are summed separately, because a join would count a premium once per claim.
    """
    in_force = policies.filter(
        (F.col("pol_eff_date") <= end) & (F.col("pol_expiry_date") >= start)
    )
    premiums = F.col("premiums")
    return (
        claims.filter(filed_between_inclusive(start, end))
        .agg(_weighted_sum(claims, "total").alias("losses"), *_damage_amounts(claims))
        .withColumn(
            "premiums", in_force.agg(_weighted_sum(policies, "premium")).scalar()
        )
        .select(
            "losses",
            "premiums",
            _ratio(F.col("losses"), premiums).alias("loss_ratio"),
            _ratio(F.col("liability_amount"), premiums).alias("liability_loss_ratio"),
            _ratio(F.col("property_amount"), premiums).alias("property_loss_ratio"),
        )
    )


def loss_ratio_by_segment(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute the loss ratio per make and policy effective year.

    A claim counts once in each segment that contains its policy, even with duplicate policy rows.
    """
    segment_keys = ("make", "policy_year")
    policies = policies.withColumn("policy_year", F.year("pol_eff_date"))
    policy_losses = claims.groupBy("policy_no").agg(
        *alias_columns(claim_rows=F.count("*"), losses=F.sum("total"))
    )
    policy_segments = policies.select("policy_no", *segment_keys).distinct()
    losses = join_summary(policy_segments, policy_losses, "policy_no")
    combined_df = policies.selectExpr(
        *segment_keys, "1 AS is_policy", "premium"
    ).unionByName(losses.drop("policy_no"), allowMissingColumns=True)
    totals = combined_df.groupBy(*segment_keys).agg(
        *alias_columns(
            policy_rows=F.count("is_policy"),
            premiums=F.zeroifnull(F.sum("premium")).cast(MONEY_TOTAL_TYPE),
            claim_rows=F.zeroifnull(F.sum("claim_rows")),
            losses=F.zeroifnull(F.sum("losses")).cast(MONEY_TOTAL_TYPE),
        )
    )
    return totals.withColumn("loss_ratio", _ratio(F.col("losses"), F.col("premiums")))


def _damage_per_type(rows: DataFrame, start: date, end: date) -> DataFrame:
    period_df = rows.filter(filed_between_inclusive(start, end))
    return period_df.groupBy(F.col("type").alias("incident_type")).agg(
        *_damage_amounts(rows)
    )


def _damage_amounts(rows: DataFrame) -> list[Column]:
    """Injuries are liability damage. Property damage adds two sums and is null if either is."""
    property_amount = _weighted_sum(rows, "property") + _weighted_sum(rows, "vehicle")
    return alias_columns(
        liability_amount=_weighted_sum(rows, "injury"), property_amount=property_amount
    )


def _weighted_count(rows: DataFrame, condition: Column | None = None) -> Column:
    weight = F.col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in rows.columns else F.lit(1)
    return F.sum(
        weight if condition is None else F.when(condition, weight).otherwise(0)
    )


def _weighted_sum(rows: DataFrame, column: str) -> Column:
    weighted_sql = (
        f"{column} * {ROW_WEIGHT_COLUMN}"
        if ROW_WEIGHT_COLUMN in rows.columns
        else column
    )
    return F.expr(f"CAST(sum({weighted_sql}) AS {MONEY_TOTAL_TYPE})")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since high-precision decimal division keeps only six decimal places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
