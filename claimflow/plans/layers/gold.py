"""Gold layer: enriched claim tables, rebuilt from the cleaned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import tables
from claimflow.operators import geocoding
from claimflow.operators.enrichment import join_telematics
from claimflow.plans.book import CLAIM_INPUTS, Book
from claimflow.runtime import run_concurrently
from claimflow.schemas import LANDING_TABLES
from claimflow.sources.freshness import rebuild_if_stale
from claimflow.sources.inputs import Location
from claimflow.sources.warehouse import Warehouse


def rebuild_gold(warehouse: Warehouse, book: Book) -> DataFrame:
    """Rebuild the three gold claim tables and return the enriched claims.

    If the book tracks table versions, gold tables that are up to date are skipped.
    """
    claim_sources = book.sources(*CLAIM_INPUTS)
    telemetry_sources = book.sources("telemetry")
    telematics, insured_claims = run_concurrently(
        warehouse.spark,
        lambda: rebuild_if_stale(
            warehouse, tables.TELEMATICS, telemetry_sources, book.telematics
        ),
        lambda: rebuild_if_stale(
            warehouse, tables.INSURED_CLAIMS, claim_sources, book.insured_claims
        ),
    )
    return rebuild_if_stale(
        warehouse,
        tables.ENRICHED_CLAIMS,
        book.sources(*LANDING_TABLES, "gazetteer"),
        lambda: join_telematics(book.located_claims(insured_claims), telematics),
    )


def silver_to_gold(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    from_silver: bool = False,
) -> DataFrame:
    """Rebuild gold and return each claim with its policy, holder, address and mean telemetry.

    With ``from_silver``, read the warehouse's silver tables and take only the gazetteer from
    ``inputs``. Otherwise, clean the raw inputs on read.
    """
    warehouse = Warehouse(spark, output_dir)
    if from_silver:
        silver = {name: warehouse.read(tables.SILVER[name]) for name in LANDING_TABLES}
        book = Book.open(spark, inputs, ["gazetteer"]).with_tables(**silver)
    else:
        book = Book.open(spark, inputs, (*LANDING_TABLES, "gazetteer"))
    return rebuild_gold(warehouse, book).selectExpr(
        "claim_no",
        "policy_no",
        "customer_id",
        "chassis_no",
        "claim_date",
        "total",
        "premium",
        "lastname",
        "address",
        "lat_long.latitude AS latitude",
        "lat_long.longitude AS longitude",
        "telematics_speed",
        "telematics_latitude",
        "telematics_longitude",
    )


def aggregated_telematics(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Write each vehicle's mean speed and position across all its readings."""
    telematics = Book.open(spark, inputs, ["telemetry"]).telematics()
    return Warehouse(spark, output_dir).replace(tables.TELEMATICS, telematics)


def customer_claim_policy(
    spark: SparkSession, inputs: Location, output_dir: str | None = None
) -> DataFrame:
    """Write claims joined to their policy and policyholder, and return the main columns."""
    insured_claims = Book.open(spark, inputs, CLAIM_INPUTS).insured_claims()
    stored = Warehouse(spark, output_dir).replace(tables.INSURED_CLAIMS, insured_claims)
    claim_columns = ("claim_no", "claim_date", "severity", "total")
    policy_columns = ("policy_no", "cust_id", "chassis_no")
    coverage_columns = ("pol_eff_date", "pol_expiry_date", "sum_insured", "premium")
    customer_columns = ("customer_id", "firstname", "lastname", "borough", "address")
    return stored.selectExpr(
        *claim_columns, *policy_columns, *coverage_columns, *customer_columns
    )


def resolve_addresses(
    spark: SparkSession,
    inputs: Location,
    output_dir: str | None = None,
    make_resolver: Callable[[], geocoding.Resolver] | None = None,
    clients: int | None = None,
) -> DataFrame:
    """Geocode each distinct customer address once and write a lookup table usable as a gazetteer.

    If ``make_resolver`` is omitted, use an offline resolver backed by the gazetteer input.
    """
    book = Book.open(
        spark, inputs, ["customers"] if make_resolver else ["customers", "gazetteer"]
    )
    addresses = (
        book["customers"]
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.count("*").alias("customer_rows"))
    )
    make_resolver = make_resolver or geocoding.gazetteer_resolver(book["gazetteer"])
    lookup = geocoding.resolve(addresses, make_resolver, clients).selectExpr(
        "address",
        "customer_rows",
        "latitude",
        "longitude",
        "latitude IS NOT NULL AND longitude IS NOT NULL AS resolved",
    )
    return Warehouse(spark, output_dir).replace(tables.ADDRESS_LOOKUP, lookup)
