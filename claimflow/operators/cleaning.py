"""Cast and normalize raw data. All cleaners keep every row and accept batch or streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import dates, messages, paths, people
from claimflow.schemas import CLAIM_PHOTO_COLUMNS, INPUT_COLUMNS, RESCUED_DATA

# Parser for each string column that holds a date or timestamp, by input.
DATE_PARSERS = {
    "telemetry": {"event_timestamp": dates.parse_event_time},
    "claims": {
        "claim_date": dates.parse_loose_date,
        "date": dates.parse_iso_date,
        "license_issue_date": dates.parse_day_first_date,
    },
    "customers": {"date_of_birth": dates.parse_day_first_date},
}


def clean_telemetry(readings: DataFrame) -> DataFrame:
    """Parse the event time."""
    return _cast_columns(readings, "telemetry")


def clean_claims(claims: DataFrame) -> DataFrame:
    """Parse the claim, incident and license issue dates."""
    return _cast_columns(claims, "claims")


def clean_policies(policies: DataFrame) -> DataFrame:
    """Make premiums positive, since the source records some as negative values."""
    return _cast_columns(policies, "policies").withColumn("premium", F.abs("premium"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Parse the birth date, split the name into first and last name, and add the address."""
    normalized_df = _cast_columns(customers, "customers").withColumn(
        "name", people.normalize_name(F.col("name"))
    )
    first_name, last_name = people.split_name(F.col("name"))
    address = people.build_address("borough", "zip_code")
    derived_columns = {
        "firstname": first_name,
        "lastname": last_name,
        "address": address,
    }
    return normalized_df.withColumns(derived_columns).drop("name")


def clean_training_images(files: DataFrame) -> DataFrame:
    """Add the ``label`` extracted from the file name."""
    return files.withColumn("label", paths.label_from_path("path"))


def clean_claim_images(photos: DataFrame) -> DataFrame:
    """Add ``image_name``, the join key used by the metadata files."""
    return as_claim_photos(photos).withColumn(
        "image_name", paths.image_name_from_path("image_path")
    )


CLEANERS = {
    "telemetry": clean_telemetry,
    "policies": clean_policies,
    "claims": clean_claims,
    "customers": clean_customers,
    "training_images": clean_training_images,
    "claim_images": clean_claim_images,
}


def as_claim_photos(files: DataFrame) -> DataFrame:
    """Rename file listing columns to the claim photo names used from the bronze layer onward."""
    return files.withColumnsRenamed(CLAIM_PHOTO_COLUMNS)


def with_ingest_time(df: DataFrame) -> DataFrame:
    """Add ``_ingestion_timestamp``, the time of the batch that loaded the row."""
    return df.withColumn("_ingestion_timestamp", F.current_timestamp())


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each broker record's value into the five telemetry columns and a ``malformed`` flag.

    A type mismatch nulls only the affected field; a malformed record nulls all five.
    """
    column_types = INPUT_COLUMNS["telemetry"]
    payload = F.col("value")
    json_fields = F.col("_members")

    def extract_field(name: str) -> Column:
        if column_types[name] == "string":
            return messages.get_string_field(json_fields, name, payload)
        return messages.get_numeric_field(json_fields, name)

    return (
        records.withColumn(
            "_parsed", messages.parse_with_sentinel(payload, column_types)
        )
        .withColumn("_members", messages.extract_json_fields(F.col("_parsed"), payload))
        .withColumns(
            {
                "malformed": json_fields.isNull(),
                **{name: extract_field(name) for name in column_types},
            }
        )
        .drop("_parsed", "_members")
    )


def _cast_columns(df: DataFrame, input_name: str) -> DataFrame:
    """Cast an input's columns to their target types. Values that fail to convert become null."""
    declared_types = INPUT_COLUMNS[input_name]
    cast_exprs = {
        column: F.col(column).try_cast(declared_types[column.lower()])
        for column, dtype in df.dtypes
        if declared_types.get(column.lower(), dtype) != dtype
    }
    date_exprs = {
        column: parse(F.col(column))
        for column, parse in DATE_PARSERS.get(input_name, {}).items()
    }
    for exprs in filter(None, (cast_exprs, date_exprs)):
        df = df.withColumns(exprs)
    return df.drop(RESCUED_DATA)
