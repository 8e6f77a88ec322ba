"""Required columns for each input. Extra columns pass through the layers unchanged."""

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Raw text that a loader could not parse into the schema. Kept in bronze, dropped during cleaning.
RESCUED_DATA = "_rescued_data"

# The inputs that loaders append rows to.
LANDING_TABLES = ("telemetry", "customers", "policies", "claims")

_FILE_LISTING_COLUMNS = {
    "path": "string",
    "modification_time": "timestamp",
    "length": "bigint",
    "content": "binary",
}
# Maps file listing columns to the claim photo column names used from bronze onwards.
CLAIM_PHOTO_COLUMNS = {
    "path": "image_path",
    "modification_time": "image_modification_time",
    "length": "image_size",
    "content": "image_content",
}

INPUT_COLUMNS = {
    "customers": {
        "customer_id": "bigint",
        "name": "string",
        "date_of_birth": "string",
        "borough": "string",
        "zip_code": "string",
    },
    "policies": {
        "policy_no": "string",
        "cust_id": "bigint",
        "chassis_no": "string",
        "pol_eff_date": "date",
        "pol_expiry_date": "date",
        "make": "string",
        "model_year": "int",
        "sum_insured": MONEY_TYPE,
        "premium": MONEY_TYPE,
    },
    "claims": {
        "claim_no": "string",
        "policy_no": "string",
        "claim_date": "string",
        "date": "string",
        "license_issue_date": "string",
        "hour": "int",
        "age": "int",
        "type": "string",
        "severity": "string",
        "injury": MONEY_TYPE,
        "property": MONEY_TYPE,
        "vehicle": MONEY_TYPE,
        "total": MONEY_TYPE,
    },
    "telemetry": {
        "chassis_no": "string",
        "event_timestamp": "string",
        "speed": "double",
        "latitude": "double",
        "longitude": "double",
    },
    "telemetry_messages": {
        "shard": "int",
        "message_offset": "bigint",
        "value": "binary",
        "broker_time": "timestamp",
    },
    "training_images": _FILE_LISTING_COLUMNS,
    "claim_images": _FILE_LISTING_COLUMNS,
    "claim_images_metadata": {
        "image_name": "string",
        "image_id": "string",
        "claim_no": "string",
        "chassis_no": "string",
    },
    "image_features": {"path": "string", "features": "array<float>"},
    "image_network": {
        "layer_no": "bigint",
        "kernel": "int",
        "stride": "int",
        "out_channels": "int",
        "weights": "array<double>",
        "biases": "array<double>",
        "labels": "array<string>",
    },
    "damage_models": {
        "model_version": "bigint",
        "aliases": "array<string>",
        "classes": "array<struct<label:string,bias:double,weights:array<double>>>",
    },
    "claims_rules": {
        "rule_id": "bigint",
        "rule": "string",
        "check_name": "string",
        "check_code": "string",
        "check_severity": "string",
        "is_active": "boolean",
    },
    "gazetteer": {"address": "string", "latitude": "float", "longitude": "float"},
}

# Primary keys and CDC log inputs of the source database tables.
SOURCE_KEYS = {
    "customers": "customer_id",
    "policies": "policy_no",
    "claims": "claim_no",
}
CHANGE_LOGS = {
    "customers": "customer_changes",
    "policies": "policy_changes",
    "claims": "claim_changes",
}
_CDC_COLUMNS = {
    "change_no": "bigint",
    "operation": "string",
    "committed_at": "timestamp",
}
INPUT_COLUMNS |= {
    log: _CDC_COLUMNS | INPUT_COLUMNS[name] for name, log in CHANGE_LOGS.items()
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def get_input_ddl(name: str) -> str:
    """Return an input's required columns as a DDL schema string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUT_COLUMNS[name].items()
    )


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Validate that ``df`` has all columns of input ``name`` (case-insensitive), and return it."""
    actual_columns = {column.lower() for column in df.columns}
    missing = [column for column in INPUT_COLUMNS[name] if column not in actual_columns]
    if missing:
        raise MissingColumnError(
            f"input {name} lacks the column(s) {', '.join(missing)}"
        )
    return df
