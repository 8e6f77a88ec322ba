"""Test helpers for writing landing files and simulating streaming job failures."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimflow.schemas import INPUT_COLUMNS, RESCUED_DATA

_MODEL_CLASS_TYPE = pa.struct(
    {"label": pa.string(), "bias": pa.float64(), "weights": pa.list_(pa.float64())}
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    INPUT_COLUMNS["damage_models"]["classes"]: pa.list_(_MODEL_CLASS_TYPE),
}


class Landing:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    def deliver(self, name: str, rows: Iterable[dict], **extra_columns: str) -> None:
        """Append one Parquet file to an input, filling missing columns with nulls."""
        columns = {**INPUT_COLUMNS[name], **extra_columns}
        if name in ("customers", "policies", "claims", "telemetry"):
            columns[RESCUED_DATA] = "string"
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        input_dir = Path(self.folder) / f"{name}.parquet"
        input_dir.mkdir(parents=True, exist_ok=True)
        file_path = input_dir / f"delivery-{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), file_path)


def read_input(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def make_message(
    offset: int, payload: dict | bytes | None, shard: int = 0, **fields
) -> dict:
    """Build a broker record, encoding dict payloads as JSON."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    record = {"shard": shard, "message_offset": offset, "value": value}
    return {**record, "broker_time": datetime(2025, 3, 1, 12), **fields}


def delete_last_commits(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    commit_dirs = list(Path(output_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(
            (file for file in commit_dir.iterdir() if file.name.isdigit()),
            key=lambda f: int(f.name),
        )
        last_commit.unlink()
        (commit_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
