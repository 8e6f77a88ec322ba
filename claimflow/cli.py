"""Command-line interface: ``python -m claimflow <job> --inputs ... --output-dir ...``.

Each job's options are generated from its function signature. Parameters that take code, such as a
resolver, are only available through the Python API.
"""

import argparse
import inspect
import json
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from claimflow.jobs import JOBS
from claimflow.runtime import build_session
from claimflow.sources.database import Database
from claimflow.sources.inputs import override_input_paths
from claimflow.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    spark = spark or build_session()
    if warehouse_dir := options.pop("from_bronze", None):
        options["inputs"] = Warehouse(spark, warehouse_dir).bronze_inputs(
            options["inputs"]
        )
    if path_overrides := options.pop("input", None):
        options["inputs"] = override_input_paths(
            options["inputs"], **dict(path_overrides)
        )
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    elif num_rows:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimflow", description="Motor claims analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        _add_options(subparser, inspect.signature(job).parameters)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    for name, parameter in parameters.items():
        if argparse_kwargs := _get_argparse_kwargs(parameter.annotation):
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **argparse_kwargs,
            )
    if "inputs" in parameters:
        parser.add_argument(
            "--from-bronze",
            metavar="WAREHOUSE",
            help="prefer its bronze tables to the inputs",
        )
        parser.add_argument(
            "--input",
            nargs=2,
            action="append",
            metavar=("NAME", "PATH"),
            help="move one input",
        )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="default: 20"
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type, or None if it cannot be parsed from text."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin in (Sequence, Collection):
        return {"type": type_args[0], "nargs": "+"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {
        str: {"type": str},
        int: {"type": int},
        float: {"type": float},
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Database: {"type": _load_database_config, "metavar": "JSON_FILE"},
    }.get(annotation)


def _load_database_config(file: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    return Database(**json.loads(Path(file).read_text(encoding="utf-8")))
