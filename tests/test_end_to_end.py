from datetime import date
from pathlib import Path

import numpy as np
import pytest

from claimflow import cli, tables
from claimflow.jobs import JOBS
from claimflow.plans import end_to_end
from claimflow.plans.reporting.dashboard import CHARTS
from claimflow.schemas import MissingColumnError
from claimflow.sources.inputs import input_path, override_input_paths
from claimflow.specifications import Specifications
from tests.comparison import assert_matches_sql


def test_rejects_invalid_arguments_before_writing_output(spark, odd_book, output_dir):
    with pytest.raises(ValueError, match="as_coded or as_documented"):
        end_to_end.process_claims(spark, odd_book, output_dir, "generous")
    invalid_inputs = override_input_paths(
        odd_book, gazetteer=input_path(odd_book, "telemetry")
    )
    with pytest.raises(MissingColumnError, match="address"):
        end_to_end.process_claims(spark, invalid_inputs, output_dir, "as_coded")
    assert not Path(output_dir).exists()


def test_cli_runs_job_with_typed_options(spark, odd_book, tmp_path, capsys):
    period_args = ["--start", "2015-01-01", "--end", "2021-05-01"]
    cli.main(
        [
            "loss_ratios",
            "--inputs",
            odd_book,
            *period_args,
            "--save",
            str(tmp_path / "out"),
        ],
        spark,
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(saved_df, Specifications().sql("loss_ratios"), odd_book)

    cli.main(
        ["speed_limit_what_if", "--inputs", odd_book, "--limits", "333", "444"], spark
    )
    assert "|444 " in capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_text(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
