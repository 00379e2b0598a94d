"""Tests for the batch CLI commands. Streaming commands are covered in test_streaming."""

import json

import pandas as pd
import pytest

from keepline import cli
from keepline.schema import SOURCE_NAMES
from keepline.settings import LOGISTIC

RESULTS_ARGS = "--predictions {prediction_log} --outcomes {outcomes}"
HISTORY_ARGS = RESULTS_ARGS + " --runs {model_runs}"


def test_pipeline_stages_run_individually_from_cli(spark, tiny_dir, tmp_path, capsys):
    def run_cli(*args):
        assert cli.main([*map(str, args), "--output", str(tmp_path)]) == 0
        return json.loads(capsys.readouterr().out or "null")

    export_path = tmp_path / "export.csv"
    settings_path = tmp_path / "settings.toml"
    pd.read_parquet(f"{tiny_dir}/subscribers.parquet").convert_dtypes().rename(
        columns=SOURCE_NAMES
    ).to_csv(export_path)
    settings_path.write_text(
        'stratify = true\ntrain_percent = 50\nignored_columns = ["gender"]\neconomics.contact_cost = 7'
    )

    assert run_cli("preprocess", "--input", export_path)["cleaned_records"] > 1000
    summary = run_cli("features", "--settings", settings_path)
    assert (summary["num_features"], summary["train_records"]) == (
        26,
        pytest.approx(summary["test_records"], abs=2),
    )
    run_cli("balance")
    (model,) = run_cli("train", "--train", tmp_path / "balanced", "--only", LOGISTIC)
    assert model["train_rows"] > summary["train_records"]
    (result,) = run_cli("evaluate", "--settings", settings_path)
    assert result["campaign_cost"] == 7 * (result["tp"] + result["fp"])


def test_failed_command_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert cli.main(["features", "--output", str(tmp_path)]) == 1
    assert "Cannot find the cleaned subscribers" in caplog.text


def test_named_query_runs_from_cli(spark, tiny_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "--name",
                "class_distribution",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert pd.read_parquet(
        tmp_path / "class_distribution"
    ).row_share.sum() == pytest.approx(1)
