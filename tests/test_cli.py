"""End-to-end CLI tests, from CSV input through model training to scoring."""

import numpy as np
import pandas as pd

from tests.helpers import read_score_file, table
from txnrisk import cli


def export_csv_arguments(source_dir, prefix, output_dir):
    args = []
    for option, name in {
        "--payments": f"{prefix}_transaction",
        "--devices": f"{prefix}_identity",
    }.items():
        table(source_dir, name).rename(columns=str.capitalize).to_csv(
            output_dir / f"{name}.csv", index=False
        )
        args += [option, str(output_dir / f"{name}.csv")]
    return args


def test_retraining_overwrites_existing_outputs(spark, odd_dir, tmp_path):
    options = [
        "--lists",
        odd_dir,
        "--models",
        "embedding_network",
        "--output",
        str(tmp_path / "out"),
    ]
    model_dir = tmp_path / "out" / "embedding_network"
    for _ in range(2):
        cli.main(["train", *export_csv_arguments(odd_dir, "train", tmp_path), *options])
    assert read_score_file(model_dir / "submission").index.is_unique
    assert sorted(
        path.name for path in (model_dir / "checkpoints").glob("model_*")
    ) == ["model_0", "model_1"]


def test_run_writes_job_result(spark, odd_dir, tmp_path):
    cli.main(["run", "ensemble_mean_submission", odd_dir, "--output", str(tmp_path)])
    result = pd.read_parquet(tmp_path / "result").set_index("transactionid").isfraud
    assert read_score_file(tmp_path / "submission").to_dict() == result.to_dict()
