"""End-to-end CLI tests, from text file input to generated sentences."""

import logging
import math
from pathlib import Path

import pytest

from tests import awkward
from tests.helpers import assert_same_rows
from wordloom import cli
from wordloom.sources.versions import read_stored_table

WORDS = "a b c d .".split()
CONFIG_TEMPLATE = """
[paths.local]
tokens = "{folder}/tokens.txt"
embeddings = "{folder}/embeddings.txt"
output = "{folder}/model"

[windows]
size = 4
dim = 5

[model]
hidden = 16

[training]
batch_size = 8
local_steps = 10
n_workers = 2
learning_rate = 0.03
"""


@pytest.fixture
def config(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "tokens.txt").write_text(
        "".join(f"{word} [1]\n" for word in [*WORDS * 128, "?"])
    )
    csv_vectors = [
        ",".join("3" if other == word else "0" for other in WORDS) for word in WORDS
    ]
    embedding_lines = [
        f"{word}\t{values}\n" for word, values in zip(WORDS, csv_vectors)
    ]
    (tmp_path / "embeddings.txt").write_text(
        "".join(embedding_lines) + "not a vector\n"
    )
    (tmp_path / "settings.toml").write_text(CONFIG_TEMPLATE.format(folder=tmp_path))
    return str(tmp_path / "settings.toml")


def test_train_then_generate(spark, config, tmp_path, caplog, capsys):
    with caplog.at_level(logging.INFO, "wordloom"):
        cli.main(
            [
                "train",
                config,
                "--local",
                "--prompt",
                "a",
                "--result",
                f"{tmp_path}/result",
            ]
        )
    expected = [(0, "a", "a b c d .", 4, "stop_word", 5, 641, 637, 636)]
    assert_same_rows(read_stored_table(spark, str(tmp_path / "result")), expected)
    assert "5 embeddings and 641 tokens give 637 complete windows" in caplog.text
    assert (
        len((tmp_path / "model" / "training_metrics.txt").read_text().splitlines()) == 4
    )
    assert (
        read_stored_table(spark, f"{tmp_path}/model/quarantine").first().reason
        == "no_tab"
    )

    cli.main(["generate", config, "--prompt", "b c"])
    assert "b c d ." in capsys.readouterr().out


def test_training_requires_valid_embeddings(config, tmp_path):
    (tmp_path / "embeddings.txt").write_text("not a vector\n")
    with pytest.raises(ValueError, match="no valid embedding line"):
        cli.main(["train", config])


def test_rejects_conflicting_or_unconfigured_modes(config, capsys):
    with pytest.raises(SystemExit):
        cli.main(["train", config, "--local", "--hdfs"])
    assert "not allowed with" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["train", config, "--s3"])
    assert "no section [paths.s3]" in capsys.readouterr().err


def test_run_batch_job(spark, config, awkward_dir, tmp_path):
    cli.main(
        [
            "run",
            "upsert_embeddings",
            awkward_dir,
            "--output-dir",
            str(tmp_path / "table"),
        ]
    )
    assert list((tmp_path / "table").rglob("*.parquet"))
    with pytest.raises(SystemExit, match="--result"):
        cli.main(["run", "corpus_counts", awkward_dir, "--output-dir", str(tmp_path)])


def test_run_stream_once(config, awkward_dir, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    awkward.write_rows(
        input_dir / "0.parquet", "worker_reports", awkward.tables()["worker_reports"]
    )
    dir_args = [awkward_dir, str(input_dir), str(tmp_path)]
    cli.main(["stream", "stream_training_metrics", *dir_args, "--once"])
    assert "slowest_worker" in capsys.readouterr().out
