import pytest

from wordloom.llm import __main__ as command_line
from wordloom.llm.jobs import read_corpus_table
from wordloom.llm.token_store import TokenStore


def test_job_writes_output_files_and_result_table(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_dir = str(tmp_path / "tokens")
    result_path = str(tmp_path / "result")
    command_line.main(["token_shards", small_dir, output_dir, "--result", result_path])
    n_docs = read_corpus_table(spark, small_dir).count()
    assert spark.read.parquet(result_path).count() == n_docs
    assert TokenStore(spark, output_dir).documents().count() == n_docs


def test_file_writing_job_requires_output_dir(small_dir):
    with pytest.raises(SystemExit):
        command_line.main(["web_archive", small_dir])
