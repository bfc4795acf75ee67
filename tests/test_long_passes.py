"""Tests for long training passes: one job per stage must yield the same model as one per round."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import session_settings
from wordloom import Schedule
from wordloom.operators.examples import assign_examples_to_workers
from wordloom.plans import exchange
from wordloom.plans.exchange import EXCHANGE_SETTING, Exchange, can_exchange

TWO_WORKER_SCHEDULE = Schedule(batch_size=64, n_workers=2)


def assert_same_training(actual: tuple, expected: tuple) -> None:
    np.testing.assert_array_equal(actual[0].state, expected[0].state)
    np.testing.assert_array_equal(actual[0].steps, expected[0].steps)
    assert actual[1] == expected[1]


@pytest.mark.parametrize("length", [2, 1001])
def test_allreduce_returns_sums_to_all_tasks_using_two_files_each(tmp_path, length):
    terms = np.random.default_rng(0).normal(size=(3, 20, length))

    def run_task(task_id: int) -> list[np.ndarray]:
        return list(map(Exchange(tmp_path, task_id, 3).sum, terms[task_id]))

    with ThreadPoolExecutor(3) as pool:
        for sums in pool.map(run_task, range(3)):
            np.testing.assert_array_equal(sums, terms[0] + terms[1] + terms[2])
    assert len(list(tmp_path.iterdir())) == 6


def test_task_does_not_read_its_own_files(tmp_path, monkeypatch):
    original_publish = Exchange._publish

    def publish_and_truncate(self, step: str, values: np.ndarray) -> None:
        original_publish(self, step, values)
        (tmp_path / f"{step}-0-0").write_bytes(b"")

    monkeypatch.setattr(Exchange, "_publish", publish_and_truncate)
    assert Exchange(tmp_path, 0, 1).sum(np.arange(3.0)).tolist() == [0, 1, 2]


def test_exchange_requires_enough_cores_enabled_setting_and_mounted_dir(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    assert can_exchange(spark, cores) and not can_exchange(spark, cores + 1)
    with session_settings(spark, {EXCHANGE_SETTING: "false"}):
        assert not can_exchange(spark, 1)
    monkeypatch.setattr(
        exchange.HadoopPath, "uri", lambda path: "hdfs://cluster/checkpoints"
    )
    assert not can_exchange(spark, 1)


def test_partial_pass_shuffles_only_a_subset_of_examples(spark):
    examples_df = spark.range(4000).selectExpr(
        "id div 100 AS seq_id", "id % 100 AS start_pos"
    )
    all_rows = (
        assign_examples_to_workers(examples_df, TWO_WORKER_SCHEDULE)
        .rows.orderBy("example_no")
        .collect()
    )
    for row_slice in np.s_[:128, 1900:2100, 3800:, :0, 4096:]:
        assigned_df, n_examples, _ = assign_examples_to_workers(
            examples_df, TWO_WORKER_SCHEDULE, needed=row_slice
        )
        subset = set(assigned_df.collect())
        assert set(all_rows[row_slice]) <= subset <= set(all_rows)
        assert n_examples == 4000 and len(subset) < 2000
