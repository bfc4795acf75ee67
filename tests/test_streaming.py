"""Streaming results match batch results on shuffled, duplicated rows when the second batch fails."""

import re
from collections import defaultdict
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from tests import awkward
from tests.brute_force import field_mean, slow_model, slow_scores
from tests.helpers import (
    assert_same_rows,
    override_broadcast_limit,
    make_lexicon,
    collect_rows,
    select,
    session_settings,
)
from wordloom.jobs import streams
from wordloom.operators.reports import dedupe_reports, compute_round_status
from wordloom.sources.tables import read_table, read_table_stream
from wordloom.streaming.arrivals import dedupe_within_batches
from wordloom.streaming.corpus import WindowStream
from wordloom.streaming.job import StreamJob


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def follow(spark, awkward_dir, tmp_path_factory, failing_commit):
    def run_stream(job_factory, crash_after: int | None = 1) -> StreamJob:
        input_dir = tmp_path_factory.mktemp("inbox")
        output_dir = str(tmp_path_factory.mktemp("out"))
        job = job_factory(spark, awkward_dir, output_dir)
        rows = awkward.tables()[job.source_table]
        stream_df = read_table_stream(spark, str(input_dir), job.source_table)
        batch_bounds = [0, len(rows) * 6 // 10, len(rows) * 9 // 10, len(rows)]
        for batch_id in range(3):
            batch_rows = rows[batch_bounds[batch_id] : batch_bounds[batch_id + 1]]
            awkward.write_rows(
                input_dir / f"{batch_id}.parquet", job.source_table, batch_rows
            )
            if batch_id == 1 and crash_after is not None:
                with failing_commit(after=crash_after - 1):
                    job.drain(stream_df)
                job = job_factory(spark, awkward_dir, output_dir)
            job.drain(stream_df)
        return job

    return run_stream


def test_coverage(follow, awkward_dir):
    tokens_by_hour = defaultdict(list)
    vectors = slow_model(awkward_dir).vectors
    for token, written_at in select(awkward_dir, "SELECT token, written_at FROM lines"):
        tokens_by_hour[written_at.date(), written_at.hour].append(token)
    expected = []
    for hour, tokens in tokens_by_hour.items():
        n_known = sum(token in vectors for token in tokens)
        expected.append(
            (*hour, len(tokens), n_known, tokens.count(""), n_known / len(tokens))
        )
    assert_same_rows(follow(streams.stream_coverage).result(), expected)


def test_model_loss(follow, awkward_dir):
    scores_by_day, expected = defaultdict(list), []
    example_dates = select(
        awkward_dir, "SELECT seq_id, start_pos, written_at::DATE FROM examples"
    )
    for *key, day in example_dates:
        scores_by_day[day].append(slow_scores(awkward_dir)[tuple(key)])
    for day, examples in scores_by_day.items():
        slots = [slot for example in examples for slot in example]
        loss = field_mean(slots, "loss")
        accuracy = field_mean(slots, "hit")
        expected.append((day, len(examples), len(slots), loss, accuracy))
    assert_same_rows(follow(streams.stream_model_loss).result(), expected)


def test_online_training_is_exactly_once_after_crash_recovery(follow, awkward_dir):
    recovered_job = follow(streams.stream_online_training, crash_after=2)
    baseline_job = follow(streams.stream_online_training, crash_after=None)
    batches = sorted(recovered_job.result().collect())
    assert sum(batch.n_examples for batch in batches) == len(slow_scores(awkward_dir))
    assert batches[1].n_examples and batches[-1].loss_after < batches[-1].loss_before
    assert_same_rows(recovered_job.result(), baseline_job.result())
    assert_same_rows(
        *(job.store.load().tables["weights"] for job in (recovered_job, baseline_job)),
        0,
    )


def test_embedding_upserts(follow, awkward_dir):
    job = follow(streams.stream_embedding_upserts, crash_after=2)
    initial_rows = select(awkward_dir, "SELECT token, vector FROM lexicon")
    expected = {token: (token, vector, None, 0) for token, vector in initial_rows}
    expected |= {
        row[0]: row for row in select(awkward_dir, "SELECT * FROM winning_updates")
    }
    assert_same_rows(job.result(), list(expected.values()), 0)
    invalid_ids_query = (
        "SELECT update_id FROM embedding_updates EXCEPT SELECT update_id FROM valid"
    )
    assert_same_rows(
        job.quarantine.read().select("update_id"),
        select(awkward_dir, invalid_ids_query),
    )


def test_sentence_generation(follow, awkward_dir):
    model = slow_model(awkward_dir)
    expected = [
        (prompt_id, *model.generate(text)[:3]) for prompt_id, text in model.prompts
    ]
    assert_same_rows(follow(streams.stream_generate_sentences).result(), expected)


def test_training_metrics(spark, follow, awkward_dir):
    result_df = follow(streams.stream_training_metrics).result()
    batch_df = compute_round_status(
        dedupe_reports(read_table(spark, awkward_dir, "worker_reports"))
    )
    assert_same_rows(result_df, batch_df)
    slowest_worker_query = (
        "SELECT run_id, iteration, first(worker_no ORDER BY reported_at DESC, worker_no)"
        " FROM counted_reports GROUP BY ALL"
    )
    expected = select(awkward_dir, slowest_worker_query)
    assert_same_rows(
        result_df.select("run_id", "iteration", "slowest_worker"), expected
    )


def test_training_metrics_use_native_stateful_aggregation(
    spark, awkward_dir, tmp_path, capsys
):
    job = streams.stream_training_metrics(spark, awkward_dir, str(tmp_path))
    job.track(read_table_stream(spark, str(tmp_path), job.source_table)).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "partial_max_by" in plan
    assert not re.search("Python|Pandas|Arrow", plan)


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates_df = spark.range(4000, numPartitions=2).withColumn("key", col("id") % 2)
    deduped_df = dedupe_within_batches(duplicates_df, ["key"])
    assert_same_rows(deduped_df, [(1998, 0), (1999, 1), (3998, 0), (3999, 1)])


def test_state_retains_only_tokens_of_pending_windows(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = streams.stream_windows(spark, awkward_dir, str(tmp_path / "out"))
    lines = [(0, pos, "a", datetime(2025, 1, 1)) for pos in range(100, 600)]

    def ingest_and_get_state_sizes(filename: str, rows: list[tuple]) -> list[tuple]:
        awkward.write_rows(input_dir / filename, "token_lines", rows)
        job.drain(read_table_stream(spark, str(input_dir), "token_lines"))
        state_df = spark.read.format("statestore").load(f"{job.output_dir}/progress")
        return collect_rows(state_df.select(size("value.groupState.tokens")))

    assert ingest_and_get_state_sizes(
        "with_a_gap.parquet", lines[:200] + lines[201:]
    ) == [(4 * 9,)]
    assert ingest_and_get_state_sizes("all_again.parquet", lines) == [(2 * 9,)]
    assert job.result().count() == len(lines) - 9


def test_micro_batch_does_not_broadcast_full_lexicon(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    rows = [(0, pos, "w1", awkward.BASE_TIMESTAMP) for pos in range(20)]
    input_dir.mkdir()
    awkward.write_rows(input_dir / "0.parquet", "token_lines", rows)
    lexicon = make_lexicon(spark, {f"w{i}": [1.0] for i in range(100)})
    with override_broadcast_limit(spark, 30_000), patch.object(
        F, "broadcast", wraps=broadcast
    ) as broadcast_spy:
        job = WindowStream(spark, f"{tmp_path}/out", lexicon)
        job.drain(read_table_stream(spark, str(input_dir), "token_lines"))
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [1]
    assert job.result().count() == 11
