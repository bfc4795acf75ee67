"""Tests that writes to stored tables are atomic, crash-safe and idempotent."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    override_broadcast_limit,
    make_lexicon,
    collect_rows,
    select,
    session_settings,
)
from wordloom.jobs import examples, inputs
from wordloom.jobs.sql import build_job_sql
from wordloom.operators.daily_windows import DailyWindows
from wordloom.operators.updates import EmbeddingTable
from wordloom.plans.parallelism import get_default_task_count
from wordloom.sources.tables import SCHEMAS, read_table, create_small_table
from wordloom.sources.versions import (
    BatchTable,
    UpsertTable,
    VersionedFolder,
    read_stored_table,
    resolve_current_path,
)


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    (tmp_path / "_committed").mkdir()
    for previous_run_version in ("v000000000000-0000aaaa", "v000000000001-0000bbbb"):
        (tmp_path / previous_run_version).mkdir()
        (tmp_path / "_committed" / previous_run_version).touch()
    for _ in range(5):
        folder = VersionedFolder(spark, str(tmp_path), keep=2)
        with folder.publish() as version_path:
            Path(version_path).mkdir()
    assert [version.number for version in folder.versions()] == [0, 1, 5, 6]
    assert len(list(tmp_path.glob("v*"))) == 4


def test_batch_appends_are_compacted_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), compact_every=2)
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10]:
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(11)])
    # Batch 8 is compacted into version 9 but retained for active readers until the next compaction.
    assert [version.number for version in table.folder.versions()] == [7, 8, 9, 10]
    assert len(list(tmp_path.glob("v*"))) == 4


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, str(tmp_path), sum_by_id, compact_every=2)
    for batch_id in [0, 0, 1, 2, 2, 3, 4, 5, 5]:
        table.add(spark.range(batch_id % 2 + 1).withColumn("n", lit(1)), batch_id)
    assert_same_rows(table.read(), [(0, 6), (1, 3)])


def test_embedding_merge_is_atomic_and_order_independent(
    spark, awkward_dir, tmp_path, failing_commit
):
    table = EmbeddingTable(spark, str(tmp_path))
    table.create(inputs.load_deduped_embeddings(spark, awkward_dir))
    updates_df = read_table(spark, awkward_dir, "embedding_updates")
    with failing_commit():
        table.merge(updates_df)
    assert collect_rows(table.read().select("action").distinct()) == [("kept",)]

    for batch_filter in ("update_id % 2 = 1", "update_id % 2 = 0", "true"):
        table.merge(updates_df.filter(batch_filter))
    assert_matches_sql(table.read(), awkward_dir, build_job_sql("upsert_embeddings"))
    invalid_ids_sql = (
        "SELECT update_id FROM embedding_updates EXCEPT SELECT update_id FROM valid"
    )
    assert_same_rows(
        table.quarantine().select("update_id"), select(awkward_dir, invalid_ids_sql)
    )


def test_late_arriving_line_backfills_windows_for_processed_day(spark, tmp_path):
    rows = [(0, pos, "a", datetime(2025, 1, 1 + pos // 20)) for pos in range(40)]
    token_lines_df = create_small_table(spark, rows, SCHEMAS["token_lines"])
    table = DailyWindows(spark, str(tmp_path))
    lexicon = make_lexicon(spark, {"a": [1.0]})
    table.catch_up(token_lines_df.filter("pos != 15"), lexicon)
    assert table.read().count() == 21
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    assert table.catch_up(token_lines_df, lexicon) == [date(2025, 1, 1)]
    assert table.catch_up(token_lines_df, lexicon) == []
    expected = [(start, date(2025, 1, 1 if start <= 10 else 2)) for start in range(31)]
    assert_same_rows(table.read().select("start_pos", "added_on"), expected)
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_shards_contain_each_example_once_in_deterministic_shuffled_order(
    spark, small_dir, tmp_path
):
    rows = (
        examples.shard_examples(spark, small_dir, str(tmp_path))
        .orderBy("example_no")
        .collect()
    )
    expected = select(small_dir, "SELECT seq_id, start_pos, tokens FROM examples")
    assert_same_rows([tuple(row[:3]) for row in rows], expected)
    assert [row[3:] for row in rows] == [
        (n, n // 256, n // 32 % 8) for n in range(len(rows))
    ]
    n_consecutive = sum(
        (a.seq_id, a.start_pos + 1) == b[:2] for a, b in zip(rows, rows[1:])
    )
    assert n_consecutive < len(rows) / 100

    n_partitions = get_default_task_count(spark) + 3
    with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        rerun_df = examples.shard_examples(spark, small_dir, str(tmp_path))
    assert rerun_df.orderBy("example_no").collect() == rows
    assert read_stored_table(spark, str(tmp_path)).count() == len(rows)
    version_dir = Path(resolve_current_path(spark, str(tmp_path)))
    assert len({path.name for path in version_dir.glob("*/*.parquet")}) == n_partitions
    for worker_no in range(8):
        shard_files = sorted(version_dir.glob(f"worker_no={worker_no}/*.parquet"))
        stored_order = [
            n
            for path in shard_files
            for n in pq.read_table(path)["example_no"].to_pylist()
        ]
        assert stored_order == [
            row.example_no for row in rows if row.worker_no == worker_no
        ]


def test_daily_batches_do_not_broadcast_full_lexicon(spark, tmp_path):
    rows = [(0, pos, "w1", datetime(2025, 1, 1 + pos // 20)) for pos in range(40)]
    lexicon = make_lexicon(spark, {f"w{i}": [1.0] for i in range(100)})
    table = DailyWindows(spark, str(tmp_path))
    with override_broadcast_limit(spark, 30_000), patch.object(
        F, "broadcast", wraps=broadcast
    ) as broadcast_spy:
        table.catch_up(create_small_table(spark, rows, SCHEMAS["token_lines"]), lexicon)
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [1, 1]
    assert table.read().count() == 31
