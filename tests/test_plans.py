"""Tests for job scalability: few shuffles, bounded group sizes and size-checked broadcasts."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.helpers import (
    assert_same_rows,
    override_broadcast_limit,
    collect_rows,
    session_settings,
)
from wordloom.jobs import (
    corpus,
    embeddings,
    examples,
    monitoring,
    streams,
)
from wordloom.model.feed import VectorFeed
from wordloom.operators.blocks import gather_blocks, assign_blocks
from wordloom.plans.joins import LookupTable, compute_broadcast_budgets
from wordloom.plans.lineage import get_checkpoint_dir
from wordloom.plans.numbering import number_rows
from wordloom.sources.tables import read_table_stream

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 40,
}


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def max_partition_fraction(df) -> float:
    sizes = [n for _, n in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job",
    [
        corpus.audit_token_lines,
        corpus.corpus_counts,
        corpus.window_size_sweep,
        corpus.token_frequency_ranks,
        embeddings.index_vocabulary,
        examples.encoded_feature_stats,
        monitoring.loss_curve,
        monitoring.replica_drift,
    ],
)
def test_plan_has_no_cross_join_or_unpartitioned_window(spark, small_dir, capsys, job):
    plan = get_query_plan(job(spark, small_dir), capsys)
    assert not re.search(r"Cartesian|NestedLoop|Sort .*\n.*SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        corpus.sequence_coverage,
        corpus.unknown_token_impact,
        corpus.approx_corpus_counts,
    ],
)
def test_reports_join_corpus_to_large_lexicon_once(spark, small_dir, capsys, job):
    with (
        override_broadcast_limit(spark, 20_000),
        session_settings(spark, STATIC_PLAN_CONF),
    ):
        assert (
            get_query_plan(job(spark, small_dir), capsys).count(
                "FileScan parquet [seq_id"
            )
            <= 2
        )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_generate_sentences,
        streams.stream_model_loss,
        streams.stream_online_training,
    ],
)
def test_jobs_broadcast_hot_keys_of_large_lexicon(spark, awkward_dir, tmp_path, job):
    with (
        patch("wordloom.model.feed.can_broadcast", return_value=False),
        patch.object(
            VectorFeed, "reader", autospec=True, side_effect=VectorFeed.reader
        ) as reader_spy,
        session_settings(spark, {"spark.sql.shuffle.partitions": 2}),
    ):
        if job.__module__ == streams.__name__:
            stream = job(spark, awkward_dir, f"{tmp_path}/out")
            input_dir = tmp_path / "inbox"
            input_dir.mkdir()
            shutil.copy(f"{awkward_dir}/{stream.source_table}.parquet", input_dir)
            stream.drain(read_table_stream(spark, str(input_dir), stream.source_table))
        else:
            job(spark, awkward_dir)
    feeds = [call.args[0] for call in reader_spy.call_args_list]
    assert feeds and all(
        feed.n_shared and "own_vectors" in feed.columns for feed in feeds
    )


def test_long_sequence_is_distributed_across_partitions(spark):
    lines_df = spark.range(300_000).select(
        lit(0).alias("seq_id"), col("id").alias("pos")
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        assert max_partition_fraction(gather_blocks(assign_blocks(lines_df, 10))) < 0.07


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_distributes_hot_keys_without_losing_rows(spark, how):
    join_key = (
        when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, 1).otherwise(col("id"))
    )
    skewed_df = spark.range(9000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(0, 9000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with (
        override_broadcast_limit(spark, 10_000),
        session_settings(spark, STATIC_PLAN_CONF),
    ):
        joined_df = LookupTable(lookup_df, "key", max_bytes=10**6).attach(
            skewed_df, how
        )
        assert max_partition_fraction(joined_df) < 0.17
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        [total_budget] = (
            compute_broadcast_budgets(skewed_df, "key").agg(F.sum("budget")).first()
        )
    assert total_budget == pytest.approx(10_000)


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(spark, STATIC_PLAN_CONF):
        descending_df = spark.range(500).orderBy(desc("id"))
        numbered = number_rows(descending_df, "number", col("id"), "running")
    expected = [(499 - n, n, sum(range(499 - n, 500))) for n in range(500)]
    assert_same_rows(numbered.rows, expected)
    assert (numbered.n_rows, numbered.weight) == (500, sum(range(500)))


def test_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
