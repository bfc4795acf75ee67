import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.helpers import assert_same_rows, collect_rows, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_noise_rows_and_columns,
)
from wordloom.llm import jobs, simhash
from wordloom.llm.components import connected_components
from wordloom.llm.groups import skew_join_groups
from wordloom.llm.simhash import SegmentRing, near_duplicate_groups
from wordloom.plans.lineage import scratch_tables
from wordloom.sources.tables import create_small_table


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    component = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and component[
            a
        ] != component[b]:
            low, high = sorted([component[a], component[b]])
            component = [low if label == high else label for label in component]
    return component


def test_edge_case_documents_match_brute_force(spark, tmp_path):
    near_duplicates = [
        f"{generate_prose(1, 900)} {generate_prose(seed, 3)}" for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        generate_prose(2, 20_000),
        generate_prose(3, 60),
        *near_duplicates,
    ]
    add_noise_rows_and_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = list(map(slow_fingerprint, texts))
    components = reference_components(fingerprints)
    expected = list(
        zip(range(len(texts)), map("{:016x}".format, fingerprints), components)
    )
    assert_same_rows(jobs.near_duplicates(spark, str(tmp_path)), expected)
    assert components[:3] == [0, 0, 0] and len(set(components[-12:])) < 4


def test_oversized_buckets_preserve_connectivity(spark, like_a_cluster, monkeypatch):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(2)]
    bit_flips = [rng.sample(range(64), rng.randint(2, 4)) for _ in range(300)]
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    signed_rows = list(
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    )
    fingerprints_df = create_small_table(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: fingerprints_df)
    result_df = near_duplicate_groups(fingerprints_df, max_bucket=16).drop(
        "fingerprint"
    )
    expected = reference_components(fingerprints)
    assert_same_rows(result_df, list(enumerate(expected)))
    assert 20 < len(set(expected)) < 200


@pytest.mark.parametrize("distance", range(5))
def test_segment_ring_matches_exactly_the_pairs_within_hamming_distance(distance):
    ring = SegmentRing(distance)
    bits = [1 << position for position in range(64)]
    for n_bits in range(distance + 2):
        bit_flips = combinations(bits if n_bits < 4 else bits[::3], n_bits)
        differences = np.array(list(map(sum, bit_flips)), np.uint64)
        matched = np.zeros(len(differences), bool)
        for first_segment, mask in ring.key_masks():
            candidates = np.flatnonzero(differences.view(np.int64) & mask == 0)
            matched[
                candidates[
                    ring.close_pairs(
                        differences[candidates], np.full(len(candidates), first_segment)
                    )
                ]
            ] = True
        assert set(matched) == {n_bits <= distance}


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(-5, 35), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (101, 100)
    ] * 2
    with scratch_tables(spark, "test") as stage:
        result_df = connected_components(
            create_small_table(spark, edges, "node long, neighbour long"), stage
        )
        assert_same_rows(
            result_df, [(node, -5) for node in range(-4, 35)] + [(101, 100)]
        )


def test_skew_join_distributes_hot_key_across_partitions(spark, like_a_cluster):
    df = spark.range(6000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    groups_df = df.filter("key < 5000").groupBy("key").agg(count("*").alias("size"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 20}):
        joined_df = skew_join_groups(df, groups_df, "key")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(count("size"))
        assert max(n for _, n in collect_rows(partition_counts_df)) < 400
    assert_same_rows(
        joined_df, df.join(groups_df, "key", "left").select(joined_df.columns)
    )
