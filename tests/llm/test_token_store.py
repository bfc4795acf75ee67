import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    reference_token_ids,
    add_noise_rows_and_columns,
)
from wordloom.llm import jobs
from wordloom.llm.encoding import resolve_tokenizer_path
from wordloom.llm.jobs import BYTE_TOKENIZER
from wordloom.llm.token_store import Shard, TokenStore, write_token_store
from wordloom.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize(
    "n_tokens, n_ids",
    [(1, 1), (64, 1), (64, 2), (129, 5), (9000, 256), (200_000, 90_000)],
)
def test_wavelet_matrix_queries_match_uncompressed_array(n_tokens, n_ids):
    tokens = 3 * np.random.default_rng(0).integers(
        n_ids, size=n_tokens, dtype=np.uint32
    )
    serialized = Shard(
        np.array([7]), np.array([0, n_tokens]), WaveletMatrix.of(tokens)
    ).to_bytes()
    matrix = Shard.from_bytes(serialized).matrix
    np.testing.assert_array_equal(matrix.tokens(), tokens)
    np.testing.assert_array_equal(matrix.access(np.arange(n_tokens)), tokens)
    for token in [*tokens[:5], 1]:
        np.testing.assert_array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert matrix.count(token) == np.sum(tokens == token)
        start, end = n_tokens // 3, n_tokens // 2
        assert matrix.count(token, start, end) == np.sum(tokens[start:end] == token)


def test_rejects_corrupt_shard():
    content = Shard(
        np.array([7]), np.array([0, 99]), WaveletMatrix.of(np.arange(99))
    ).to_bytes()
    # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:40] + bytes([content[40] ^ 1]) + content[41:])


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, like_a_cluster, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed // 2, 40) for seed in range(40)),
    ]
    doc_ids = range(-30, 7 * len(texts) - 30, 7)
    docs_df = add_noise_rows_and_columns(
        documents(spark, dict(reversed(list(zip(doc_ids, texts)))))
    )
    path = tmp_path / "a störe"
    write_token_store(
        docs_df, str(path), resolve_tokenizer_path(BYTE_TOKENIZER), 2, shard_tokens=500
    )
    (path / "shards" / "of-a-lost-task.wlm").write_bytes(b"")
    store = TokenStore(spark, str(path))

    token_ids = [
        [*doc_tokens, 2] for doc_tokens in reference_token_ids(BYTE_TOKENIZER, texts)
    ]
    starts = list(accumulate(map(len, token_ids), initial=0))
    stream = sum(token_ids, [])
    docs_with_offsets = list(zip(doc_ids, starts, token_ids))
    expected = [
        (*location, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for *location, doc_tokens in docs_with_offsets
    ]
    assert_same_rows(store.documents(), expected)
    assert store.manifest.count() > 6
    n_bytes = sum(file.stat().st_size for file in path.rglob("*.wlm"))
    assert n_bytes < 0.6 * np.array(stream, np.uint16).nbytes

    query_tokens = [2, stream[900], 50_000]
    assert_same_rows(
        store.counts(query_tokens),
        [(token, stream.count(token)) for token in query_tokens],
    )
    eos_positions = [
        (start + len(doc_tokens) - 1, doc_id, len(doc_tokens) - 1)
        for doc_id, start, doc_tokens in docs_with_offsets
    ]
    assert_same_rows(store.occurrences(2), eos_positions)
    last_tokens_df = store.tokens_between(len(stream) - 1500, len(stream) + 9)
    assert_same_rows(last_tokens_df, list(enumerate(stream))[-1500:])


def test_large_corpus_is_split_into_balanced_tasks(spark, tmp_path):
    doc_ids = [i**3 for i in range(30_000)]
    docs_df = documents(spark, dict.fromkeys(doc_ids, ""))
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    store = write_token_store(
        docs_df, str(tmp_path), tokenizer_path, 2, docs_per_task=1250
    )
    sizes = [shard.n_docs for shard in store.manifest.collect()]
    assert len(sizes) >= 24 and max(sizes) < 1.5 * 1250
    assert dict(store.documents().select("start", "doc_id").collect()) == dict(
        enumerate(doc_ids)
    )


def test_empty_input(spark, tmp_path):
    docs_df = documents(spark, [])
    store = write_token_store(
        docs_df, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert store.documents().collect() == []


def test_job_reports_offsets_and_checksums(spark, small_dir):
    docs_df = jobs.read_corpus_table(spark, small_dir).select("doc_id", "text")
    doc_ids, texts = zip(*sorted(collect_rows(docs_df)))
    token_ids = [
        np.array([*doc_tokens, 2], "<u4")
        for doc_tokens in reference_token_ids(BYTE_TOKENIZER, texts)
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = zip(doc_ids, starts, map(len, token_ids), map(zlib.crc32, token_ids))
    assert_same_rows(jobs.token_shards(spark, small_dir), list(expected))
