"""Storage for a tokenised corpus, with one compressed wavelet matrix per shard.

The same files provide token ids for training and support token position and frequency queries::

    store/shards/<digest>.wlm   consecutive documents, in doc_id order
    store/manifest/             one Parquet row per shard, with its global token offsets

A shard is one Zstandard frame of little-endian values: the header, the document ids and end offsets
(64 bits each), the bit planes (64-bit words) and the alphabet (32 bits each).
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from wordloom.functions.vectors import array_literal
from wordloom.llm.batches import Batches, lengths_to_offsets
from wordloom.llm.encoding import BroadcastTokenizer, serialize_token_ids
from wordloom.llm.files import SharedFolder
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.llm.wavelet import WaveletMatrix
from wordloom.plans.lineage import scratch_tables
from wordloom.plans.numbering import number_rows
from wordloom.plans.parallelism import get_default_task_count

_MAGIC = b"WLMATRX1"
# Magic bytes, followed by the counts of documents, bit-plane words and distinct tokens.
_HEADER_FORMAT = "<8sQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SHARDS_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"

# The range count is capped because every task holds all boundaries. Sampling this many ids per
# boundary balances partition sizes to within several percent.
_MAX_RANGES = 100_000
_IDS_PER_BOUNDARY = 256


class Shard(NamedTuple):
    """Tokenised documents, where ``offsets[i:i + 2]`` is document ``i``'s range in the matrix."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        words = self.matrix.words
        alphabet = self.matrix.alphabet
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(self.doc_ids), len(words), len(alphabet)
        )
        doc_index = np.concatenate([self.doc_ids, self.offsets[1:]]).astype("<i8")
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return compressor.compress(b"".join([header, doc_index, words, alphabet]))

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        data = zstandard.decompress(content)
        magic, n_docs, n_words, n_symbols = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        values = np.frombuffer(data, "<i8", 2 * n_docs + n_words, _HEADER_BYTES)
        doc_ids, end_offsets, words = np.split(values, [n_docs, 2 * n_docs])
        alphabet = np.frombuffer(data, "<u4", n_symbols, _HEADER_BYTES + values.nbytes)
        matrix = WaveletMatrix(int(end_offsets[-1]), alphabet, words.view("<u8"))
        return cls(doc_ids, np.concatenate([[0], end_offsets]), matrix)


class TokenStore:
    """Reads a store written by ``write_token_store``. Positions are corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self.manifest = spark.read.parquet(f"{path}/manifest")
        self._folder = SharedFolder(spark, f"{path}/shards")

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, with ids as little-endian 32-bit integers."""

        def read_documents(shard: Shard, entry: dict) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": serialize_token_ids(shard.matrix.tokens(), shard.offsets),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._from_shards(self.manifest, read_documents, schema)

    def counts(self, token_ids: list[int]) -> DataFrame:
        """Return the frequency of each requested token as ``(token_id, n)``."""
        distinct_ids = np.unique(np.array(token_ids, np.int64))

        def count_shard_tokens(shard: Shard, _: dict) -> Iterator[dict]:
            yield {
                "token_id": distinct_ids,
                "n": np.fromiter(map(shard.matrix.count, distinct_ids), "i8"),
            }

        shard_counts = self._from_shards(
            self.manifest, count_shard_tokens, "token_id bigint, n bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``(position, doc_id, place)`` for each occurrence of the token.

        ``place`` is the token offset within the document.
        """

        def find_occurrences(shard: Shard, entry: dict) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            yield {
                "position": entry["start"] + positions,
                "doc_id": shard.doc_ids[doc_indices],
                "place": positions - shard.offsets[doc_indices],
            }

        schema = "position bigint, doc_id bigint, place bigint"
        return self._from_shards(self.manifest, find_occurrences, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``(position, token_id)`` for ``[start, end)``, reading only overlapping shards."""

        def read_token_range(shard: Shard, entry: dict) -> Iterator[dict]:
            positions = np.arange(max(start, entry["start"]), min(end, entry["end"]))
            tokens = shard.matrix.access(positions - entry["start"])
            yield {"position": positions, "token_id": tokens.astype(np.int64)}

        overlapping_shards = self.manifest.filter(
            (col("start") < end) & (col("end") > start)
        )
        return self._from_shards(
            overlapping_shards, read_token_range, "position bigint, token_id bigint"
        )

    def _from_shards(
        self,
        entries: DataFrame,
        read_fn: Callable[[Shard, dict], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        folder = self._folder

        def read_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with folder.open(entry["file"]) as file:
                    shard = Shard.from_bytes(file.read())
                yield from map(pa.record_batch, read_fn(shard, entry))

        n_tasks = get_default_task_count(entries.sparkSession)
        partitioned_entries = entries.repartitionById(
            n_tasks, (col("shard") % n_tasks).cast("int")
        )
        return partitioned_entries.mapInArrow(read_shards, schema)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 23,
    docs_per_task: int = 50_000,
) -> TokenStore:
    """Encode ``docs``, append ``end_id`` to each, and write them in doc_id order to a new ``path``.

    A shard is flushed after the document that brings it to ``shard_tokens``, so documents are never
    split. Null and empty texts are stored as just ``end_id``, duplicate texts are retained, and
    empty input produces an empty store. Null and duplicate ids are handled as in
    ``deduplicate_by_id``, so the sort order has no ties. Other columns are ignored.

    Each task sorts and encodes about ``docs_per_task`` documents, or fewer if cores would otherwise
    be idle. This affects shard boundaries, but not ids or positions.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    folder = SharedFolder(spark, f"{path}/shards")

    def write_shard(tokens_by_doc: dict[int, np.ndarray]) -> pa.RecordBatch:
        doc_ids = np.fromiter(tokens_by_doc, np.int64)
        offsets = lengths_to_offsets([len(ids) for ids in tokens_by_doc.values()])
        tokens = np.concatenate(
            [tokens_by_doc.pop(doc_id) for doc_id in doc_ids.tolist()]
        )
        shard = Shard(doc_ids, offsets, WaveletMatrix.of(tokens))
        entry = {
            "file": folder.put(shard.to_bytes(), ".wlm"),
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_docs": len(doc_ids),
            "n_tokens": len(tokens),
        }
        return pa.RecordBatch.from_pylist([entry])

    def write_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokens_by_doc, n_tokens = {}, 0
        for batch, encoded in tokenizer.encode(batches):
            ids, offsets = encoded.with_end_id(end_id)
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                tokens_by_doc[doc_id] = tokens
                n_tokens += len(tokens)
                if n_tokens >= shard_tokens:
                    yield write_shard(tokens_by_doc)
                    tokens_by_doc, n_tokens = {}, 0
        if tokens_by_doc:
            yield write_shard(tokens_by_doc)

    with scratch_tables(spark, "token-shards") as stage:
        sorted_docs = _range_partition_by_id(
            select_deduplicated_texts(docs), docs_per_task
        )
        shards = stage(sorted_docs.mapInArrow(write_shards, _SHARDS_SCHEMA))
        numbered_shards = number_rows(
            shards.orderBy("first_doc_id"), "shard", col("n_tokens"), "end"
        ).rows
        manifest = numbered_shards.withColumn("start", col("end") - col("n_tokens"))
        manifest.write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


def _range_partition_by_id(docs: DataFrame, docs_per_partition: int) -> DataFrame:
    """Range-partition ``docs`` by doc_id and sort within each partition.

    This avoids ``orderBy``, which would rescan all text to sample the boundaries. A single task
    merges the quantiles used as boundaries, so they are computed from a bounded sample of ids.
    Every document is assigned a partition regardless of the sampled boundaries.
    """
    n_docs = docs.count()
    n_partitions_by_size = min(math.ceil(n_docs / docs_per_partition), _MAX_RANGES)
    n_partitions = max(get_default_task_count(docs.sparkSession), n_partitions_by_size)
    sample_modulus = max(n_docs // (n_partitions * _IDS_PER_BOUNDARY), 1)
    sampled_ids = docs.select("doc_id").filter(
        pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0
    )
    quantiles = array_literal(
        [index / n_partitions for index in range(n_partitions)], "array<double>"
    )
    accuracy = max(10 * n_partitions, 10_000)
    [boundaries] = sampled_ids.agg(
        percentile_approx("doc_id", quantiles, accuracy)
    ).first()
    lower_bounds = array_literal(boundaries or [], "array<bigint>")

    def bisect(partition_id: Column, step: Column) -> Column:
        can_advance = get(lower_bounds, partition_id + step) <= col("doc_id")
        return when(can_advance, partition_id + step).otherwise(partition_id)

    steps = lit([1 << bit for bit in reversed(range(n_partitions.bit_length()))])
    partitioned_docs = docs.repartitionById(
        n_partitions, aggregate(steps, lit(0), bisect)
    )
    return partitioned_docs.sortWithinPartitions("doc_id")
