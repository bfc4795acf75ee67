"""Near-duplicate detection using SimHash and the pigeonring filter (Qin and Xiao, 2018).

The 64 bits form a ring of ``max_distance + 1`` segments. For any two fingerprints within that
Hamming distance, there is a starting segment from which every chain of consecutive segments stays
within a proportional threshold: no differing bits in the first, at most one in the first two, and
so on. Chains of length two provide the shuffle keys, longer chains prune candidates within a
bucket, and only the remaining pairs are compared on all bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from wordloom.llm.batches import (
    Batches,
    split_by_bytes,
    release_memory,
    small_batches,
    rebatch_by_key,
)
from wordloom.llm.components import connected_components
from wordloom.llm.groups import skew_join_groups
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.plans.lineage import Stage, scratch_tables, store

BITS = 64
HASH_SEED = 42
# The second segment of a chain may differ in one bit, so all but one of its parts are equal.
_PARTS_OF_SECOND_SEGMENT = 4
# An unpacked hash takes 64 bytes, so count bits in blocks to limit memory use on long texts.
_HASHES_PER_BLOCK = 1 << 14


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, fingerprint, component_id)`` per document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. No pairs are missed: identical
    fingerprints share one node, and buckets larger than ``max_bucket`` are split on more bits.

    Null, empty and blank texts have fingerprint zero and form one group. Texts are never
    truncated, tied bits are 0, and empty input produces empty output. Null and duplicate ids are
    handled as in ``deduplicate_by_id``. Other columns are ignored.
    """
    if not 0 <= max_distance <= 8 or max_bucket < 2**max_distance:
        raise ValueError(
            "need 0 <= max_distance <= 8 and max_bucket >= 2 ** max_distance"
        )
    ring = SegmentRing(max_distance)
    with small_batches(docs.sparkSession):
        doc_fingerprints = store(fingerprints(docs, shingle_words), "fingerprints")
    with scratch_tables(docs.sparkSession, "simhash") as stage:
        min_doc_id = F.min("doc_id").alias("node")
        size = F.count("*").alias("size")
        distinct_fingerprints = stage(
            doc_fingerprints.groupBy("fingerprint").agg(min_doc_id, size)
        )
        buckets = _bounded_buckets(
            distinct_fingerprints.drop("size"), ring, max_bucket, stage
        )
        sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
        edges = sorted_buckets.mapInArrow(
            ring.spanning_links, "node bigint, neighbour bigint"
        )
        labelled = distinct_fingerprints.join(
            connected_components(edges, stage), "node", "left"
        ).select(
            "fingerprint",
            "size",
            coalesce("component_id", "node").alias("component_id"),
        )
        components = store(labelled, "fingerprint-components")
    return skew_join_groups(doc_fingerprints, components, "fingerprint").drop("size")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash and return ``(doc_id, fingerprint)``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Words
    are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted,
    and a text shorter than ``shingle_words`` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shifted_words = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        digests = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            repeat(HASH_SEED),
        )
        return _majority_bits(np.fromiter(digests, np.uint64))

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            packed = b"".join(
                map(
                    compute_fingerprint,
                    batch["text"].cast(pa.large_binary()).to_pylist(),
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(packed, np.int64),
                }
            )
        release_memory()

    return select_deduplicated_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def _majority_bits(hashes: np.ndarray) -> bytes:
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


class SegmentRing:
    """Bit masks for a fingerprint's segments and the pigeonring chains starting at each one."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.n_segments = max_distance + 1
        bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        self._segments = np.array_split(bits, self.n_segments)
        masks = np.array([segment.sum() for segment in self._segments])
        # Row l - 1 holds the mask of the length-l chain for each starting segment.
        self._chains = np.cumsum(
            [np.roll(masks, -shift) for shift in range(self.n_segments)], axis=0
        )

    def key_masks(self) -> list[tuple[int, int]]:
        """Return ``(first segment, mask)`` pairs. Near-duplicates match under at least one mask."""
        masks = []
        for first in range(self.n_segments):
            second_segment = self._segments[(first + 1) % self.n_segments]
            for part in np.array_split(second_segment, _PARTS_OF_SECOND_SEGMENT):
                mask = self._chains[0, first] | (second_segment.sum() - part.sum())
                masks.append((first, int(mask.view(np.int64))))
        return list(dict.fromkeys(masks))

    def close_pairs(self, xor_bits: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains from ``first`` all meet their thresholds.

        The last chain covers the whole ring, so it checks the full Hamming distance.
        """
        candidates = np.arange(len(xor_bits))
        for length, chain_masks in enumerate(self._chains, start=1):
            distances = np.bitwise_count(
                xor_bits[candidates] & chain_masks[first[candidates]]
            )
            candidates = candidates[
                distances <= length * self.max_distance // self.n_segments
            ]
        return candidates

    def spanning_links(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting all near-duplicate pairs, at most one per node in each batch.

        Input rows must be sorted by bucket.
        """
        for batch in rebatch_by_key(batches, "bucket"):
            bucket = batch["bucket"].to_numpy()
            first = batch["first"].to_numpy()
            bits = batch["fingerprint"].to_numpy().view(np.uint64)
            nodes, row_to_node = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            rows = np.arange(len(batch))
            for offset in count(1):
                rows = rows[rows + offset < len(batch)]
                rows = rows[bucket[rows + offset] == bucket[rows]]
                if not len(rows):
                    break
                matched_rows = rows[
                    self.close_pairs(bits[rows] ^ bits[rows + offset], first[rows])
                ]
                _union_sets(
                    roots, row_to_node[matched_rows], row_to_node[matched_rows + offset]
                )
            has_parent = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[has_parent], "neighbour": nodes[roots[has_parent]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while not np.array_equal(roots[left], roots[right]):
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]


def _bounded_buckets(
    distinct_fingerprints: DataFrame, ring: SegmentRing, max_bucket: int, stage: Stage
) -> DataFrame:
    """Assign size-limited buckets and return ``(bucket, first, fingerprint, node)``.

    Every near-duplicate pair shares a bucket. An oversized bucket is split by dividing its unmasked
    bits into ``max_distance + 1`` parts, at least one of which must match for such a pair. The
    fingerprints are distinct, so splitting terminates within a few iterations.
    """
    keys = [
        struct(lit(first).alias("first"), lit(mask).cast("long").alias("mask"))
        for first, mask in ring.key_masks()
    ]
    bucket = xxhash64("first", "mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = distinct_fingerprints.select("*", inline(array(*keys)))
    completed = []
    while True:
        entries = entries.withColumn("bucket", bucket)
        bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized_buckets = stage(bucket_sizes.filter(col("size") > max_bucket))
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, completed, entries).drop("mask")
        flagged_entries = stage(skew_join_groups(entries, oversized_buckets, "bucket"))
        completed.append(flagged_entries.filter(isnull("size")).drop("size"))
        refined_mask = explode(_refine_masks(col("mask"), ring.n_segments))
        entries = (
            flagged_entries.filter(isnotnull("size"))
            .drop("size")
            .withColumn("mask", refined_mask)
        )


def _refine_masks(mask: Column, n_parts: int) -> Column:
    """Return ``n_parts`` masks, each extending ``mask`` by a disjoint subset of its unset bits."""
    all_bits = array(*(shiftleft(lit(1).cast("long"), shift) for shift in range(BITS)))
    unset_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(part: Column) -> Column:
        part_bits = F.filter(unset_bits, lambda _, index: index % n_parts == part)
        return aggregate(part_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_parts - 1)), extend_mask)
