"""Upserts of embedding updates into a stored table, and detection of the affected windows.

For each key, the valid update with the latest ``issued_at`` wins, with ties broken by the highest
``update_id``. The result is independent of update order, batching and duplicates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from wordloom.functions.positions import pack_checksum_contributions, unpack_share
from wordloom.operators.blocks import (
    BLOCK_KEY,
    build_windows,
    gather_blocks,
    assign_blocks,
)
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.windows import sum_of_shares
from wordloom.plans.joins import ROW_BYTES, can_broadcast
from wordloom.plans.lineage import checkpoint
from wordloom.plans.parallelism import run_concurrently
from wordloom.settings import WindowShape
from wordloom.sources.embedding_files import find_invalid_lines, parse_valid_lines
from wordloom.sources.versions import VersionedFolder


def _recency_key() -> Column:
    return struct("issued_at", "update_id")


def latest_vector_agg() -> Column:
    """Aggregate to a key's latest row, as ``newest``; rows without update metadata rank oldest."""
    return max_by(struct("vector", "update_id", "issued_at"), _recency_key()).alias(
        "newest"
    )


def with_null_update_metadata(embeddings: DataFrame) -> DataFrame:
    """Return ``(token, vector)`` with null ``update_id`` and ``issued_at`` for an initial load."""
    return embeddings.select(
        "token",
        "vector",
        lit(None).cast("bigint").alias("update_id"),
        lit(None).cast("timestamp_ntz").alias("issued_at"),
    )


def apply_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a ``(token, vector, update_id, issued_at)`` table.

    The result can be passed back in as ``table``. Its additional ``replaced`` column holds the
    initially loaded vector for keys that have since been updated.
    """
    combined = table.unionByName(parse_valid_lines(updates), allowMissingColumns=True)
    initial_vector = when(isnull("update_id"), col("vector"))
    if "replaced" in table.columns:
        initial_vector = initial_vector.otherwise(col("replaced"))
    merged = combined.groupBy("token").agg(
        latest_vector_agg(), F.max(initial_vector).alias("loaded")
    )
    replaced = when(isnotnull("newest.update_id"), col("loaded"))
    return merged.select("token", "newest.*", replaced.alias("replaced"))


class EmbeddingTable:
    """A stored embedding table. Each merge becomes visible to readers atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return bool(self._folder.versions())

    def create(self, embeddings: DataFrame) -> None:
        """Create or replace the table from ``(token, vector)`` rows."""
        initial = with_null_update_metadata(embeddings).withColumn(
            "replaced", lit(None).cast("array<double>")
        )
        with self._folder.publish() as version:
            initial.write.parquet(f"{version}/vectors")

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``(update_id, line, issued_at)`` rows, quarantining the invalid ones."""
        merged = apply_updates(self._part("vectors"), updates)
        with self._folder.publish() as version:
            run_concurrently(
                self._folder.spark,
                lambda: merged.write.parquet(f"{version}/vectors"),
                lambda: find_invalid_lines(updates)
                .distinct()
                .write.parquet(f"{version}/quarantine"),
            )

    def read(self) -> DataFrame:
        """Return ``(token, vector, update_id, action)``; action is relative to the initial load."""
        action = (
            when(isnull("update_id"), "kept")
            .when(isnull("replaced"), "inserted")
            .when(col("replaced") == col("vector"), "unchanged")
            .otherwise("updated")
        )
        return self._part("vectors").select(
            "token", "vector", "update_id", action.alias("action")
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid lines from the last merge, with their rejection reasons."""
        return self._part("quarantine")

    def _part(self, name: str) -> DataFrame:
        return self._folder.spark.read.parquet(f"{self._folder.current().path}/{name}")


def find_affected_windows(
    lines: DataFrame,
    embeddings: DataFrame,
    updates: DataFrame,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Return the complete windows added or changed by ``updates``, with old and new checksums."""
    merged = apply_updates(with_null_update_metadata(embeddings), updates)
    initial_vector = when(isnull("update_id"), col("vector")).otherwise(col("replaced"))
    old_vector = F.slice(initial_vector, 1, shape.dim)
    new_vector = F.slice("vector", 1, shape.dim)
    lexicon = Lexicon.of(
        merged.select(
            "token",
            new_vector.alias("vector"),
            (~new_vector.eqNullSafe(old_vector)).alias("touched"),
            when(
                old_vector.isNotNull(), pack_checksum_contributions(old_vector, shape)
            ).alias("old"),
        )
    )
    block_lines = _filter_affected_blocks(assign_blocks(lines, shape.size), lexicon)
    lookup_cols = {
        "touched": col("touched"),
        "old": col("old"),
        "new": pack_checksum_contributions(col("vector"), shape),
    }
    lookup = lexicon.lookup(2 * shape.size, **lookup_cols)
    matched_blocks = lookup.attach(block_lines, arrange=gather_blocks).drop("token")
    windows = build_windows(matched_blocks, shape.size, shape.step).filter(
        array_contains("touched", True)
    )
    is_added = F.exists("old", isnull)
    checksum = partial(
        sum_of_shares, size=shape.size, share_at=partial(unpack_share, shape=shape)
    )
    return windows.select(
        "seq_id",
        "start_pos",
        when(is_added, "added").otherwise("changed").alias("change"),
        when(~is_added, checksum(col("old"))).alias("old_checksum"),
        checksum(col("new")).alias("new_checksum"),
    )


def _filter_affected_blocks(block_lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep only blocks containing a changed key, to reduce the shuffle for small updates.

    All blocks are kept if there are too many changed keys or affected blocks to broadcast.
    """
    spark = block_lines.sparkSession
    changed_keys = lexicon.table.filter("touched").select("token")
    key_bytes = changed_keys.agg(F.sum(2 * octet_length("token") + ROW_BYTES)).first()[
        0
    ]
    if not can_broadcast(spark, key_bytes or 0):
        return block_lines
    affected_lines = block_lines.join(broadcast(changed_keys), "token", "left_semi")
    affected_blocks = checkpoint(affected_lines.select(*BLOCK_KEY).distinct())
    if not can_broadcast(spark, affected_blocks.count() * ROW_BYTES):
        return block_lines
    return block_lines.join(broadcast(affected_blocks), list(BLOCK_KEY), "left_semi")
