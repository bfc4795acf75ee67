"""Distribute token embeddings to the Spark tasks that run the network."""

from collections.abc import Callable
from copy import copy
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from wordloom.functions.positions import slot_encodings
from wordloom.model.network import NO_LABEL
from wordloom.operators.blocks import gather_blocks
from wordloom.operators.examples import build_examples, assign_example_blocks
from wordloom.operators.lexicon import Lexicon
from wordloom.plans.joins import (
    LookupTable,
    compute_broadcast_budgets,
    broadcast_limit,
    can_broadcast,
)
from wordloom.plans.lineage import checkpoint
from wordloom.settings import WindowShape

_NOT_SHARED = -1


class VectorReader(NamedTuple):
    """Executor-side reader for a ``VectorFeed``."""

    shared: Broadcast
    encodings: np.ndarray

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's embedding matrix and each token's row index into it."""
        key_ids, matrix = self.shared.value
        ids = batch["ids"].flatten().to_numpy()
        is_broadcast = ids != _NOT_SHARED
        row_indices = np.empty(len(ids), np.int64)
        unique_ids, row_indices[is_broadcast] = np.unique(
            ids[is_broadcast], return_inverse=True
        )
        vectors = matrix[np.searchsorted(key_ids, unique_ids)]
        if not is_broadcast.all():
            inline = (
                batch["own_vectors"]
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, matrix.shape[1])
            )
            row_indices[~is_broadcast] = len(unique_ids) + np.arange(len(inline))
            vectors = np.concatenate([vectors, inline])
        return vectors, row_indices

    def read_examples(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matrix from ``read``, plus row indices and labels shaped (slots, examples)."""
        vectors, row_indices = self.read(batch)
        labels = batch["labels"].flatten().to_numpy()
        window_size = len(self.encodings)
        return (
            vectors,
            row_indices.reshape(-1, window_size).T,
            labels.reshape(-1, window_size).T,
        )

    def encode(self, vectors: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Add positional encodings to build the network inputs, shaped (slots, examples, dim)."""
        return vectors[row_indices] + self.encodings[:, None, :]


class VectorFeed:
    """Replaces tokens with ``ids`` into a broadcast embedding matrix to avoid shuffling vectors.

    A lexicon that exceeds the broadcast limit is split. Keys that are frequent in ``corpus``, a
    DataFrame with a ``token`` column, are broadcast, since a few of them cover most of any text.
    Vectors for rare keys are stored inline, in an ``own_vectors`` column.

    With ``fill``, the most frequent keys are broadcast up to the limit. This helps in training,
    which shuffles and stores every example along with a copy of each inline vector it uses.
    """

    def __init__(
        self,
        lexicon: Lexicon,
        dim: int,
        corpus: DataFrame | None = None,
        fill: bool = False,
    ):
        spark = lexicon.table.sparkSession
        bytes_per_key = 8 * (dim + 1)
        self._dim = dim
        self._all_shared = can_broadcast(spark, lexicon.max_keys * bytes_per_key)

        table = lexicon.table
        is_broadcast = lit(self._all_shared)
        if not self._all_shared and corpus is not None and fill:
            frequent_tokens = _most_frequent_tokens(
                corpus, broadcast_limit(spark) // bytes_per_key
            )
            table = table.join(
                frequent_tokens.withColumn("is_common", lit(True)), "token", "left"
            )
            is_broadcast = col("is_common")
        elif not self._all_shared and corpus is not None:
            table = table.join(
                compute_broadcast_budgets(corpus, "token"), "token", "left"
            )
            is_broadcast = col("budget") >= bytes_per_key
        key_id = when(is_broadcast & self._is_wide(), monotonically_increasing_id())
        table = checkpoint(
            table.select("token", "vector", "width", key_id.alias("key_id"))
        )
        self.lexicon = replace(lexicon, table=table)

        broadcast_rows = table.filter(isnotnull("key_id")).select(
            "key_id", F.slice("vector", 1, dim)
        )
        key_ids, vectors = broadcast_rows.toArrow().sort_by("key_id").columns
        matrix = vectors.combine_chunks().flatten().to_numpy().reshape(-1, dim)
        self._shared = spark.sparkContext.broadcast((key_ids.to_numpy(), matrix))
        self.n_shared = len(key_ids)

    def primed(self, corpus: DataFrame) -> "VectorFeed":
        """Return this feed, or rebuild it from ``corpus`` if it has no broadcast keys yet.

        A stream has no token frequencies up front, so it initializes its feed from the first batch.
        """
        if self._all_shared or self.n_shared:
            return self
        return VectorFeed(self.lexicon, self._dim, corpus)

    def narrowed(self, df: DataFrame) -> "VectorFeed":
        """Return a feed pruned to the tokens in a small ``df``, to avoid shuffling the lexicon."""
        distinct_tokens = LookupTable.measured(df.select("token").distinct(), "token")
        if not can_broadcast(df.sparkSession, distinct_tokens.max_bytes):
            return self
        table = self.lexicon.table.join(
            broadcast(distinct_tokens.table), "token", "left_semi"
        )
        pruned_feed = copy(self)
        pruned_feed.lexicon = Lexicon.of(table)
        return pruned_feed

    @property
    def columns(self) -> list[str]:
        """Names of the columns that represent the embeddings."""
        return list(self._inputs())

    def reader(self, shape: WindowShape) -> VectorReader:
        return VectorReader(self._shared, np.array(slot_encodings(shape)))

    def attach_wide(
        self, df: DataFrame, arrange: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Add feed columns to ``arrange(df)``, keeping only tokens with vector width >= ``dim``."""
        filtered_lexicon = replace(
            self.lexicon, table=self.lexicon.table.filter(self._is_wide())
        )
        lookup = filtered_lexicon.lookup(self._values_per_key(), **self._inputs())
        return lookup._replace(is_checkpointed=True).attach(df, arrange=arrange)

    def examples(
        self, tokens: DataFrame, labels: DataFrame, shape: WindowShape
    ) -> DataFrame:
        """Build all examples, with ``seq_id``, ``start_pos``, ``labels`` and the feed columns.

        ``labels`` maps each class ``token`` to its ``label``; other tokens get ``NO_LABEL``.
        """
        return self.examples_of_blocks(
            assign_example_blocks(tokens, shape), labels, shape
        )

    def examples_of_blocks(
        self, block_tokens: DataFrame, labels: DataFrame, shape: WindowShape
    ) -> DataFrame:
        """Build ``examples`` from tokens with a ``block`` column. Extra columns become arrays."""
        table = self.lexicon.table.join(
            labels.select("token", "label"), "token", "left"
        )
        lookup_columns = {
            "wide": self._is_wide(),
            "labels": coalesce("label", lit(NO_LABEL)),
        }
        labelled_lexicon = replace(self.lexicon, table=table)
        lookup = labelled_lexicon.lookup(
            self._values_per_key(), **lookup_columns, **self._inputs()
        )
        matched = lookup.attach(
            block_tokens, arrange=partial(gather_blocks, for_heavy_work=True)
        )
        inputs = {name: F.slice(name, 1, shape.size) for name in self.columns}
        examples = build_examples(matched.drop("token"), shape)
        return examples.withColumns(
            inputs | {"labels": F.slice("labels", 2, shape.size)}
        )

    def _is_wide(self) -> Column:
        return col("width") >= self._dim

    def _values_per_key(self) -> int:
        return 0 if self._all_shared else self._dim

    def _inputs(self) -> dict[str, Column]:
        ids = {"ids": coalesce("key_id", lit(_NOT_SHARED))}
        if self._all_shared:
            return ids
        return ids | {
            "own_vectors": when(isnull("key_id"), F.slice("vector", 1, self._dim))
        }


def _most_frequent_tokens(corpus: DataFrame, n_keys: int) -> DataFrame:
    """Return up to ``n_keys`` most frequent tokens. Ties are included or excluded together."""
    counts = checkpoint(corpus.groupBy("token").agg(count("*").alias("n_uses")))
    # Safe to collect: n token occurrences produce fewer than sqrt(2n) distinct frequencies.
    for frequency, n_tokens in sorted(
        counts.groupBy("n_uses").count().collect(), reverse=True
    ):
        n_keys -= n_tokens
        if n_keys < 0:
            return counts.filter(col("n_uses") > frequency).select("token")
    return counts.select("token")
