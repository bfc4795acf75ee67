"""Versioned outputs with atomic overwrites and appends.

Overwriting a directory in place deletes the old data before the new data exists. Instead, each
write goes to a new subdirectory and is committed by creating an empty marker file::

    table/v000000000003-9f1c0a7b/            data
    table/_committed/v000000000003-9f1c0a7b  commit marker

Partial writes are never visible to readers. No directories are renamed, so this also holds on
object stores. Concurrent writers to the same directory are not supported.

Superseded versions are deleted only if the current run wrote them. Pre-existing data is never
deleted, because the library cannot know who owns it or is still reading it.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.storage import HadoopPath

# Paths of the versions created by this process. Each ends in a random ID.
_created_in_this_run: set[str] = set()


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """A directory of numbered versions.

    If ``keep`` is set, each commit calls ``retire`` on all but the latest ``keep`` versions.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self._keep = keep

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = HadoopPath(self.spark, f"{self.path}/_committed").names()
        return [
            Version(int(name[1:].split("-")[0]), f"{self.path}/{name}")
            for name in names
        ]

    def has(self, number: int) -> bool:
        return HadoopPath(
            self.spark, f"{self.path}/_committed/v{number:012d}-*"
        ).matches_anything()

    def current(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been saved at {self.path}")
        return versions[-1]

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        if number is None:
            number = (
                max((version.number for version in self.versions()), default=-1) + 1
            )
        name = f"v{number:012d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        HadoopPath(self.spark, f"{self.path}/_committed/{name}").write_text("")
        _created_in_this_run.add(f"{self.path}/{name}")
        if self._keep:
            self.retire(self.versions()[: -self._keep])

    def retire(self, versions: Iterable[Version]) -> None:
        """Delete any of ``versions`` written by this run, removing each commit marker first."""
        for path in _created_in_this_run.intersection(
            version.path for version in versions
        ):
            HadoopPath(
                self.spark, f"{self.path}/_committed/{path.rpartition('/')[2]}"
            ).remove()
            HadoopPath(self.spark, path).remove()
            _created_in_this_run.discard(path)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the latest version's path, or ``path`` itself if it is not a versioned directory."""
    versions = (
        HadoopPath(spark, path).is_folder() and VersionedFolder(spark, path).versions()
    )
    return versions[-1].path if versions else path


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    options: dict | None = None,
) -> DataFrame:
    """Atomically replace the Parquet table at ``path`` with ``df`` and return the stored table.

    ``options`` are passed to the DataFrame writer.
    """
    spark = df.sparkSession
    with VersionedFolder(spark, path).publish() as version_path:
        df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            version_path
        )
    return spark.read.schema(df.schema).parquet(version_path).select(*df.columns)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table version written by ``replace_table``."""
    return spark.read.parquet(VersionedFolder(spark, path).current().path)


class BatchTable:
    """An append-only Parquet table of consecutively numbered batches. Replays are idempotent.

    Every ``compact_every``-th batch compacts the batches since the previous compaction, with higher
    tiers at the square and cube of that interval. Each row is therefore rewritten at most three
    times, and a year of one-minute batches occupies fewer than 200 directories.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        self.folder = VersionedFolder(spark, path, keep=None)
        self._compact_every = compact_every

    def add(self, df: DataFrame, batch_id: int) -> None:
        if self.folder.has(batch_id):
            return
        if (first_id := self._first_covered(batch_id)) < batch_id:
            live_versions = self._live_versions()
            # Versions superseded by the last compaction were kept until now for in-flight readers.
            self.folder.retire(set(self.folder.versions()) - set(live_versions))
            if to_compact := [
                version for version in live_versions if version.number >= first_id
            ]:
                df = df.unionByName(self._read(to_compact))
        with self.folder.publish(batch_id) as version_path:
            self._merged(df).write.parquet(version_path)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table, applying ``prefilter`` to the stored rows before merging."""
        return self._merged(prefilter(self._read(self._live_versions())))

    def _first_covered(self, batch_id: int) -> int:
        """Return the ID of the oldest batch included in the version for ``batch_id``."""
        spans = (self._compact_every**level for level in range(4))
        return batch_id + 1 - max(span for span in spans if (batch_id + 1) % span == 0)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _live_versions(self) -> list[Version]:
        live_versions = []
        for version in reversed(self.folder.versions()):
            if not live_versions or version.number < self._first_covered(
                live_versions[-1].number
            ):
                live_versions.append(version)
        return live_versions

    def _read(self, versions: list[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"no batch has been added to {self.folder.path}")
        return self.folder.spark.read.parquet(*(version.path for version in versions))


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, upserted by consecutively numbered batches.

    ``merge_fn`` must reduce any number of rows per key to one, regardless of how they are batched.
    Each batch stores only the keys it updates, so its write cost is independent of table size.
    Every ``compact_every``-th batch writes the full merged table, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, compact_every)
        self._merge = merge_fn

    def _first_covered(self, batch_id: int) -> int:
        return batch_id if batch_id % self._compact_every else 0

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df)
