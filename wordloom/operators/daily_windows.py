"""A persisted table of complete windows, built incrementally from daily batches of token lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    array_max,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    lag,
    lead,
    lit,
    pmod,
    to_date,
    zeroifnull,
)

from wordloom.functions.text import extract_token
from wordloom.operators.bitmaps import WORD_BITS, position_bitmaps, word_of
from wordloom.operators.blocks import BLOCK_KEY, gather_blocks, assign_blocks
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.windows import embed_blocks, window_parts
from wordloom.plans.joins import LookupTable
from wordloom.plans.lineage import checkpoint, scratch_folder
from wordloom.plans.parallelism import run_concurrently
from wordloom.settings import WindowShape
from wordloom.sources.versions import VersionedFolder

_BLOCKED_SCHEMA = "seq_id bigint, block bigint, pos bigint, token string, day date"
_SEEN_SCHEMA = "day date, seq_id bigint, word_no bigint, present bigint"
_WINDOW_SCHEMA = "seq_id bigint, start_pos bigint, added_on date, tokens array<string>, checksum double"


class DailyWindows:
    """Append the windows completed by each day's lines, including those started on earlier days.

    Each day also stores its *edges*: boundary lines less than a window length from a position
    missing from that day. Only these can share a window with a later line, so later days read the
    edges instead of rescanning the corpus. Each commit is atomic and immutable.

    A bitmap with one bit per line distinguishes late-arriving lines from duplicates. Lines that
    arrive after their day was committed are committed as an additional batch for that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shape: WindowShape = WindowShape(),
        with_vectors: bool = False,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path, keep=None)
        self._shape = shape
        self._with_vectors = with_vectors

    def days(self) -> list[date]:
        """Return the committed days, oldest first."""
        return sorted(
            {date.fromordinal(version.number) for version in self._folder.versions()}
        )

    def catch_up(self, token_lines: DataFrame, lexicon: Lexicon) -> list[date]:
        """Ingest unprocessed ``token_lines``, oldest day first, and return the days processed."""
        day = to_date("written_at").alias("day")
        lines = token_lines.select(
            "seq_id", "pos", extract_token(col("line")).alias("token"), day
        )
        blocks = self._mark_edges(
            gather_blocks(assign_blocks(self._unseen(lines), self._shape.size))
        )
        with scratch_folder(self._spark, "days") as staging_path:
            # Partition the backlog by day in one pass, so that each day reads only its own lines.
            parts_lookup, _ = run_concurrently(
                self._spark,
                window_parts(lexicon, self._shape, self._with_vectors).for_batches,
                lambda: blocks.write.partitionBy("day").parquet(staging_path),
            )
            staged = self._spark.read.schema(blocks.schema).parquet(staging_path)
            pending_days = sorted(
                row.day for row in staged.select("day").distinct().collect()
            )
            for batch_date in pending_days:
                self._add_day(
                    batch_date, staged.filter(col("day") == batch_date), parts_lookup
                )
        return pending_days

    def read(self) -> DataFrame:
        """Read ``(seq_id, start_pos, added_on, tokens, checksum)``, plus ``vectors`` if enabled."""
        vectors_field = ", vectors array<array<double>>" if self._with_vectors else ""
        return self._read("windows", _WINDOW_SCHEMA + vectors_field)

    def _unseen(self, lines: DataFrame) -> DataFrame:
        """Return the lines no batch has processed. For committed days, only bitmaps are compared."""
        if not (committed_days := self.days()):
            return lines
        join_keys = ["day", "seq_id", "word_no"]
        is_committed = col("day").isin(committed_days)
        seen = (
            self._read("seen", _SEEN_SCHEMA)
            .groupBy(join_keys)
            .agg(bit_or("present").alias("seen"))
        )
        joined = position_bitmaps(lines.filter(is_committed), "day").join(
            seen, join_keys, "left"
        )
        unseen_bits = col("present").bitwiseAND(bitwise_not(zeroifnull("seen")))
        late_bitmaps = checkpoint(
            joined.select(*join_keys, unseen_bits.alias("late")).filter("late != 0")
        )
        late_days = [row.day for row in late_bitmaps.select("day").distinct().collect()]
        candidates = lines.filter(col("day").isin(late_days)).withColumn(
            "word_no", word_of("pos")
        )
        is_late = bit_get("late", pmod("pos", lit(WORD_BITS)).cast("int")) == 1
        late_lines = candidates.join(late_bitmaps, join_keys).filter(is_late)
        return lines.filter(~is_committed).union(late_lines.select(lines.columns))

    def _mark_edges(self, blocks: DataFrame) -> DataFrame:
        offset, pos = self._shape.size - 1, col("pos")
        window_spec = Window.partitionBy(*BLOCK_KEY, "day").orderBy("pos")
        pos_range = lead(pos, offset).over(window_spec) - lag(pos, offset).over(
            window_spec
        )
        return blocks.withColumn("is_edge", ~pos_range.eqNullSafe(2 * offset))

    def _add_day(
        self, batch_date: date, blocks: DataFrame, parts_lookup: LookupTable
    ) -> None:
        edges = blocks.filter("is_edge").drop("is_edge")
        prior_edges = self._read("edges", _BLOCKED_SCHEMA).join(
            edges, list(BLOCK_KEY), "left_semi"
        )
        new_lines = blocks.drop("is_edge").withColumn("is_new", lit(True))
        lines = new_lines.unionByName(prior_edges.withColumn("is_new", lit(False)))
        windows = embed_blocks(lines, parts_lookup, self._shape)
        new_windows = windows.filter(array_contains("is_new", True)).drop("is_new")
        dated_windows = new_windows.withColumn("added_on", array_max("day")).drop("day")
        seen = position_bitmaps(blocks, "day").drop("n_rows")
        with self._folder.publish(batch_date.toordinal()) as version_path:
            run_concurrently(
                self._spark,
                lambda: dated_windows.write.parquet(f"{version_path}/windows"),
                lambda: edges.write.parquet(f"{version_path}/edges"),
                lambda: seen.write.parquet(f"{version_path}/seen"),
            )

    def _read(self, dataset: str, schema: str) -> DataFrame:
        paths = [f"{version.path}/{dataset}" for version in self._folder.versions()]
        return self._spark.read.schema(schema).parquet(*paths)
