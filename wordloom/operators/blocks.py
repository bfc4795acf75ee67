"""Split sequences into overlapping blocks, and blocks into sliding windows.

One sequence may hold most of the corpus, so grouping by ``seq_id`` alone would cause data skew. A
block covers ``BLOCK_SIZE`` positions plus the ``span - 1`` preceding lines. Every run of ``span``
lines therefore falls in exactly one block, and blocks are small and independent of each other.

Lines are shuffled once, by block. They are deduplicated map-side before the shuffle, and vectors
are attached after it. For a large corpus, blocks are repartitioned into smaller tasks before the
vectors are attached.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from wordloom.plans.parallelism import repartition_if_small, estimate_task_count

_BLOCK_BITS = 10
BLOCK_SIZE = 1 << _BLOCK_BITS
BLOCK_KEY = ("seq_id", "block")

# A stored line takes about ten bytes, but on the order of a hundred with its window data attached.
_STORED_BYTES_PER_TASK = 6 << 20


def assign_blocks(lines: DataFrame, span: int) -> DataFrame:
    """Replicate each row of a batch or streaming DataFrame for every ``block`` that includes it."""
    pos = col("pos")
    home_block = shiftright(pos, _BLOCK_BITS)
    n_extra_blocks = shiftright(
        pos.bitwiseAND(BLOCK_SIZE - 1) + (span - 1), _BLOCK_BITS
    )
    return lines.withColumn(
        "block", explode(sequence(home_block, home_block + n_extra_blocks))
    )


def is_in_home_block() -> Column:
    """Check whether a row from ``assign_blocks`` is in its block's own range, not the overlap."""
    return shiftright("pos", _BLOCK_BITS) == col("block")


def gather_blocks(blocked: DataFrame, for_heavy_work: bool = False) -> DataFrame:
    """Co-locate the rows of each block in one partition and deduplicate them."""
    grouped = _collect_block_lines(blocked, collect_set)
    # With the same key order, Spark would skip the repartition and coalesce partitions by size.
    keys = reversed(BLOCK_KEY)
    n_tasks = estimate_task_count(blocked, _STORED_BYTES_PER_TASK)
    n_cores = blocked.sparkSession.sparkContext.defaultParallelism
    if n_tasks > n_cores:
        if for_heavy_work:
            # These tasks are long and uniform, so a partial last wave would leave most cores idle.
            n_tasks += -n_tasks % n_cores
        grouped = grouped.repartition(n_tasks, *keys)
    elif for_heavy_work:
        grouped = repartition_if_small(grouped, *keys)
    return grouped.select(*BLOCK_KEY, inline("lines"))


def build_windows(
    blocked: DataFrame, span: int, stride: int = 1, deduplicate: bool = False
) -> DataFrame:
    """Return one row per run of ``span`` consecutive positions starting at a multiple of ``stride``.

    The result has ``seq_id``, ``start_pos``, and each payload column of ``blocked`` as an array
    with one element per line. Set ``deduplicate`` if the rows did not go through ``gather_blocks``.
    """
    payload_cols = [name for name in blocked.columns if name not in (*BLOCK_KEY, "pos")]
    grouped = _collect_block_lines(
        blocked, collect_set if deduplicate else collect_list
    )
    block_arrays = grouped.withColumn("lines", sort_array("lines")).select(
        "seq_id", *(col("lines")[name].alias(name) for name in ("pos", *payload_cols))
    )
    index = col("index")
    start_pos = col("start_pos")
    window_starts = block_arrays.select(
        "*", posexplode("pos").alias("index", "start_pos")
    ).filter(
        (get("pos", index + (span - 1)) - start_pos == span - 1)
        & (start_pos % stride == 0)
    )
    # Slicing inside a generator keeps it in this codegen stage. A plain projection could be
    # collapsed into a caller's higher-order function, making every window carry its whole block.
    slices = struct(
        *(F.slice(name, index + 1, span).alias(name) for name in payload_cols)
    )
    return window_starts.select("seq_id", "start_pos", inline(array(slices)))


def _collect_block_lines(
    blocked: DataFrame, collect_fn: Callable[[Column], Column]
) -> DataFrame:
    payload_cols = [name for name in blocked.columns if name not in (*BLOCK_KEY, "pos")]
    return blocked.groupBy(*BLOCK_KEY).agg(
        collect_fn(struct("pos", *payload_cols)).alias("lines")
    )
