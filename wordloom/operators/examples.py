"""Generation and deterministic shuffling of next-token training examples."""

import math
from bisect import bisect_left, bisect_right
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    xxhash64,
)

from wordloom.functions.positions import checksum_contributions, encode_window
from wordloom.functions.vectors import array_literal
from wordloom.operators.blocks import build_windows, gather_blocks, assign_blocks
from wordloom.operators.coverage import example_starts
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.vocabulary import index_vocabulary
from wordloom.operators.windows import sum_of_shares
from wordloom.plans.joins import ROW_BYTES, can_broadcast
from wordloom.plans.lineage import checkpoint
from wordloom.plans.numbering import NumberedRows, number_rows
from wordloom.plans.parallelism import get_default_task_count
from wordloom.settings import Schedule, WindowShape

EXAMPLE_KEY = ("seq_id", "start_pos")

# Target about 400 MB of examples per sort task. Beyond the partition cap, tasks have to spill.
_EXAMPLES_PER_RANGE = 1 << 21
_MAX_RANGES = 1 << 18


def assign_example_blocks(lines: DataFrame, shape: WindowShape) -> DataFrame:
    """Assign lines to blocks that contain complete examples (a window plus the next line)."""
    return assign_blocks(lines.select("seq_id", "pos", "token"), shape.size + 1)


def build_examples(matched_blocks: DataFrame, shape: WindowShape) -> DataFrame:
    """Build examples from blocks of in-vocabulary lines that have a ``wide`` flag.

    The other columns become arrays of ``size + 1`` elements: the inputs and the last label.
    """
    windows = build_windows(matched_blocks, shape.size + 1, shape.step)
    return windows.filter(~array_contains(F.slice("wide", 1, shape.size), False)).drop(
        "wide"
    )


def build_example_tokens(
    lines: DataFrame, lexicon: Lexicon, shape: WindowShape = WindowShape()
) -> DataFrame:
    """Return each example as ``(seq_id, start_pos, tokens)``, with ``size + 1`` tokens."""
    width_lookup = lexicon.lookup(wide=col("width") >= shape.dim)
    matched_blocks = width_lookup.attach(
        assign_example_blocks(lines, shape), arrange=gather_blocks
    )
    return build_examples(matched_blocks, shape).withColumnRenamed("token", "tokens")


def build_next_token_examples(
    lines: DataFrame,
    lexicon: Lexicon,
    shape: WindowShape = WindowShape(),
    with_features: bool = True,
) -> DataFrame:
    """Build next-token examples for training a recurrent model.

    ``input_ids`` and ``label_ids`` are the ``index_vocabulary`` IDs of each slot's token and of the
    next token. ``features`` is the ``dim`` x ``size`` transpose of the encoded vectors, and
    ``features_checksum`` is its ``matrix_checksum``.
    """
    size, vector = shape.size, col("vector")
    lookup_cols = {
        "ids": col("token_id"),
        "wide": col("width") >= shape.dim,
        "shares": checksum_contributions(vector, shape, transposed=True),
    }
    output_cols = [
        F.slice("ids", 1, size).alias("input_ids"),
        F.slice("ids", 2, size).alias("label_ids"),
        sum_of_shares(col("shares"), size).alias("features_checksum"),
    ]
    if with_features:
        lookup_cols["vectors"] = F.slice(vector, 1, shape.dim)
        output_cols.append(
            encode_window("vectors", shape, transposed=True).alias("features")
        )

    indexed_lexicon = replace(lexicon, table=index_vocabulary(lexicon.table).rows)
    lookup = indexed_lexicon.lookup(size + with_features * shape.dim, **lookup_cols)
    matched_blocks = lookup.attach(
        assign_example_blocks(lines, shape), arrange=gather_blocks
    )
    return build_examples(matched_blocks.drop("token"), shape).select(
        "seq_id", "start_pos", *output_cols
    )


def random_key(seed: int, epoch: int = 0) -> Column:
    """Return a pseudo-random key determined only by the seed, epoch and corpus position."""
    return xxhash64(lit(seed), lit(epoch), "seq_id", "start_pos")


def shuffle_examples(
    examples: DataFrame, seed: int, epoch: int = 0, needed: slice = slice(None)
) -> NumberedRows:
    """Add ``example_no``, the row's index in a random order independent of the storage layout.

    ``examples`` should be materialized, as its two key columns are scanned for counts first. The
    random keys are uniform, so equal-width ranges are balanced and their boundaries need no
    sampling or checkpoint. Ranges outside ``needed`` are counted but not shuffled or returned.
    """
    n_examples = examples.count()
    sort_key = random_key(seed, epoch)
    n_ranges_by_size = min(math.ceil(n_examples / _EXAMPLES_PER_RANGE), _MAX_RANGES)
    n_ranges = max(get_default_task_count(examples.sparkSession), n_ranges_by_size)
    range_id = shiftright((shiftright(sort_key, 32) + 2**31) * n_ranges, 32).cast("int")
    counts = dict(examples.groupBy(range_id).count().collect())
    offsets = list(
        accumulate((counts.get(index, 0) for index in range(n_ranges)), initial=0)
    )
    start, stop, _ = needed.indices(n_examples)
    if (start, stop) != (0, n_examples):
        first_range = bisect_right(offsets, start) - 1
        last_range = bisect_left(offsets, stop) - 1
        examples = examples.filter(range_id.between(first_range, last_range))

    ordered = examples.repartitionById(n_ranges, range_id).sortWithinPartitions(
        sort_key, *EXAMPLE_KEY
    )
    # The lower 33 bits of this ID are the row index within the partition.
    local_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    example_no = array_literal(offsets, "array<bigint>")[range_id] + local_index
    return NumberedRows(ordered.withColumn("example_no", example_no), n_examples, 0)


def assign_examples_to_workers(
    examples: DataFrame, schedule: Schedule, epoch: int = 0, needed: slice = slice(None)
) -> NumberedRows:
    """Add ``example_no``, ``round_no`` and ``worker_no``, assigning batches round-robin.

    Examples outside ``needed`` may be omitted from the rows but are still included in the count.
    """
    if schedule.shuffle:
        numbered = shuffle_examples(examples, schedule.seed, epoch, needed)
    else:
        numbered = number_rows(examples.orderBy(*EXAMPLE_KEY), "example_no")
    n_workers = schedule.n_workers
    batch_no = expr(f"example_no div {schedule.batch_size}")
    assignment_cols = {
        "round_no": expr(f"example_no div {n_workers * schedule.examples_per_worker}"),
        "worker_no": (batch_no % n_workers).cast("int"),
    }
    return numbered._replace(rows=numbered.rows.withColumns(assignment_cols))


def sample_example_blocks(
    lines: DataFrame, lexicon: Lexicon, shape: WindowShape, size: int, seed: int = 0
) -> tuple[DataFrame, int]:
    """Sample ``size`` examples uniformly; return a block of lines for each and the population size.

    Sampling uses the examples' start positions, so the corpus is scanned but never shuffled. The
    lowest random keys are selected. To keep the sort small, a threshold first filters to about
    twice the sample size, and is raised if too few candidates pass.
    """
    starts = example_starts(lines, lexicon, shape)
    sort_key = random_key(seed)
    n_examples = starts.count()
    fraction = (2 * size + 64) / max(n_examples, 1)
    while fraction < 1:
        candidates = checkpoint(starts.filter(sort_key < int((fraction - 0.5) * 2**64)))
        if candidates.count() >= size:
            starts = candidates
            break
        fraction *= 2

    sampled = starts.orderBy(sort_key, "seq_id", "start_pos").limit(size)
    positions = explode(sequence("start_pos", col("start_pos") + shape.size))
    line_keys = sampled.select(
        "seq_id", col("start_pos").alias("block"), positions.alias("pos")
    )
    if can_broadcast(lines.sparkSession, size * (shape.size + 1) * ROW_BYTES):
        line_keys = broadcast(line_keys)
    return lines.join(line_keys, ["seq_id", "pos"]), n_examples
