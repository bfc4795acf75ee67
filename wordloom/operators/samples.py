"""Sample extraction from rows that already hold vectors. Operations are row-wise (no shuffle)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    forall,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from wordloom.functions.vectors import has_width
from wordloom.settings import WindowShape


def filter_by_width(df: DataFrame, dim: int, check: str = "all") -> DataFrame:
    """Keep non-empty rows whose ``vectors`` have width ``dim``, checking "all" or the "first"."""
    if check not in ("all", "first"):
        raise ValueError('check must be "all" or "first"')
    width_matches = has_width(get("vectors", 0), dim)
    if check == "all":
        width_matches &= forall("vectors", lambda vector: has_width(vector, dim))
    return df.filter(width_matches)


def slice_windows(df: DataFrame, shape: WindowShape = WindowShape()) -> DataFrame:
    """Explode each row into windows of ``size`` consecutive ``vectors``, with a ``start_pos``."""
    last_start = size("vectors") - shape.size
    samples = transform(
        sequence(lit(0), last_start, lit(shape.step)),
        lambda start: struct(
            start.alias("start_pos"),
            F.slice("vectors", start + 1, shape.size).alias("vectors"),
        ),
    )
    other_cols = [name for name in df.columns if name != "vectors"]
    return df.filter(last_start >= 0).select(*other_cols, inline(samples))
