"""Statistics of the encoded vectors of all complete windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, sqrt

from wordloom.functions.positions import slot_encodings
from wordloom.functions.vectors import array_literal
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.windows import complete_windows
from wordloom.settings import WindowShape


def compute_feature_stats(
    lines: DataFrame, lexicon: Lexicon, shape: WindowShape = WindowShape()
) -> DataFrame:
    """Compute count, mean, population stddev, min, max and positional encoding per ``(slot, dim)``.

    A value depends only on its token and slot, so windows are aggregated to a count per token and
    slot, which is used to weight each vector. The standard deviation uses a two-pass algorithm,
    which, unlike a sum of squares, is numerically stable for large values.
    """
    windows = complete_windows(lines, lexicon, shape)
    slots = windows.select(posexplode("tokens").alias("slot", "token"))
    slot_counts = slots.groupBy("token", "slot").count()
    weighted = lexicon.lookup(shape.dim, vector=F.slice("vector", 1, shape.dim)).attach(
        slot_counts
    )
    values = weighted.select(
        "slot", "count", posexplode("vector").alias("dim", "value")
    )

    count = col("count")
    value = col("value")
    mean = col("mean")
    deviation = value - mean
    means = values.groupBy("slot", "dim").agg(
        (F.sum(count * value) / F.sum(count)).alias("mean")
    )
    encoding = array_literal(slot_encodings(shape), "array<array<double>>")[
        col("slot")
    ][col("dim")]
    return (
        # Safe to broadcast: there are only size x dim means, regardless of corpus size.
        values.join(broadcast(means), ["slot", "dim"])
        .groupBy("slot", "dim", "mean")
        .agg(
            F.sum(count).alias("n_values"),
            (mean + encoding).alias("mean_value"),
            sqrt(F.sum(count * deviation * deviation) / F.sum(count)).alias(
                "stddev_value"
            ),
            (F.min(value) + encoding).alias("min_value"),
            (F.max(value) + encoding).alias("max_value"),
            encoding.alias("position_value"),
        )
        .drop("mean")
    )
