"""Input deduplication and text normalization shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from wordloom.plans.parallelism import repartition_if_small

# Text processing is CPU-heavy, so even this little input per core is worth a shuffle to use all
# cores.
_TEXT_BYTES_PER_CORE = 4 << 20


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null id, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. Among rows with the same
    id, the one with the greatest ``content`` is kept, and the other columns break ties. Only the
    ids are shuffled unless there are duplicates.
    """
    valid_df = df.filter(col(id_column).isNotNull())
    if valid_df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return valid_df
    row = col("row")
    max_row = max_by(row, struct(row[content], to_json(row)))
    by_id = valid_df.select(struct("*").alias("row")).groupBy(row[id_column])
    return by_id.agg(max_row.alias("winner")).select("winner.*")


def as_text(value: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(value), lit(""))


def select_deduplicated_texts(
    df: DataFrame, *extra_columns: str, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Select the id as a long, ``content`` as text and ``extra_columns``, deduplicated by id."""
    projected = df.select(col(id_column).cast("bigint"), content, *extra_columns)
    deduped = deduplicate_by_id(projected, id_column, content)
    repartitioned = repartition_if_small(
        deduped, id_column, bytes_per_core=_TEXT_BYTES_PER_CORE
    )
    return repartitioned.withColumn(content, as_text(content))
