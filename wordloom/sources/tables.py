"""Input tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "token_lines": "seq_id bigint, pos bigint, line string, written_at timestamp_ntz",
    "embedding_lines": "line_id bigint, line string",
    "embedding_updates": "update_id bigint, line string, issued_at timestamp_ntz",
    "vector_rows": "row_id bigint, vectors array<array<double>>",
    "prompts": "prompt_id bigint, prompt string, requested_at timestamp_ntz",
    "step_scores": "prompt_id bigint, step int, scores array<float>",
    "worker_reports": (
        "report_id bigint, run_id bigint, epoch bigint, iteration bigint, worker_no int,"
        " n_examples int, score double, learning_rate double, params_shape array<int>,"
        " reported_at timestamp_ntz"
    ),
    "worker_replicas": (
        "run_id bigint, iteration bigint, worker_no int, tensor string, row_no int, col_no int,"
        " weight float, adam_m float, adam_v float, n_examples int"
    ),
    "model_vocab": "token string, class_no bigint",
    "model_weights": (
        "model_name string, tensor string, row_no int, col_no int, weight double, adam_m double,"
        " adam_v double, adam_step bigint"
    ),
    "trunk_weights": "tensor string, row_no int, col_no int, weight double",
    "word_weights": (
        "word_id bigint, token string, group_no int, bias double, weights array<double>"
    ),
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(input_dir)


def create_small_table(
    spark: SparkSession, rows: list[tuple] | list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job summary, without Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    columns = {name: [record[name] for record in records] for name in struct_type.names}
    return spark.createDataFrame(
        pa.table(columns, to_arrow_schema(struct_type)), struct_type
    )
