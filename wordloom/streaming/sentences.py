"""Generate completions for a stream of ``prompts``."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.model.generation import Generator
from wordloom.operators.prompts import distinct_prompts
from wordloom.settings import Decoding
from wordloom.sources.versions import BatchTable
from wordloom.streaming.job import StreamJob


class SentenceStream(StreamJob):
    """Deduplicates prompts by ID, then generates and stores one completion for each."""

    source_table = "prompts"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        generator: Generator,
        decoding: Decoding = Decoding(),
    ):
        super().__init__(spark, output_dir)
        self._generator = generator
        self._decoding = decoding
        self._table = BatchTable(spark, f"{output_dir}/sentences")

    def track(self, rows: DataFrame) -> DataFrame:
        return distinct_prompts(rows)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sentences = self._generator.generate_sentences(batch_df, self._decoding)
        self._table.add(sentences.drop("prompt", "log_prob"), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
