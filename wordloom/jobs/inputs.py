"""Loaders that convert the input tables to the formats the operators expect."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordloom.model.feed import VectorFeed
from wordloom.model.full_vocabulary import FullVocabularyModel
from wordloom.model.parameters import Model
from wordloom.model.two_level import TwoLevelModel
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.prompts import distinct_prompts, prompt_tokens
from wordloom.plans.parallelism import run_concurrently
from wordloom.settings import WindowShape
from wordloom.sources.embedding_files import dedupe_embeddings
from wordloom.sources.model_store import ModelStore
from wordloom.sources.tables import read_table
from wordloom.sources.token_files import parse_token_lines

CURRENT, PREVIOUS = "current", "previous"


def load_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_token_lines(read_table(spark, data_dir, "token_lines"))


def load_deduped_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_embeddings(read_table(spark, data_dir, "embedding_lines"))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_lines(read_table(spark, data_dir, "embedding_lines"))


def load_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lexicon]:
    return load_corpus_lines(spark, data_dir), lexicon(spark, data_dir)


def prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_prompts(read_table(spark, data_dir, "prompts"))


def load_prompt_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prompt tokens, which the feed uses to pick the broadcast keys of a large lexicon."""
    return prompt_tokens(read_table(spark, data_dir, "prompts"))


def list_checkpoint_names(spark: SparkSession, data_dir: str) -> list[str]:
    names = read_table(spark, data_dir, "model_weights").select("model_name").distinct()
    return sorted(row.model_name for row in names.collect())


def load_checkpoint_weights(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    weights = read_table(spark, data_dir, "model_weights")
    return weights.filter(col("model_name") == name).drop("model_name")


def saved_model(spark: SparkSession, data_dir: str, name: str = CURRENT) -> Model:
    vocab = read_table(spark, data_dir, "model_vocab")
    return Model.from_tables(load_checkpoint_weights(spark, data_dir, name), vocab)


def load_two_level_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> TwoLevelModel:
    """Load the model ``train_full_vocabulary`` saved in ``model_dir``, or use the input tables."""
    if model_dir:
        return FullVocabularyModel.load(ModelStore(spark, model_dir))
    trunk, words = (
        read_table(spark, data_dir, f"{part}_weights") for part in ("trunk", "word")
    )
    return TwoLevelModel.from_tables(trunk, words)


def feed(
    spark: SparkSession,
    data_dir: str,
    usage: DataFrame | None = None,
    fill: bool = False,
) -> VectorFeed:
    return VectorFeed(lexicon(spark, data_dir), WindowShape.dim, usage, fill)


def load_feed_and_models(
    spark: SparkSession, data_dir: str, *names: str, usage: DataFrame | None = None
) -> list:
    """Return the lexicon's ``VectorFeed`` followed by each named checkpoint, loaded in parallel."""
    return run_concurrently(
        spark,
        partial(feed, spark, data_dir, usage),
        *(partial(saved_model, spark, data_dir, name) for name in names),
    )
