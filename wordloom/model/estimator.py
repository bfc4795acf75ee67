"""A ``pyspark.ml`` estimator and model for training and text generation."""

from pyspark import ml
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from wordloom.model.feed import VectorFeed
from wordloom.model.generation import Generator
from wordloom.model.parameters import Model
from wordloom.model.persistence import restore, save_model
from wordloom.model.training import train_model, training_examples
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.vocabulary import most_frequent_classes
from wordloom.settings import HIDDEN_UNITS, Decoding, Schedule, WindowShape
from wordloom.sources.model_store import ModelStore
from wordloom.sources.versions import VersionedFolder


class NextWordEstimator(ml.Estimator):
    """Fits a model on ``(seq_id, pos, token)`` rows to predict the most frequent lexicon tokens."""

    shape = Param(Params._dummy(), "shape", "the WindowShape of the examples")
    schedule = Param(Params._dummy(), "schedule", "the Schedule of parameter averaging")
    n_classes = Param(
        Params._dummy(), "n_classes", "the number of words that can be predicted"
    )
    hidden = Param(Params._dummy(), "hidden", "the number of LSTM units")
    n_epochs = Param(
        Params._dummy(), "n_epochs", "the number of passes over the examples"
    )

    def __init__(self, lexicon: Lexicon, **params):
        super().__init__()
        self.lexicon = lexicon
        self._setDefault(
            shape=WindowShape(),
            schedule=Schedule(),
            n_classes=50,
            hidden=HIDDEN_UNITS,
            n_epochs=1,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "NextWordModel":
        get_param = self.getOrDefault
        tokens = dataset.select("seq_id", "pos", "token")
        shape = get_param("shape")
        schedule = get_param("schedule")
        feed = VectorFeed(self.lexicon, shape.dim, tokens)
        classes = most_frequent_classes(tokens, feed.lexicon, get_param("n_classes"))
        model = Model.new(classes, shape, get_param("hidden"), schedule.seed)
        examples = training_examples(tokens, feed, model)
        history = []
        for epoch in range(get_param("n_epochs")):
            model, epoch_history = train_model(model, examples, feed, schedule, epoch)
            history += epoch_history
        return NextWordModel(model, feed, history)


class NextWordModel(ml.Model, MLWritable, MLReadable):
    """Completes the ``prompt`` of each row, keyed by a unique ``prompt_id``. Keeps other columns.

    Supports standard Spark ML persistence, standalone or in a pipeline. A saved model is
    self-contained: it includes the settings, weights, optimizer state, classes and lexicon.
    """

    output = Param(
        Params._dummy(), "output", 'what is added: a "sentence" or the "next_word"'
    )
    max_words = Param(
        Params._dummy(), "max_words", "the most words that a sentence gains"
    )
    stop_words = Param(
        Params._dummy(), "stop_words", "the words after which a sentence ends"
    )

    def __init__(
        self, model: Model, feed: VectorFeed, history: list[dict] = (), **params
    ):
        super().__init__()
        self.model = model
        self.lexicon = feed.lexicon
        self.history = list(history)
        self._generator = Generator(model, feed)
        self._setDefault(
            output="sentence",
            max_words=Decoding.max_words,
            stop_words=list(Decoding.stop_words),
        )
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get_param = self.getOrDefault
        if get_param("output") == "next_word":
            return self._generator.predict_next_word(dataset)
        if get_param("output") != "sentence":
            raise ValueError('output must be "sentence" or "next_word"')
        decoding = Decoding(get_param("max_words"), tuple(get_param("stop_words")))
        return self._generator.generate_sentences(dataset, decoding)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, stage: NextWordModel):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self._stage
        store = ModelStore(self.sparkSession, f"{path}/model")
        lexicon = stage.lexicon.table.select("token", "vector")
        save_model(store, stage.model, stage.history, {"lexicon": lexicon})
        DefaultParamsWriter.saveMetadata(stage, path, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str) -> NextWordModel:
        saved = ModelStore(self.sparkSession, f"{path}/model").load()
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = restore(saved)
        feed = VectorFeed(Lexicon.of(saved.tables["lexicon"]), model.shape.dim)
        stage = NextWordModel(
            model, feed, saved.details["history"], **metadata["paramMap"]
        )
        return stage._resetUid(metadata["uid"])


def save_workflow(pipeline: ml.PipelineModel, path: str) -> None:
    """Atomically replace the pipeline at ``path``. Spark's ``overwrite`` would delete it first."""
    writer = pipeline.write()
    with VersionedFolder(writer.sparkSession, path).publish() as version_path:
        writer.save(version_path)


def load_workflow(spark: SparkSession, path: str) -> ml.PipelineModel:
    """Load the latest pipeline saved by ``save_workflow``. Raise if it is missing or incomplete."""
    return ml.PipelineModel.load(VersionedFolder(spark, path).current().path)
