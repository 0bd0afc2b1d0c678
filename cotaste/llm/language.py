"""Language identification using averaged hashed subword embeddings and a linear softmax.

The model is trained with stochastic gradient descent on a bounded sample that is drawn and
featurized in Spark. A fifth of the sample is held out to calibrate the probabilities and to choose
the confidence threshold below which a prediction is rejected.

Each input row produces one output row, based only on its full text, with no shuffle. Null texts
and texts without letters are labeled ``und`` with score 0, as is every text if the training set was
empty. Rows with a null id or language are excluded from training. Ties are broken by language name.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cotaste.llm import model_files
from cotaste.llm.corpus import (
    balanced_sample,
    map_chunks,
    join_sample_texts,
    select_texts,
)
from cotaste.llm.kernels.subwords import Calibration, LanguageModel, build_examples

_MODEL_KIND = "language identifier"
_CALIBRATE_ONE_IN = 5
_EXAMPLES_SCHEMA = (
    "doc_id bigint, lang string, n_words bigint, is_excerpt boolean, "
    "buckets array<int>, shares array<float>"
)


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    Attributes:
        max_documents: Maximum training sample size, roughly balanced across languages.
        n_buckets: Number of hash buckets for subword embeddings.
        width: Embedding dimension.
        precision: Target precision of accepted predictions.
    """

    max_documents: int = 2000
    n_buckets: int = 1 << 17
    width: int = 16
    epochs: int = 5
    learning_rate: float = 0.3
    precision: float = 0.97


def train_identifier(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a sample of the documents."""
    labels = documents.select("doc_id", col("lang").cast("string"))
    sample = balanced_sample(labels, "lang", settings.max_documents)
    texts = join_sample_texts(select_texts(documents), sample)
    n_buckets = settings.n_buckets
    examples = map_chunks(
        texts,
        lambda chunk: build_examples(chunk, n_buckets),
        _EXAMPLES_SCHEMA,
        512 << 10,
    )
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATE_ONE_IN)) == 0
    examples = (
        examples.where("n_words > 0").withColumn("calibrates", is_holdout).toArrow()
    )
    return LanguageModel.fit(
        examples.sort_by([("doc_id", "ascending"), ("n_words", "ascending")]),
        n_buckets,
        settings.width,
        settings.epochs,
        settings.learning_rate,
        settings.precision,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning ``doc_id, lang_pred, score, rejected``."""
    folded_model = model.folded()
    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return map_chunks(
        select_texts(documents),
        lambda chunk: folded_model.predict(chunk["text"]),
        schema,
    )


def save_identifier(spark: SparkSession, path: str, model: LanguageModel) -> None:
    """Save the model and its calibration, overwriting any existing model at ``path``."""
    summary = {"languages": model.languages, "calibration": model.calibration._asdict()}
    matrices = {"embeddings": model.embeddings, "weights": model.weights}
    model_files.save(spark, path, _MODEL_KIND, summary, **matrices)


def load_identifier(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_identifier``."""
    summary, matrices = model_files.load(spark, path, _MODEL_KIND)
    calibration = Calibration(**summary["calibration"])
    return LanguageModel(summary["languages"], calibration=calibration, **matrices)
