"""A quality classifier: a factorization machine over word, structure and metadata features.

Pairwise feature interactions are dot products of low-rank factor vectors, so the model can learn
that a word matters only in a certain kind of text. It is trained on a bounded sample that is drawn
and featurized in Spark. Scoring time is linear in text length.

Each input row produces one output row, based on its full text, with no shuffle. A null text is
scored as an empty one, and null or missing metadata is a separate category. Labels other than 0
and 1, and labels without a matching document, are excluded from training. If the training set is
empty, every score is 0.5 and the filter rejects nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    log2,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cotaste.llm import model_files
from cotaste.llm.corpus import (
    CHUNK_BYTES,
    balanced_sample,
    map_chunks,
    join_sample_texts,
    write_scratch_table,
    select_texts,
    sanitized_text,
)
from cotaste.llm.kernels.arrays import from_lists, to_lists
from cotaste.llm.kernels.factorization import (
    FactorizationMachine,
    Features,
    extract_features,
)
from cotaste.llm.kernels.words import chunk_texts

DEFAULT_THRESHOLD = 0.7

_MODEL_KIND = "quality classifier"
_EXAMPLES_SCHEMA = "doc_id bigint, label int, label_size bigint, columns array<int>, values array<float>"


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    Attributes:
        metadata: Feature columns used alongside the text. Numbers are bucketed on a log scale.
        max_documents: Maximum training sample size, roughly balanced across the two labels.
        n_features: Number of buckets for feature hashing.
        rank: Dimension of each feature's factor vector.
    """

    metadata: Sequence[str] = ()
    max_documents: int = 6000
    n_features: int = 1 << 18
    rank: int = 4
    n_steps: int = 1500
    learning_rate: float = 0.3
    regularization: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A factorization machine with its expected ``metadata`` columns and training set size."""

    machine: FactorizationMachine
    metadata: Sequence[str]
    n_examples: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the document is high quality."""
        return documents.select("doc_id", self._score_of(documents).alias("score"))

    def keep_good(
        self, documents: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Filter to documents that score at least ``threshold``, preserving all columns."""
        if not self.n_examples:
            return documents
        return documents.where(self._score_of(documents) >= threshold)

    def _score_of(self, documents: DataFrame) -> Column:
        machine = self.machine
        n_features = len(self.machine.parameters)

        @arrow_udf("double")
        def score_quality(text: pa.Array, metadata: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": text, "metadata": metadata})
            chunks = chunk_texts([batch], CHUNK_BYTES)
            features = (
                extract_features(*chunk.columns, n_features) for chunk in chunks
            )
            return pa.array(np.concatenate(list(map(machine.probabilities, features))))

        return score_quality(
            sanitized_text(), _metadata_hashes(documents, self.metadata)
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a model on a sample of the documents that appear in ``labels`` (``doc_id, quality``).

    The minority class is oversampled and then reweighted so that scores remain calibrated.
    """
    n_features = settings.n_features

    def featurize(chunk: pa.RecordBatch) -> dict:
        columns, values, bounds = extract_features(
            chunk["text"], chunk["metadata"], n_features
        )
        values = values.astype(np.float32)
        return {
            "columns": to_lists(columns, bounds),
            "values": to_lists(values, bounds),
        }

    valid_labels = labels.select(
        "doc_id", col("quality").try_cast("int").alias("label")
    )
    valid_labels = valid_labels.where("label IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = balanced_sample(
        write_scratch_table(valid_labels), "label", settings.max_documents
    )
    texts = select_texts(
        documents, _metadata_hashes(documents, settings.metadata).alias("metadata")
    )
    examples = (
        map_chunks(join_sample_texts(texts, sample), featurize, _EXAMPLES_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )

    columns, bounds = from_lists(examples["columns"].combine_chunks())
    values = from_lists(examples["values"].combine_chunks())[0]
    label = examples["label"].to_numpy()
    machine = FactorizationMachine.fit(
        Features(columns, values, bounds),
        label,
        examples["label_size"].to_numpy() / np.bincount(label)[label],
        n_features,
        settings.rank,
        settings.n_steps,
        settings.learning_rate,
        settings.regularization,
    )
    return QualityModel(machine, settings.metadata, len(examples))


def save_classifier(spark: SparkSession, path: str, model: QualityModel) -> None:
    """Save the model, overwriting any existing model at ``path``."""
    bias, parameters = model.machine
    summary = {
        "bias": bias,
        "metadata": list(model.metadata),
        "n_examples": model.n_examples,
    }
    model_files.save(spark, path, _MODEL_KIND, summary, parameters=parameters)


def load_classifier(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by ``save_classifier``."""
    summary, matrices = model_files.load(spark, path, _MODEL_KIND)
    return QualityModel(
        FactorizationMachine(summary.pop("bias"), **matrices), **summary
    )


def _metadata_hashes(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if name not in documents.columns:
            return lit(None)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = col(name).cast("double")
            return signum(value) * rint(log2(F.abs(value) + 1))
        return col(name)

    hashes = [
        xxhash64(lit(name), to_category(name).cast("string")) for name in column_names
    ]
    return array(*hashes).cast("array<bigint>")
