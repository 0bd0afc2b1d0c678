"""Persistence for small trained models, so that scoring is reproducible across corpora.

A model is stored as a JSON summary plus one Parquet table per matrix. Its size depends on the
model settings, not on the corpus. Saving again replaces the model atomically.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cotaste.sources import filesystem
from cotaste.sources.outputs import Output


def save(
    spark: SparkSession, path: str, kind: str, summary: dict, **matrices: np.ndarray
) -> None:
    """Save a model of the given ``kind``. Only nonzero matrix entries are stored."""
    layouts = {
        name: [matrix.shape, matrix.dtype.name] for name, matrix in matrices.items()
    }

    def write(folder: str) -> None:
        for name, matrix in matrices.items():
            indices = np.flatnonzero(matrix)
            entries = pa.table({"place": indices, "value": matrix.ravel()[indices]})
            spark.createDataFrame(entries).coalesce(1).write.parquet(f"{folder}/{name}")
        manifest = {"kind": kind, "summary": summary, "matrices": layouts}
        filesystem.write_json(spark, f"{folder}/model.json", manifest)

    Output(spark, path).commit(write)


def load(
    spark: SparkSession, path: str, kind: str
) -> tuple[dict, dict[str, np.ndarray]]:
    """Load a saved model's summary and matrices. Raise ``ValueError`` on a ``kind`` mismatch."""
    folder = Output(spark, path).current_folder()
    manifest = filesystem.read_json(spark, f"{folder}/model.json")
    if manifest["kind"] != kind:
        raise ValueError(f"{path} holds a {manifest['kind']}, not a {kind}")
    matrices = {
        name: np.zeros(*layout) for name, layout in manifest["matrices"].items()
    }
    for name, matrix in matrices.items():
        entries = spark.read.parquet(f"{folder}/{name}").toArrow()
        matrix.flat[entries["place"].to_numpy()] = entries["value"].to_numpy()
    return manifest["summary"], matrices
