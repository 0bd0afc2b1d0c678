"""Streaming jobs that maintain ratings and per-user mean ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cotaste.operators.matrix import mean_ratings
from cotaste.operators.ratings import (
    RATING_KEY,
    current_ratings,
    is_valid_change,
    latest_per_rating_key,
    get_invalid_rows,
)
from cotaste.sources import text
from cotaste.sources.outputs import Table
from cotaste.stores.keyed import KeyedTable
from cotaste.stores.ratings import RatingStore
from cotaste.streaming.job import StreamJob
from cotaste.workspace import mark_materialized, materialize

_RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def _upsert_if_newer(
    table: KeyedTable, df: DataFrame, order: str, version: int
) -> DataFrame:
    """Upsert and return rows that are new or have a higher ``order`` value than the stored row."""
    df = materialize(df)
    existing = table.read(
        before=version, matching=mark_materialized(df.select(RATING_KEY))
    )
    joined = df.join(
        existing.select(*RATING_KEY, col(order).alias("_stored")), RATING_KEY, "left"
    )
    updates = materialize(
        joined.where(isnull("_stored") | (col(order) > col("_stored")))
    )
    table.upsert(updates, version=version)
    return updates


class RatingLineIngest(StreamJob):
    """Maintains the latest rating per user and movie from lines that arrive as complete files.

    The stream has ``line_id, file_name, line``, and the highest ``line_id`` is the latest.
    Malformed lines are appended to ``rejected``; in ``strict`` mode they also fail the job.
    """

    order_type = "bigint"

    def __init__(self, spark: SparkSession, output_dir: str, strict: bool = False):
        super().__init__(spark, output_dir)
        self.strict = strict
        schema = f"{_RATING_SCHEMA}, line_id {self.order_type}"
        self.ratings = KeyedTable(spark, self.path("ratings"), schema, RATING_KEY)
        self.rejected = Table(spark, self.path("rejected"))

    def process(self, batch: DataFrame, version: int) -> None:
        parsed = text.ingest_lines(
            batch, text.RATING_FIELDS, self.rejected, self.strict, version
        )
        latest = latest_per_rating_key(parsed.drop("file_name"), "line_id")
        _upsert_if_newer(self.ratings, latest, "line_id", version)

    def result(self) -> DataFrame:
        return self.ratings.read()


class RatingFileIngest(RatingLineIngest):
    """Maintains the latest rating per user and movie from raw text files as they arrive.

    Expects a stream from ``spark.readStream.text``. Lines are ordered by the ``line_id`` from
    ``text.assign_line_ids``: the latest is the last line in the file whose name sorts last.
    """

    order_type = "struct<file_name: string, block_start: bigint, position: bigint>"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return text.with_file_metadata(stream)

    def land(self, batch: DataFrame) -> DataFrame:
        return super().land(text.assign_line_ids(batch))


class ChangeUpsert(StreamJob):
    """Applies the change feed to a table. Late or duplicate changes never overwrite newer ones.

    Invalid changes are appended to ``unusable``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ratings = RatingStore(spark, self.path("ratings"))
        self.unusable = Table(spark, self.path("unusable"))

    def process(self, batch: DataFrame, version: int) -> None:
        self.unusable.append(get_invalid_rows(batch, is_valid_change()), version)
        self.ratings.merge(batch, version)

    def result(self) -> DataFrame:
        return self.ratings.read().select(
            *RATING_KEY, "change_id", "changed_at", "is_delete", "rating"
        )


class UserMeans(StreamJob):
    """Maintains each user's mean from the rating log, using their latest rating of each movie.

    Means for the users in a batch are recomputed from their stored ratings, which avoids the
    floating-point error that running sums would accumulate.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        rating_schema = f"{_RATING_SCHEMA}, rating_id bigint"
        mean_schema = "user_id bigint, n_ratings bigint, mean_rating double"
        self.ratings = KeyedTable(
            spark, self.path("ratings"), rating_schema, RATING_KEY
        )
        self.means = KeyedTable(spark, self.path("means"), mean_schema, ["user_id"])

    def process(self, batch: DataFrame, version: int) -> None:
        incoming = current_ratings(batch, "rating_id")
        changed = _upsert_if_newer(self.ratings, incoming, "rating_id", version)
        user_ratings = self.ratings.read(matching=changed.select("user_id").distinct())
        self.means.upsert(mean_ratings(user_ratings, "user_id"), version=version)

    def result(self) -> DataFrame:
        return self.means.read()
