"""Streaming jobs match the batch results despite out-of-order rows and a mid-batch failure."""

import random
from statistics import fmean

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotaste.operators.ratings import is_valid_change
from cotaste.plans.ingest import read_ratings
from cotaste.plans.inputs import load_ratings
from cotaste.plans.similarity import minhash_signatures, similar_movies
from cotaste.sources.tables import read_table, read_table_stream
from cotaste.stores.keyed import BUCKET_BYTES_SETTING
from cotaste.streaming import ratings, similarity
from tests import brute_force
from tests.support import assert_close, configured, keyed, stop_before_commit, tuples


@pytest.fixture
def small_buckets(spark):
    with configured(spark, {BUCKET_BYTES_SETTING: "2500"}):
        yield


def collect_valid_changes(spark, data_dir: str) -> list:
    """Return the valid rating changes, deduplicated and in chronological order."""
    changes_df = read_table(spark, data_dir, "rating_changes").where(is_valid_change())
    columns = ["changed_at", "change_id", "user_id", "movie_id", "rating", "is_delete"]
    return changes_df.select(columns).distinct().orderBy(columns[:2]).collect()


def make_micro_batches(data_dir: str, table_name: str) -> list:
    """Split a table into three out-of-order micro-batches.

    Tables with a ``file_name`` column are split by file. Other tables are shuffled by row,
    with some rows duplicated.
    """
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    if "file_name" in table.column_names:
        file_names = sorted(table["file_name"].unique().to_pylist(), reverse=True)
        return [
            table.filter(pc.field("file_name").isin(file_names[i::3])) for i in range(3)
        ]
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
    return [
        table.take(shuffled_indices[i::3] + shuffled_indices[:10]) for i in range(3)
    ]


def run_stream_with_failure(
    spark, job_cls, data_dir: str, table: str, last_output: str, work_dir
):
    """Stream a table through a job in three micro-batches and return the final job instance.

    The second batch fails just before committing ``last_output`` and is then retried.
    """
    (work_dir / "in").mkdir()
    stream = read_table_stream(spark, str(work_dir / "in"), table)
    for batch_number, batch in enumerate(make_micro_batches(data_dir, table), 1):
        pq.write_table(batch, work_dir / "in" / f"{batch_number}.parquet")
        if batch_number == 2:
            with stop_before_commit(f"{last_output}/00000002", StreamingQueryException):
                job_cls(spark, str(work_dir / "out")).catch_up(stream)
        job = job_cls(spark, str(work_dir / "out"))
        job.catch_up(stream)
    return job


def test_line_ingest(spark, odd_dir, tmp_path):
    job = run_stream_with_failure(
        spark, ratings.RatingLineIngest, odd_dir, "rating_lines", "ratings", tmp_path
    )
    latest = {
        (u, m): (r, line_id)
        for line_id, u, m, r in tuples(read_ratings(spark, odd_dir))
    }
    assert keyed(job.result(), 2) == latest
    rejected = tuples(job.rejected.read())
    assert len(set(rejected)) == len(rejected) > 0


def test_change_upsert(spark, odd_dir, tmp_path):
    job = run_stream_with_failure(
        spark, ratings.ChangeUpsert, odd_dir, "rating_changes", "ratings", tmp_path
    )
    latest = {
        (user, movie): (change_id, ts, is_delete, None if is_delete else rating)
        for ts, change_id, user, movie, rating, is_delete in collect_valid_changes(
            spark, odd_dir
        )
    }
    assert keyed(job.result(), 2) == latest
    assert not job.unusable.read().isEmpty()


def test_user_means(spark, odd_dir, tmp_path):
    job = run_stream_with_failure(
        spark, ratings.UserMeans, odd_dir, "ratings", "means", tmp_path
    )
    profiles = brute_force.profiles(tuples(load_ratings(spark, odd_dir)))
    expected = {
        (user,): (len(rated), fmean(rated.values())) for user, rated in profiles.items()
    }
    assert_close(keyed(job.result(), 1), expected)


def test_signatures(spark, odd_dir, tmp_path):
    job = run_stream_with_failure(
        spark, similarity.Signatures, odd_dir, "ratings", "signatures", tmp_path
    )
    assert tuples(job.result()) == tuples(
        minhash_signatures(spark, odd_dir).drop("n_users")
    )


def test_similar_movies(spark, odd_dir, tmp_path, small_buckets):
    job = run_stream_with_failure(
        spark, similarity.SimilarMovies, odd_dir, "ratings", "pairs", tmp_path
    )
    final_pairs = keyed(job.result(), 2)
    assert final_pairs == keyed(
        similar_movies(spark, odd_dir).select(job.pairs.columns), 2
    )
    assert keyed(job.pairs.read(before=2), 2).keys() - final_pairs.keys()


def test_file_precedence_follows_name_not_arrival_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = spark.readStream.text(str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    assert tuples(ratings.RatingFileIngest(spark, output_dir).catch_up(stream)) == []
    # The malformed line is synthetic test data.
    files = {
        "b.csv": "u,m,r\n1,1,1\n1,1,2\n2,2,2\n",
        "a.csv": "x\n1,1,3\n3,3,3\nbroken\n",
        "c.csv": "y\n2,2,5\n",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content)
        job = ratings.RatingFileIngest(spark, output_dir)
        job.catch_up(stream)
    assert tuples(job.result().drop("line_id")) == [
        (1, 1, 2.0),
        (2, 2, 5.0),
        (3, 3, 3.0),
    ]
    assert tuples(job.rejected.read().select("line")) == [("broken",)]
