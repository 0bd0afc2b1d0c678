"""Jaccard similarity of movies by audience (set of raters) and of users by rating history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, xxhash64

from cotaste.functions.minhash import Banding
from cotaste.operators import audiences, lsh, sketches
from cotaste.operators.audiences import MOVIE_PAIR, as_movie_pairs
from cotaste.operators.sets import (
    PAIR_COLUMNS,
    SetFamily,
    digest_columns,
    filter_similar,
    to_memberships,
)
from cotaste.operators.skew import HotKeys, salted_join
from cotaste.plans.inputs import load_audiences, load_test_pairs, load_train
from cotaste.sources.outputs import Table
from cotaste.sources.tables import read_table
from cotaste.workspace import materialize, output_path

LAYOUTS = (Banding(10, 1), Banding(5, 2), Banding(3, 3), Banding(2, 5))

# Shorter rating histories can match by chance.
MIN_MOVIES_PER_USER = 5


def minhash_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 hash values so that other systems can reproduce the signatures."""
    return lsh.hash_elements(read_table(spark, data_dir, "ratings"), "user_id")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic 10-value MinHash signature of each movie's audience."""
    return lsh.signatures(load_audiences(spark, data_dir)).select(
        col("set_id").alias("movie_id"), col("size").alias("n_users"), "signature"
    )


def lsh_band_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each movie's five LSH band keys and their bucket sizes to ``band_index``."""
    signatures = materialize(minhash_signatures(spark, data_dir).drop("n_users"))
    band_index = lsh.with_bucket_sizes(lsh.bands(signatures))
    return Table(spark, output_path(spark, output_dir, "band_index")).replace(
        band_index
    )


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate movie pairs that match in at least one band, before exact verification."""
    return as_movie_pairs(
        lsh.find_candidates(lsh.signatures(load_audiences(spark, data_dir)))
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with Jaccard similarity >= 0.5 using MinHash LSH, with exact scores."""
    return as_movie_pairs(
        lsh.similar_pairs(lsh.build_minhash_family(load_audiences(spark, data_dir)))
    )


def similar_movies_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all movie pairs with Jaccard similarity >= 0.5."""
    return as_movie_pairs(SetFamily.of(load_audiences(spark, data_dir)).similar_pairs())


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with Jaccard similarity >= 0.5 and at least five rated movies each."""
    ratings = read_table(spark, data_dir, "ratings")
    histories = materialize(to_memberships(ratings, "user_id", "movie_id"))
    summary = histories.groupBy("set_id").agg(*digest_columns())
    family = SetFamily.from_summary(
        histories, summary.where(col("size") >= MIN_MOVIES_PER_USER)
    )
    pairs = family.similar_pairs().select(*PAIR_COLUMNS, "n_intersection", "jaccard")
    return pairs.toDF("user_a", "user_b", "n_shared", "jaccard")


def lsh_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure LSH recall of similar movie pairs, in Jaccard bins of width 0.1."""
    return lsh.recall_by_similarity(
        lsh.build_minhash_family(load_audiences(spark, data_dir))
    )


def lsh_layout_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four LSH banding layouts by candidate count, precision and recall."""
    return lsh.compare_bandings(
        lsh.build_minhash_family(load_audiences(spark, data_dir)), LAYOUTS
    )


def identical_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the movies that have exactly the same raters."""
    return audiences.find_identical_groups(
        SetFamily.of(load_audiences(spark, data_dir))
    )


def similar_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the movie similarity graph, such as series and editions."""
    return audiences.find_clusters(SetFamily.of(load_audiences(spark, data_dir)))


def movie_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbors by Jaccard similarity, with their titles."""
    neighbors = materialize(
        audiences.top_neighbors(SetFamily.of(load_audiences(spark, data_dir)))
    )
    titles = read_table(spark, data_dir, "movies").select(
        col("movie_id").alias("neighbor_id"), col("title").alias("neighbor_title")
    )
    return salted_join(neighbors, titles, "neighbor_id", "left").select(
        "movie_id", "place", "neighbor_id", "neighbor_title", "n_shared", "jaccard"
    )


def similar_movie_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair from the user's own ratings of movies with overlapping audiences."""
    return audiences.predict(
        load_train(spark, data_dir), load_test_pairs(spark, data_dir)
    )


def similar_movie_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated movies per user, each explained by a similar rated movie."""
    return audiences.recommend(SetFamily.of(load_audiences(spark, data_dir)))


def pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each requested movie pair."""
    family = SetFamily.of(load_audiences(spark, data_dir))
    return _process_pair_requests(
        read_table(spark, data_dir, "pair_requests"), family.compare
    )


def similar_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested movie pairs with Jaccard similarity >= 0.5."""
    return filter_similar(pair_jaccard(spark, data_dir))


def approx_pair_jaccard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a bottom-k sketch per movie to ``audience_sketches``; estimate Jaccard per request."""
    table = Table(spark, output_path(spark, output_dir, "audience_sketches"))
    stored_sketches = table.replace(
        sketches.build_bottom_k_sketches(load_audiences(spark, data_dir))
    )
    requests = read_table(spark, data_dir, "pair_requests")
    return _process_pair_requests(
        requests, lambda pairs: sketches.estimate_jaccard(pairs, stored_sketches)
    )


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct rater count in a single pass to identify hot keys."""
    return sketches.estimate_audience_sizes(read_table(spark, data_dir, "ratings"))


def _process_pair_requests(
    requests: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score each distinct unordered pair once with ``score_fn`` and join back to the requests."""
    valid_requests = requests.where("movie_a IS NOT NULL AND movie_b IS NOT NULL")
    keyed_requests = valid_requests.withColumns(
        {"set_a": least(*MOVIE_PAIR), "set_b": greatest(*MOVIE_PAIR)}
    )
    scores = score_fn(keyed_requests.select(PAIR_COLUMNS).distinct()).withColumn(
        "pair", xxhash64(*PAIR_COLUMNS)
    )
    keyed_requests = keyed_requests.withColumn("pair", xxhash64(*PAIR_COLUMNS))
    scored_requests = HotKeys.find(keyed_requests, "pair").join(
        keyed_requests, scores, "pair", also_on=PAIR_COLUMNS
    )
    return scored_requests.drop("pair", *PAIR_COLUMNS)
