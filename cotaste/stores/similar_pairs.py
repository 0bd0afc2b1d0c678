"""An incrementally maintained table of similar movie pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from cotaste.operators.audiences import MOVIE_PAIR, as_movie_pairs, audience_members
from cotaste.operators.ratings import (
    RATING_KEY,
    latest_changes,
    filter_newer_changes,
    add_default_change_columns,
)
from cotaste.operators.sets import (
    DEFAULT_THRESHOLD,
    PAIR_COLUMNS,
    SetFamily,
    find_size_compatible_sets,
)
from cotaste.operators.skew import semi_join
from cotaste.stores.keyed import KeyedTable
from cotaste.workspace import mark_materialized, materialize

_PAIR_SCHEMA = "movie_a bigint, movie_b bigint, jaccard double"

_AUDIENCE_SCHEMA = "user_id bigint, movie_id bigint, change_id bigint, changed_at timestamp, is_delete boolean"


class PairTable(KeyedTable):
    """Movie pairs with their ``jaccard`` similarity, supporting lookups by either movie."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _PAIR_SCHEMA, MOVIE_PAIR, lookups=MOVIE_PAIR)

    def involving(self, movies: DataFrame, before: int) -> DataFrame:
        """Return pairs with either movie in ``movies``, a materialized single-column DataFrame."""
        by_a, by_b = (
            self.read(before, mark_materialized(movies.toDF(side)))
            for side in MOVIE_PAIR
        )
        return by_a.union(by_b).distinct()


def _distinct_movie_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*MOVIE_PAIR)).alias("movie_id")).distinct()


def _build_audience_sets(cells: DataFrame) -> SetFamily:
    active_cells = cells.where(~col("is_delete"))
    return SetFamily.of(
        active_cells.select("movie_id", "user_id").toDF("set_id", "member")
    )


def _score_pairs(family: SetFamily, pairs: DataFrame) -> DataFrame:
    """Return ``movie_a, movie_b, jaccard`` for each pair, scoring 0 if both audiences are empty."""
    scored = as_movie_pairs(
        family.compare(pairs.select(MOVIE_PAIR).toDF(*PAIR_COLUMNS))
    )
    return scored.select(*MOVIE_PAIR, coalesce("jaccard", lit(0.0)).alias("jaccard"))


class SimilarPairStore:
    """Stores all movie ``pairs`` that meet the threshold and their source user-movie ``cells``."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = DEFAULT_THRESHOLD
    ):
        self.threshold = threshold
        self.cells = KeyedTable(
            spark, f"{path}/cells", _AUDIENCE_SCHEMA, RATING_KEY, lookups=RATING_KEY
        )
        self.sizes = KeyedTable(
            spark, f"{path}/sizes", "set_id bigint, size bigint", ["set_id"]
        )
        self.pairs = PairTable(spark, f"{path}/pairs")

    def build(self, interactions: DataFrame) -> None:
        """Rebuild the store from rows with ``user_id`` and ``movie_id``."""
        family = SetFamily.of(audience_members(interactions))
        pairs = as_movie_pairs(family.similar_pairs(self.threshold))
        self.pairs.replace(pairs, self.cells.next_version())
        self.sizes.replace(family.sets, self.cells.next_version())
        self.cells.replace(
            add_default_change_columns(family.members.toDF("movie_id", "user_id"))
        )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` incrementally, recomputing pairs only for the changed movies.

        A delete removes the user from the movie's audience; any other change adds them. The cells
        are committed last, so an interrupted run is retried from the same state.

        Returns ``jaccard_before``, ``jaccard_after`` and ``status`` (added, removed or kept) for
        every pair that is similar before or after the update.
        """
        version = self.cells.next_version()
        latest = materialize(latest_changes(changes))
        existing_cells = self.cells.read(
            matching=mark_materialized(latest.select(RATING_KEY))
        )
        pending = materialize(filter_newer_changes(latest, existing_cells))
        changed_ids = materialize(
            pending.select(col("movie_id").alias("set_id")).distinct()
        )
        sizes_and_deltas = self.sizes.read(version, changed_ids).union(
            pending.select("movie_id", "growth")
        )
        self.sizes.upsert(
            sizes_and_deltas.groupBy("set_id").agg(F.sum("size").alias("size")),
            version=version,
        )

        existing_pairs = self.pairs.read(before=version)
        stale_pairs = materialize(self.pairs.involving(changed_ids, version))
        required_ids = (
            self._contenders(changed_ids, pending)
            .union(_distinct_movie_ids(stale_pairs))
            .distinct()
        )
        sets_after = _build_audience_sets(self._cells_after(pending, required_ids))
        updated_pairs = as_movie_pairs(
            sets_after.similar_pairs(self.threshold, focus=changed_ids)
        )
        updated_pairs = materialize(updated_pairs.select(existing_pairs.columns))
        removed_pairs = materialize(
            stale_pairs.join(updated_pairs, MOVIE_PAIR, "left_anti")
        )
        added_pairs = materialize(
            updated_pairs.join(existing_pairs, MOVIE_PAIR, "left_anti")
        )

        sets_before = _build_audience_sets(
            self.cells.read(matching=_distinct_movie_ids(added_pairs))
        )
        scores_before = existing_pairs.unionByName(
            _score_pairs(sets_before, added_pairs)
        ).toDF(*MOVIE_PAIR, "jaccard_before")
        scores_after = updated_pairs.unionByName(
            _score_pairs(sets_after, removed_pairs)
        )
        self.pairs.upsert(updated_pairs, removed_pairs, version)
        self.cells.upsert(pending, version=version)

        jaccard_after = coalesce("jaccard", "jaccard_before")
        status = (
            when(col("jaccard_before") < self.threshold, "added")
            .when(jaccard_after < self.threshold, "removed")
            .otherwise("kept")
        )
        return scores_before.join(scores_after, MOVIE_PAIR, "left").select(
            *scores_before.columns,
            jaccard_after.alias("jaccard_after"),
            status.alias("status"),
        )

    def _cells_after(self, pending: DataFrame, matching: DataFrame) -> DataFrame:
        """Return non-deleted cells for ``matching`` users or movies after applying ``pending``."""
        matching = materialize(matching)
        unchanged = self.cells.read(matching=matching).join(
            pending, RATING_KEY, "left_anti"
        )
        changed = semi_join(pending, matching).select(self.cells.columns)
        return unchanged.unionByName(changed).where(~col("is_delete"))

    def _contenders(self, changed_ids: DataFrame, pending: DataFrame) -> DataFrame:
        """Return the ``movie_id`` of every candidate that could be similar to a changed movie.

        Candidates share a user with a changed movie. An audience far larger than any other, such
        as the sign-up movie's, cannot match and is not read. Cells pending deletion are included:
        a few extra candidates cost less than the shuffle needed to exclude those cells.
        """

        def get_neighbor_ids(ids: DataFrame, column: str) -> DataFrame:
            ids = materialize(ids)
            changed = semi_join(pending, ids).select(self.cells.columns)
            cells = self.cells.read(matching=ids).unionByName(changed)
            return cells.where(~col("is_delete")).select(column).distinct()

        size_compatible = materialize(
            find_size_compatible_sets(self.sizes.read(), self.threshold).toDF(
                "movie_id"
            )
        )
        query_ids = changed_ids.toDF("movie_id").join(
            size_compatible, "movie_id", "left_semi"
        )
        co_rated_ids = get_neighbor_ids(
            get_neighbor_ids(query_ids, "user_id"), "movie_id"
        )
        return co_rated_ids.join(size_compatible, "movie_id", "left_semi")
