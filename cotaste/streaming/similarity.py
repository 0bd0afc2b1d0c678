"""Streaming jobs that maintain MinHash signatures and similar movie pairs from the rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from cotaste.functions.minhash import DEFAULT_BANDING, Banding
from cotaste.operators import lsh
from cotaste.operators.audiences import as_movie_pairs, audience_members
from cotaste.operators.ratings import has_ids
from cotaste.operators.sets import (
    DEFAULT_THRESHOLD,
    SetFamily,
    find_size_compatible_sets,
)
from cotaste.stores.keyed import KeyedTable
from cotaste.stores.similar_pairs import PairTable
from cotaste.streaming.job import StreamJob
from cotaste.workspace import mark_materialized, materialize, run_concurrently

_SUMMARY_SCHEMA = "set_id bigint, size bigint, digest_0 bigint, digest_1 bigint, signature array<bigint>"
_INDEX_SCHEMA = "band_hash bigint, set_id bigint, size bigint"


class Signatures(StreamJob):
    """Maintains each movie's MinHash signature. The only state is the running minima per movie."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "movie_id bigint, signature array<bigint>"
        self.signatures = KeyedTable(
            spark, self.path("signatures"), schema, ["movie_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        members = (
            stream.where(has_ids())
            .select("movie_id", "user_id")
            .toDF("set_id", "member")
        )
        return (
            lsh.signatures(members)
            .select("set_id", "signature")
            .toDF("movie_id", "signature")
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.signatures.upsert(batch, version=version)

    def result(self) -> DataFrame:
        return self.signatures.read()


class SimilarMovies(StreamJob):
    """Maintains the similar movie pairs found by MinHash LSH over all ratings received so far.

    Each batch updates the stored audiences, signatures and band index. Movies whose audience grew
    probe that index, and only candidates sharing a bucket with a size-compatible movie have their
    audiences read and rescored. Pairs that no longer match are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        threshold: float = DEFAULT_THRESHOLD,
        banding: Banding = DEFAULT_BANDING,
    ):
        super().__init__(spark, output_dir)
        self.threshold, self.banding = threshold, banding
        member_keys = ["member", "set_id"]
        schema = "set_id bigint, member bigint"
        self.members = KeyedTable(
            spark, self.path("audiences"), schema, member_keys, lookups=member_keys
        )
        self.summaries = KeyedTable(
            spark, self.path("summaries"), _SUMMARY_SCHEMA, ["set_id"]
        )
        self.index = KeyedTable(
            spark, self.path("bands"), _INDEX_SCHEMA, ["band_hash", "set_id"]
        )
        self.pairs = PairTable(spark, self.path("pairs"))

    def process(self, batch: DataFrame, version: int) -> None:
        summaries = self._extend(batch, version)
        band_matches = self.index.read(
            matching=self._bands(summaries).select("band_hash").distinct()
        )
        candidates = materialize(
            find_size_compatible_sets(
                materialize(band_matches), self.threshold, "band_hash"
            )
        )
        family = SetFamily.from_summary(
            self.members.read(matching=candidates),
            self.summaries.read(matching=candidates),
        )
        changed_ids = summaries.select("set_id")
        updated_pairs = as_movie_pairs(
            lsh.similar_pairs(family, self.threshold, self.banding, focus=changed_ids)
        )
        self.pairs.upsert(
            updated_pairs, self.pairs.involving(changed_ids, version), version
        )

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _extend(self, batch: DataFrame, version: int) -> DataFrame:
        """Upsert members, summaries and bands, and return the changed movies' new summaries."""
        incoming = materialize(audience_members(batch))
        n_hashes = self.banding.n_hashes
        existing = self.members.read(version, incoming)
        new_members = materialize(
            incoming.join(existing, incoming.columns, "left_anti")
        )
        delta_summaries = materialize(lsh.signatures(new_members, n_hashes))
        old_summaries = self.summaries.read(
            version, mark_materialized(delta_summaries.select("set_id"))
        )
        new_summaries = materialize(
            lsh.merge_signatures(delta_summaries.unionByName(old_summaries), n_hashes)
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.members.upsert(new_members, version=version),
                lambda: self.summaries.upsert(new_summaries, version=version),
                lambda: self.index.upsert(
                    self._bands(new_summaries), self._bands(old_summaries), version
                ),
            ],
        )
        return new_summaries

    def _bands(self, summaries: DataFrame) -> DataFrame:
        return lsh.bands(summaries, self.banding).withColumn(
            "band_hash", xxhash64(*lsh.BUCKET_KEY)
        )
