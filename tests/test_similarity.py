"""Test exact and approximate set similarity against hand-computed and brute-force results."""

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, spark_partition_id

from cotaste.functions.minhash import Banding
from cotaste.operators import audiences, lsh, sketches
from cotaste.operators.components import connected_components
from cotaste.operators.sets import SetFamily, to_memberships
from cotaste.operators.skew import HOT_ROWS_SETTING
from cotaste.plans import similarity
from tests import brute_force
from tests.support import PAIR_SCHEMA, assert_close, configured, make_df, keyed, tuples

SMALL_SETS = {10: {1, 2, 3, 4}, 20: {1, 2, 3, 4}, 30: {1, 2}, 40: {3, 4, 5}, 50: {6}}


def make_membership_df(spark, sets: dict, member_type: str = "bigint"):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return make_df(spark, rows, f"set_id bigint, member {member_type}")


def random_overlapping_sets(seed: int, n_sets: int = 150) -> dict[int, set[int]]:
    """Generate random variants of a few base sets of varying size. Most contain members 0 and 1."""
    rng = random.Random(seed)
    base_sets = [
        rng.sample(range(2, 200), size) for size in (1, 2, 3, 5, 8, 13, 21, 40, 70)
    ]
    sets = {}
    for set_id in range(n_sets):
        sampled_members = {
            member for member in [0, 1, *rng.choice(base_sets)] if rng.random() < 0.8
        }
        sets[set_id] = sampled_members | set(
            rng.sample(range(2, 400), rng.randrange(2))
        ) or {0}
    return sets


def test_seeded_hash_values_are_deterministic(spark):
    users = make_df(spark, [(1,), (1,), (None,)], "user_id bigint")
    hashes = keyed(lsh.hash_elements(users, "user_id"), 2)
    assert len(hashes) == 10 and hashes[1, 0] == (458661752,)


def test_lsh_search_matches_hand_computed_values(spark):
    memberships = make_membership_df(spark, SMALL_SETS).union(
        make_membership_df(spark, {10: {1}})
    )
    family = lsh.build_minhash_family(to_memberships(memberships, "set_id", "member"))
    candidates = keyed(lsh.find_candidates(family.sets), 2)
    assert sorted(candidates) == [(10, 20), (10, 30), (10, 40), (20, 30), (20, 40)]
    assert candidates[10, 20] == (5,)
    expected = [(10, 20, 4, 4, 1.0), (10, 30, 2, 4, 0.5), (20, 30, 2, 4, 0.5)]
    assert tuples(lsh.similar_pairs(family)) == expected


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.5, 0.8, 1.0])
def test_exact_search_matches_brute_force(spark, tight_limits, threshold):
    sets = random_overlapping_sets(1)
    actual = SetFamily.of(make_membership_df(spark, sets)).similar_pairs(threshold)
    assert_close(keyed(actual, 2), brute_force.similar_pairs(sets, threshold))


def test_exact_search_supports_string_members(spark):
    sets = {
        set_id: {f"w{member}" for member in members}
        for set_id, members in SMALL_SETS.items()
    }
    actual = SetFamily.of(make_membership_df(spark, sets, "string")).similar_pairs()
    assert_close(keyed(actual, 2), brute_force.similar_pairs(sets))


def test_focused_search_finds_all_pairs_for_query_sets(spark):
    sets = random_overlapping_sets(2)
    query_ids = {3, 4, 50}
    family = SetFamily.of(make_membership_df(spark, sets))
    actual = keyed(
        family.similar_pairs(focus=make_df(spark, zip(query_ids), "set_id bigint")), 2
    )
    true_pairs = brute_force.similar_pairs(sets)
    assert (
        {pair for pair in true_pairs if query_ids & set(pair)}
        <= actual.keys()
        < true_pairs.keys()
    )


def test_member_shared_by_all_sets_does_not_cause_join_explosion(spark):
    """A naive self-join of these sets would produce five billion pairs."""
    memberships = spark.range(1, 100_001).selectExpr(
        "id AS set_id", "explode(array(0, id)) AS member"
    )
    family = lsh.build_minhash_family(
        memberships.union(make_membership_df(spark, {-1: {0, 7}}))
    )
    assert tuples(family.similar_pairs()) == [(-1, 7, 2, 2, 1.0)]
    assert tuples(lsh.similar_pairs(family)) == [(-1, 7, 2, 2, 1.0)]


def test_frequent_member_overlap_below_threshold_yields_no_candidates(spark):
    member_expr = "explode(array(-1, -2, -3, 2 * id, 2 * id + 1)) AS member"
    memberships = spark.range(100_000).selectExpr("id AS set_id", member_expr)
    family = lsh.build_minhash_family(
        memberships.union(make_membership_df(spark, {-1: {-1, -2, -3, 14, -9}}))
    )
    search_sets = family.focus_on(None).select("set_id", "size", "in_focus")
    assert family.prefix_meetings(search_sets, 0.5).count() == 1
    assert tuples(family.similar_pairs()) == [(-1, 7, 4, 6, 4 / 6)]
    assert lsh.similar_pairs(family).count() <= 1


def test_frequent_member_candidates_are_distributed_across_partitions(spark):
    memberships = spark.range(600).selectExpr(
        "id AS set_id", "explode(array(-1, -2, id)) AS member"
    )
    family = SetFamily.of(memberships)
    with configured(spark, {HOT_ROWS_SETTING: "2500"}):
        candidates = family.prefix_meetings(family.focus_on(None), 0.5)
    partition_sizes = [
        n for _, n in candidates.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 599 // 2 and max(partition_sizes) < 0.5 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    ("common_above", "threshold"), [(12, 0.5), (15, 0.3), (60, 0.6)]
)
def test_separate_handling_of_frequent_members_matches_brute_force(
    spark, monkeypatch, common_above, threshold
):
    monkeypatch.setattr("cotaste.operators.sets.COMMON_ABOVE", common_above)
    sets = random_overlapping_sets(6)
    actual = SetFamily.of(make_membership_df(spark, sets)).similar_pairs(threshold)
    assert_close(keyed(actual, 2), brute_force.similar_pairs(sets, threshold))


@pytest.mark.parametrize("crowded_above", [3, 1000])
def test_hot_buckets_do_not_change_pairs_or_candidate_counts(spark, crowded_above):
    sets = random_overlapping_sets(3)
    family = lsh.build_minhash_family(make_membership_df(spark, sets))
    candidates_by_layout = [
        keyed(lsh.find_candidates(family.sets, banding), 2)
        for banding in similarity.LAYOUTS
    ]
    counts = lsh.count_candidates(family.sets, similarity.LAYOUTS, crowded_above)
    assert tuples(counts) == [
        (layout, len(pairs)) for layout, pairs in enumerate(candidates_by_layout)
    ]
    true_pairs = brute_force.similar_pairs(sets)
    expected = {
        pair: true_pairs[pair] for pair in true_pairs.keys() & candidates_by_layout[1]
    }
    assert_close(
        keyed(lsh.similar_pairs(family, crowded_above=crowded_above), 2), expected
    )


def test_large_buckets_are_paired_in_chunks(spark):
    identical_sets = spark.range(1500).selectExpr("id AS set_id", "1L AS member")
    pairs = lsh.find_candidates(
        lsh.signatures(identical_sets, n_hashes=1), Banding(1, 1)
    )
    assert tuple(pairs.agg(count("*"), F.max("n_bands")).first()) == (
        1500 * 1499 // 2,
        1,
    )


def test_large_groups_of_identical_sets_are_expanded_in_chunks(spark):
    memberships = spark.range(1300).selectExpr(
        "id AS set_id", "explode(sequence(0, id % 2)) AS member"
    )
    counts = SetFamily.of(memberships).similar_pairs().groupBy("jaccard").count()
    assert tuples(counts) == [(0.5, 650 * 650), (1.0, 650 * 649)]


def test_lsh_search_achieves_expected_recall(spark, larger_dir):
    rows = similarity.lsh_recall_report(spark, larger_dir).collect()
    assert sum(row.n_found for row in rows) > 0.7 * sum(row.n_true for row in rows)
    assert [row.recall for row in rows if row.tenth == 10] == [1.0]


def test_top_neighbors_match_brute_force(spark, tight_limits):
    sets = random_overlapping_sets(4) | {
        n: {0, n, *range(2000, 2000 + n % 2)} for n in range(1000, 1030)
    }
    neighbors_by_set = {set_id: [] for set_id in sets}
    for (a, b), (n_shared, _, jaccard) in brute_force.overlaps(sets).items():
        if n_shared:
            neighbors_by_set[a].append((-jaccard, b, n_shared))
            neighbors_by_set[b].append((-jaccard, a, n_shared))
    expected = {
        (set_id, rank): (neighbor_id, n_shared, -neg_jaccard)
        for set_id, neighbors in neighbors_by_set.items()
        for rank, (neg_jaccard, neighbor_id, n_shared) in enumerate(
            sorted(neighbors)[:4], 1
        )
    }
    actual = audiences.top_neighbors(SetFamily.of(make_membership_df(spark, sets)), k=4)
    assert_close(keyed(actual, 2), expected)


def test_connected_components_handles_long_chains_with_random_ids(spark):
    nodes = random.Random(5).sample(range(-500, 500), 150)
    chains = [nodes[:120], nodes[120:148], nodes[148:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    actual = connected_components(
        make_df(spark, edges + edges[:3], "a bigint, b bigint")
    )
    assert tuples(actual) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_jaccard_estimate_is_within_tolerance_for_large_sets(spark):
    sets = {n: set(range(150 * n, 150 * n + 2000)) for n in range(15)} | {
        15: set(range(2000))
    }
    exact = brute_force.overlaps(sets)
    sketch_df = sketches.build_bottom_k_sketches(make_membership_df(spark, sets))
    assert (
        sketch_df.agg(F.max(array_size("sketch"))).first()[0]
        == sketches.DEFAULT_SKETCH_SIZE
    )
    pairs = make_df(spark, exact, "set_a bigint, set_b bigint")
    estimates = keyed(sketches.estimate_jaccard(pairs, sketch_df), 2)
    errors = [abs(estimates[pair][0] - exact[pair][2]) for pair in exact]
    assert max(errors) < 0.15 and fmean(errors) < 0.04 and estimates[0, 15] == (1.0,)


def test_jaccard_estimate_is_exact_for_small_audiences(spark, odd_dir):
    rated_movies = {
        row.movie_id for row in similarity.minhash_signatures(spark, odd_dir).collect()
    }
    expected = {
        (row.request_id, row.movie_a, row.movie_b): (row.jaccard,)
        for row in similarity.pair_jaccard(spark, odd_dir).collect()
        if {row.movie_a, row.movie_b} <= rated_movies
    }
    assert keyed(similarity.approx_pair_jaccard(spark, odd_dir), 3) == expected


def test_audience_estimates_are_accurate_and_invariant_to_duplicates_and_order(spark):
    small_df = make_df(
        spark, [(1, 2), (1, 2), (3, 2), (None, 2), (4, None)], PAIR_SCHEMA
    )
    pairs = (
        spark.range(100_000)
        .selectExpr("id * 7 AS user_id", "1L AS movie_id")
        .union(small_df)
    )
    sizes = keyed(sketches.estimate_audience_sizes(pairs), 1)
    assert sizes == {(1,): (100_000, pytest.approx(100_000, rel=0.05)), (2,): (3, 2)}
    sizes_with_duplicates = keyed(
        sketches.estimate_audience_sizes(pairs.union(pairs).repartition(7)), 1
    )
    assert sizes_with_duplicates == {
        movie: (2 * n_rows, n_users) for movie, (n_rows, n_users) in sizes.items()
    }
