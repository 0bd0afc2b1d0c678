"""Test that prefix filtering prunes false-positive candidate pairs before the shuffle."""

from cotaste.operators.sets import PAIR_COLUMNS, SetFamily


def test_small_sets_sharing_one_member_yield_few_false_positives(spark):
    n_sets = 200
    rows = [
        (s, member)
        for s in range(n_sets)
        for member in (s % 10, 100 + s % 7, 200 + s % 3)
    ]
    family = SetFamily.of(spark.createDataFrame(rows, "set_id bigint, member bigint"))
    members = {
        s: {member for set_id, member in rows if set_id == s} for s in range(n_sets)
    }
    expected = {
        (a, b) for b in members for a in range(b) if len(members[a] & members[b]) >= 2
    }

    search_sets = family.focus_on(None).select("set_id", "size", "in_focus")
    candidates = {
        tuple(row)
        for row in family.prefix_meetings(search_sets, 0.5)
        .select(PAIR_COLUMNS)
        .collect()
    }
    assert expected <= candidates
    assert len(candidates) < 1.25 * len(expected)
    assert {
        tuple(row) for row in family.similar_pairs(0.5).select(PAIR_COLUMNS).collect()
    } == expected
