"""DuckDB SQL reference queries for ``refresh`` that fully recompute the before and after states."""

from cotaste.plans import inputs_sql as sql

_MERGED = f"""{sql.CURRENT_CTE}, {sql.last_changes_cte()},
merged AS (
    SELECT user_id, movie_id, coalesce(c.rating, r.rating) AS rating,
           CASE WHEN change_id IS NULL THEN 'kept'
                WHEN rating_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
           change_id
    FROM current r FULL JOIN last_changes c USING (user_id, movie_id)
    WHERE is_delete IS NOT TRUE
)"""

MERGE_RATING_CHANGES = f"WITH {_MERGED} SELECT * FROM merged"

SIMILAR_MOVIES_REFRESH = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.last_changes_cte("true")},
new_cells AS (
    SELECT user_id, movie_id FROM cells FULL JOIN last_changes USING (user_id, movie_id)
    WHERE is_delete IS NOT TRUE
),
{sql.jaccard_cte("earlier")}, {sql.jaccard_cte("later", "new_cells")}
SELECT a AS movie_a, b AS movie_b,
       coalesce(earlier.jaccard, 0) AS jaccard_before, coalesce(later.jaccard, 0) AS jaccard_after,
       CASE WHEN jaccard_before < 0.5 THEN 'added'
            WHEN jaccard_after < 0.5 THEN 'removed' ELSE 'kept' END AS status
FROM earlier FULL JOIN later USING (a, b)
WHERE a < b AND greatest(jaccard_before, jaccard_after) >= 0.5
"""


def _correlation_graph_cte(name: str, ratings: str) -> str:
    return f"""
{name} AS (
    SELECT user_a, user_b, count(*) AS n, {sql.PEARSON_EXPR} AS weight,
           sum(hash(movie_id, x::VARCHAR || '|' || y::VARCHAR)::HUGEINT) AS evidence
    FROM (
        SELECT a.user_id AS user_a, b.user_id AS user_b, movie_id,
               a.rating + 0 AS x, b.rating + 0 AS y
        FROM {ratings} a JOIN {ratings} b USING (movie_id) WHERE a.user_id < b.user_id
    )
    GROUP BY user_a, user_b
)"""


USER_PEARSON_REFRESH = f"""
WITH {_MERGED}, {_correlation_graph_cte("earlier", "current")}, {_correlation_graph_cte("later", "merged")}
SELECT user_a, user_b, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after,
       coalesce(earlier.weight, 0) AS weight_before, coalesce(later.weight, 0) AS weight_after
FROM earlier FULL JOIN later USING (user_a, user_b)
WHERE greatest(n_before, n_after) >= 2 AND earlier.evidence IS DISTINCT FROM later.evidence
"""
