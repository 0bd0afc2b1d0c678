"""Shared DuckDB SQL common table expressions (CTEs) used by the other ``*_sql`` modules.

They favor clarity over performance and are only suitable for small tables.
"""

CURRENT_CTE = """
current AS (
    SELECT DISTINCT user_id, movie_id, rating_id, rating, rated_at
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY rating_id = max(rating_id) OVER (PARTITION BY user_id, movie_id)
)"""

PAIRS_CTE = """
pairs AS (
    SELECT DISTINCT user_id, movie_id FROM test_pairs
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)"""

TRAIN_CTE = """
train AS (SELECT * FROM current ANTI JOIN pairs USING (user_id, movie_id))"""

SPLIT_CTES = f"{CURRENT_CTE}, {PAIRS_CTE}, {TRAIN_CTE}"

PEARSON_EXPR = """
coalesce(
    (count(x + y) * sum(x * y) - sum(x + 0 * y) * sum(y + 0 * x))
    / sqrt(nullif(
        (count(x + y) * sum(x * x + 0 * y) - sum(x + 0 * y) ** 2)
        * (count(x + y) * sum(y * y + 0 * x) - sum(y + 0 * x) ** 2), 0)),
    0)"""


def weights(owner: str = "user_id", join_key: str = "movie_id") -> str:
    """Build the ``weights`` CTE of Pearson correlations between ``owner`` values in ``train``.

    Includes both directions of each pair that shares at least two ``join_key`` values.
    """
    return f"""
weights AS (
    SELECT {owner}, neighbor_id, count(*) AS n_shared, {PEARSON_EXPR} AS weight,
           avg(x) AS own_mean, avg(y) AS neighbor_mean
    FROM (
        SELECT a.{owner}, b.{owner} AS neighbor_id, a.rating AS x, b.rating AS y
        FROM train a JOIN train b ON a.{join_key} = b.{join_key} AND a.{owner} <> b.{owner}
    )
    GROUP BY {owner}, neighbor_id
    HAVING count(*) >= 2
)"""


def prediction_ctes(owner: str = "user_id", join_key: str = "movie_id") -> str:
    """Build the CTEs that predict ratings for ``pairs`` from ``train``.

    Defines ``weights``, ``means``, ``votes`` and ``predictions``.
    """
    return f"""{weights(owner, join_key)},
means AS (SELECT {owner}, avg(rating) AS mean_rating FROM train GROUP BY {owner}),
votes AS (
    SELECT p.user_id, p.movie_id, w.neighbor_id, w.n_shared, w.weight,
           w.weight * (t.rating - w.neighbor_mean) AS contribution
    FROM pairs p
    JOIN train t ON t.{join_key} = p.{join_key}
    JOIN weights w ON w.{owner} = p.{owner} AND w.neighbor_id = t.{owner}
    WHERE w.weight <> 0
),
predictions AS (
    SELECT user_id, movie_id, count(weight) AS n_neighbors,
           mean_rating + coalesce(sum(contribution) / sum(abs(weight)), 0) AS prediction
    FROM pairs JOIN means USING ({owner}) LEFT JOIN votes USING (user_id, movie_id)
    GROUP BY user_id, movie_id, mean_rating
)"""


SCORED_CTE = """
scored AS (
    SELECT user_id, movie_id, rating AS actual, prediction, rating - prediction AS error
    FROM predictions JOIN current USING (user_id, movie_id)
)"""

ERROR_SUMMARY = """
    count(error) AS n,
    count(*) FILTER (floor(round(abs(error), 9)) = 0) AS n_0,
    count(*) FILTER (floor(round(abs(error), 9)) = 1) AS n_1,
    count(*) FILTER (floor(round(abs(error), 9)) = 2) AS n_2,
    count(*) FILTER (floor(round(abs(error), 9)) = 3) AS n_3,
    count(*) FILTER (round(abs(error), 9) >= 4) AS n_4,
    sqrt(avg(error * error)) AS rmse"""

RATING_KEYS_CTE = """
cells AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)"""


def jaccard_cte(
    name: str = "jaccards",
    cells: str = "cells",
    owner: str = "movie_id",
    member: str = "user_id",
) -> str:
    """Build a CTE of Jaccard similarities between ``owner`` values that share a ``member``.

    Selects ``a, b, n_intersection, n_union, jaccard`` for both directions of each pair.
    """
    return f"""
{name} AS (
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY {owner}) AS size FROM {cells})
    SELECT l.{owner} AS a, r.{owner} AS b, count(*) AS n_intersection,
           l.size + r.size - count(*) AS n_union,
           count(*) / (l.size + r.size - count(*)) AS jaccard
    FROM sized l JOIN sized r ON l.{member} = r.{member} AND l.{owner} <> r.{owner}
    GROUP BY l.{owner}, r.{owner}, l.size, r.size
)"""


SIGNATURE_CTES = """
hashes AS (
    SELECT user_id, k::INTEGER AS k, ((
        (1 + ('0x' || md5('42:a:' || k)[:15])::BIGINT % 2147483646)::HUGEINT
        * ('0x' || md5(user_id::VARCHAR)[:15])::BIGINT
        + ('0x' || md5('42:b:' || k)[:15])::BIGINT % 2147483647
    ) % 2147483647)::BIGINT AS value
    FROM (SELECT user_id, unnest(range(10)) AS k FROM (SELECT DISTINCT user_id FROM cells))
),
minima AS (
    SELECT movie_id, k, min(value) AS value, count(*) AS n_users
    FROM cells JOIN hashes USING (user_id) GROUP BY movie_id, k
),
signatures AS (
    SELECT movie_id, n_users, list(value ORDER BY k) AS signature
    FROM minima GROUP BY movie_id, n_users
),
bands AS (
    SELECT movie_id, k // 2 AS band, list(value ORDER BY k) AS band_key
    FROM minima GROUP BY movie_id, band
),
candidates AS (
    SELECT l.movie_id AS a, r.movie_id AS b, count(*)::INTEGER AS n_bands
    FROM bands l JOIN bands r USING (band, band_key)
    WHERE l.movie_id < r.movie_id GROUP BY a, b
)"""


def last_changes_cte(condition: str = "is_delete OR isfinite(rating)") -> str:
    """Build the ``last_changes`` CTE: the latest change matching ``condition`` per rating key."""
    return f"""
last_changes AS (
    SELECT * FROM rating_changes
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ({condition})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""


def parsed_lines_cte(table: str) -> str:
    """Build the ``parsed_<table>`` CTE, which parses lines into typed fields (null if malformed)."""
    return rf"""
parsed_{table} AS (
    SELECT line_id, file_name, is_header, len(f) AS n_fields,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
                THEN try_cast(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+')
                THEN try_cast(f[2] AS BIGINT) END AS movie_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(f[3] AS DOUBLE))
                THEN try_cast(f[3] AS DOUBLE) END AS rating
    FROM (
        SELECT *, [trim(part, ' ' || chr(9)) FOR part IN string_split(line, ',')] AS f,
               line = first_value(line) OVER (PARTITION BY file_name ORDER BY line_id) AS is_header
        FROM {table}
    )
)"""


HAS_IDS = "NOT is_header AND user_id IS NOT NULL AND movie_id IS NOT NULL"
