"""DuckDB SQL reference queries for ``similarity``."""

from cotaste.plans import inputs_sql as sql

MINHASH_VALUES = f"""
WITH cells AS (SELECT * FROM ratings WHERE user_id IS NOT NULL), {sql.SIGNATURE_CTES}
SELECT user_id, k AS hash_index, value AS hash_value FROM hashes
"""

MINHASH_SIGNATURES = (
    f"WITH {sql.RATING_KEYS_CTE}, {sql.SIGNATURE_CTES} SELECT * FROM signatures"
)

LSH_BAND_INDEX = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.SIGNATURE_CTES}
SELECT *, count(*) OVER (PARTITION BY band, band_key) AS bucket_size FROM bands
"""

LSH_CANDIDATES = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.SIGNATURE_CTES} SELECT a AS movie_a, b AS movie_b, n_bands FROM candidates
"""

SIMILAR_MOVIES = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.SIGNATURE_CTES}, {sql.jaccard_cte()}
SELECT a AS movie_a, b AS movie_b, n_intersection, n_union, jaccard
FROM candidates JOIN jaccards USING (a, b) WHERE jaccard >= 0.5
"""

SIMILAR_MOVIES_EXACT = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.jaccard_cte()}
SELECT a AS movie_a, b AS movie_b, n_intersection, n_union, jaccard
FROM jaccards WHERE a < b AND jaccard >= 0.5
"""

SIMILAR_USERS = f"""
WITH {sql.RATING_KEYS_CTE},
histories AS (SELECT * FROM cells QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
{sql.jaccard_cte(cells="histories", owner="user_id", member="movie_id")}
SELECT a AS user_a, b AS user_b, n_intersection AS n_shared, jaccard
FROM jaccards WHERE a < b AND jaccard >= 0.5
"""

LSH_RECALL_REPORT = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.SIGNATURE_CTES}, {sql.jaccard_cte()},
truth AS (
    SELECT 10 * n_intersection // n_union AS tenth, jaccard, n_bands
    FROM jaccards LEFT JOIN candidates USING (a, b) WHERE a < b
)
SELECT tenth::INTEGER AS tenth, count(jaccard) AS n_true, count(n_bands) AS n_found,
       count(n_bands) / nullif(count(jaccard), 0) AS recall,
       avg(1 - (1 - jaccard ** 2) ** 5) AS expected_recall
FROM range(5, 11) tenths(tenth) LEFT JOIN truth USING (tenth) GROUP BY tenth
"""

LSH_LAYOUT_TUNING = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.SIGNATURE_CTES}, {sql.jaccard_cte()},
layouts(n_bands, band_rows) AS (VALUES (10, 1), (5, 2), (3, 3), (2, 5)),
keyed AS (
    SELECT n_bands, movie_id, k // band_rows AS band, list(value ORDER BY k) AS band_key
    FROM minima JOIN layouts ON k < n_bands * band_rows GROUP BY n_bands, movie_id, band
),
listed AS (
    SELECT DISTINCT n_bands, l.movie_id AS a, r.movie_id AS b
    FROM keyed l JOIN keyed r USING (n_bands, band, band_key) WHERE l.movie_id < r.movie_id
),
truth AS (SELECT a, b, jaccard FROM jaccards WHERE a < b AND jaccard >= 0.5),
counts AS (
    SELECT n_bands, band_rows, count(a) AS n_candidates,
           (SELECT count(*) FROM truth) AS n_true, count(jaccard) AS n_found
    FROM layouts LEFT JOIN listed USING (n_bands) LEFT JOIN truth USING (a, b)
    GROUP BY n_bands, band_rows
)
SELECT *, n_found / nullif(n_candidates, 0) AS hit_rate, n_found / nullif(n_true, 0) AS recall
FROM counts
"""

IDENTICAL_AUDIENCE_GROUPS = f"""
WITH {sql.RATING_KEYS_CTE},
audiences AS (SELECT movie_id, list(user_id ORDER BY user_id) AS users FROM cells GROUP BY movie_id)
SELECT movie_id, min(movie_id) OVER same AS group_id, count(*) OVER same AS group_size,
       len(users) AS n_users
FROM audiences WINDOW same AS (PARTITION BY users) QUALIFY group_size > 1
"""

SIMILAR_MOVIE_CLUSTERS = f"""
WITH RECURSIVE {sql.RATING_KEYS_CTE}, {sql.jaccard_cte()},
links AS MATERIALIZED (SELECT a AS movie_id, b FROM jaccards WHERE jaccard >= 0.5),
reached(movie_id, other) AS (
    SELECT DISTINCT movie_id, movie_id FROM cells
    UNION
    SELECT r.movie_id, l.b FROM reached r JOIN links l ON l.movie_id = r.other
)
SELECT movie_id, min(other) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links l WHERE l.movie_id = r.movie_id) AS n_links
FROM reached r GROUP BY movie_id
"""

MOVIE_TOP_NEIGHBORS = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.jaccard_cte()},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b)::INTEGER AS place
    FROM jaccards QUALIFY place <= 10
)
SELECT a AS movie_id, place, b AS neighbor_id, title AS neighbor_title,
       n_intersection AS n_shared, jaccard
FROM ranked LEFT JOIN movies ON movies.movie_id = b
"""

SIMILAR_MOVIE_PREDICT = f"""
WITH {sql.SPLIT_CTES}, {sql.jaccard_cte(cells="train")}
SELECT p.user_id, p.movie_id, count(jaccard) AS n_neighbors,
       coalesce(sum(jaccard * rating) / sum(jaccard), avg(rating)) AS prediction
FROM pairs p
JOIN train t ON t.user_id = p.user_id
LEFT JOIN jaccards ON a = p.movie_id AND b = t.movie_id
GROUP BY p.user_id, p.movie_id
"""

SIMILAR_MOVIE_RECOMMEND = f"""
WITH {sql.RATING_KEYS_CTE}, {sql.jaccard_cte()},
scores AS (
    SELECT user_id, b AS movie_id, sum(jaccard) AS score,
           first(a ORDER BY jaccard DESC, a) AS because_of
    FROM cells JOIN jaccards ON a = movie_id WHERE jaccard >= 0.5 GROUP BY user_id, b
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER
           AS place,
       movie_id, score, because_of
FROM scores ANTI JOIN cells USING (user_id, movie_id) QUALIFY place <= 10
"""

PAIR_JACCARD = f"""
WITH {sql.RATING_KEYS_CTE},
audiences AS (SELECT movie_id, list(user_id) AS users FROM cells GROUP BY movie_id),
counts AS (
    SELECT request_id, movie_a, movie_b,
           len(list_intersect(coalesce(a.users, []), coalesce(b.users, []))) AS n_intersection,
           len(list_distinct(coalesce(a.users, []) || coalesce(b.users, []))) AS n_union
    FROM pair_requests
    LEFT JOIN audiences a ON a.movie_id = movie_a
    LEFT JOIN audiences b ON b.movie_id = movie_b
    WHERE movie_a IS NOT NULL AND movie_b IS NOT NULL
)
SELECT *, n_intersection / nullif(n_union, 0) AS jaccard FROM counts
"""

SIMILAR_REQUESTED_PAIRS = f"SELECT * FROM ({PAIR_JACCARD}) WHERE jaccard >= 0.5"
