"""DuckDB SQL reference queries for ``preparation``."""

from cotaste.plans import inputs_sql as sql

HOLDOUT_TRAIN = f"WITH {sql.SPLIT_CTES} SELECT user_id, movie_id, rating FROM train"

HOLDOUT_COVERAGE = f"""
WITH {sql.SPLIT_CTES},
classified AS (
    SELECT CASE WHEN rating IS NULL THEN 'unrated'
                WHEN user_id NOT IN (SELECT user_id FROM train) THEN 'cold_user'
                WHEN movie_id NOT IN (SELECT movie_id FROM train) THEN 'cold_movie'
                ELSE 'warm' END AS class
    FROM pairs LEFT JOIN current USING (user_id, movie_id)
),
counts AS (
    SELECT (SELECT count(*) FROM test_pairs WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
               AS n_test_rows,
           count(*) AS n_pairs,
           count(*) FILTER (class = 'unrated') AS n_unrated,
           count(*) FILTER (class = 'cold_user') AS n_cold_user,
           count(*) FILTER (class = 'cold_movie') AS n_cold_movie,
           count(*) FILTER (class = 'warm') AS n_warm
    FROM classified
)
SELECT *, 5 AS n_factors, CASE WHEN n_test_rows <= 20500 THEN 12 ELSE 20 END AS n_iterations
FROM counts
"""

TEMPORAL_HOLDOUT = f"""
WITH {sql.CURRENT_CTE}
SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id) - 1 AS n_train
FROM current
QUALIFY n_train > 0 AND row_number() OVER (
    PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1
"""

MOVIE_INDEX = f"""
WITH {sql.RATING_KEYS_CTE}
SELECT DISTINCT movie_id, dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index FROM cells
"""

CHARACTERISTIC_MATRIX = f"""
WITH {sql.RATING_KEYS_CTE}
SELECT user_id, dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index FROM cells
"""

USER_MOVIE_LISTS = """
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(DISTINCT movie_id) AS n_movies
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id
"""

USER_PROFILES = f"""
WITH {sql.SPLIT_CTES}
SELECT user_id, count(*) AS n_ratings,
       list(struct_pack(movie_id, rating) ORDER BY movie_id) AS profile
FROM train GROUP BY user_id
"""

MOVIE_PROFILES = f"""
WITH {sql.SPLIT_CTES},
paged AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_raters,
           ((row_number() OVER (PARTITION BY movie_id ORDER BY user_id) - 1) // 1000)::INTEGER
               AS page_no
    FROM train
)
SELECT movie_id, page_no, n_raters, list(struct_pack(user_id, rating) ORDER BY user_id) AS raters
FROM paged GROUP BY movie_id, page_no, n_raters
"""

USER_MEANS = f"""
WITH {sql.SPLIT_CTES}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(DISTINCT rating) = 1 AS is_constant
FROM train GROUP BY user_id
"""
