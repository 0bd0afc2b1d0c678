"""DuckDB SQL equivalents of the ``ingest`` reports."""

from cotaste.plans import inputs_sql as sql

DROP_HEADER_ROWS = """
SELECT line_id, file_name, line FROM rating_lines
QUALIFY line <> first_value(line) OVER (PARTITION BY file_name ORDER BY line_id)
"""

READ_RATINGS = f"""
WITH {sql.parsed_lines_cte("rating_lines")}
SELECT line_id, user_id, movie_id, rating
FROM parsed_rating_lines WHERE {sql.HAS_IDS} AND rating IS NOT NULL
"""

READ_TEST_PAIRS = f"""
WITH {sql.parsed_lines_cte("test_lines")}
SELECT user_id, movie_id, count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed_test_lines WHERE {sql.HAS_IDS} GROUP BY user_id, movie_id
"""

VALIDATE_INPUT_FILES = f"""
WITH {sql.parsed_lines_cte("rating_lines")}, {sql.parsed_lines_cte("test_lines")},
classified AS (
    SELECT source, file_name, is_header,
           CASE WHEN n_fields < width THEN 'short'
                WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                WHEN width = 3 AND rating IS NULL THEN 'bad_rating'
                ELSE 'accepted' END AS class
    FROM (
        SELECT 'rating_lines' AS source, 3 AS width, * FROM parsed_rating_lines
        UNION ALL SELECT 'test_lines', 2, * FROM parsed_test_lines
    )
)
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_header,
       count(*) FILTER (NOT is_header AND class = 'short') AS n_short,
       count(*) FILTER (NOT is_header AND class = 'bad_id') AS n_bad_id,
       count(*) FILTER (NOT is_header AND class = 'bad_rating') AS n_bad_rating,
       count(*) FILTER (NOT is_header AND class = 'accepted') AS n_accepted,
       bool_or(is_header AND class = 'accepted') AS header_is_data
FROM classified GROUP BY source, file_name
"""

LOAD_CURRENT_RATINGS = f"""
WITH {sql.CURRENT_CTE},
versions AS (
    SELECT user_id, movie_id, count(DISTINCT rating_id) AS n_versions
    FROM ratings WHERE isfinite(rating) GROUP BY user_id, movie_id
)
SELECT * FROM current JOIN versions USING (user_id, movie_id)
"""

SORTED_RATINGS_EXPORT = f"""
WITH {sql.CURRENT_CTE}
SELECT row_number() OVER (ORDER BY user_id, movie_id) AS line_no, user_id, movie_id, rating
FROM current
"""

RATINGS_AUDIT = """
WITH entries AS (SELECT DISTINCT * FROM ratings),
cells AS (
    SELECT user_id, movie_id, count(*) AS n FROM entries
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id
),
counts AS (
    SELECT (SELECT count(*) FROM ratings) AS n_rows,
           (SELECT count(*) - count(DISTINCT rating_id) FROM ratings) AS n_redelivered,
           count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS n_null_id,
           count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS n_no_rating,
           count(*) FILTER (
               isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
           ) AS n_off_scale,
           (SELECT count(movie_id) FROM entries ANTI JOIN movies USING (movie_id))
               AS n_unknown_movie,
           (SELECT count(DISTINCT user_id) FROM cells) AS n_users,
           (SELECT count(DISTINCT movie_id) FROM cells) AS n_movies,
           (SELECT count(*) FROM cells) AS n_cells,
           (SELECT count(*) FROM cells WHERE n > 1) AS n_repeated_cells
    FROM entries
)
SELECT *, n_cells / nullif(n_users * n_movies, 0) AS density FROM counts
"""
