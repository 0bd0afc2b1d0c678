"""DuckDB SQL equivalents of the ``accuracy`` reports."""

from cotaste.plans import inputs_sql as sql
from cotaste.plans.neighbors_sql import BIAS_BASELINE_PREDICT

_SCORED = f"{sql.SPLIT_CTES}, {sql.prediction_ctes()}, {sql.SCORED_CTE}"

BASELINE_EVALUATION_REPORT = f"""
WITH {sql.SPLIT_CTES},
held AS (SELECT * FROM current SEMI JOIN pairs USING (user_id, movie_id)),
errors AS (
    SELECT 'global_mean' AS model, rating - (SELECT avg(rating) FROM train) AS error FROM held
    UNION ALL
    SELECT 'user_mean', rating - (SELECT avg(rating) FROM train WHERE user_id = h.user_id)
    FROM held h
    UNION ALL
    SELECT 'movie_mean', rating - (SELECT avg(rating) FROM train WHERE movie_id = h.movie_id)
    FROM held h
    UNION ALL
    SELECT unnest(['global_mean', 'user_mean', 'movie_mean']), NULL
)
SELECT model, unnest([1, 2, 3, 4, 5, 6]) AS line_no,
       unnest(['>=0 and < 1', '>=1 and < 2', '>=2 and < 3', '>=3 and < 4', '>=4', 'RMSE']) AS label,
       unnest([n_0, n_1, n_2, n_3, n_4, rmse]) AS figure
FROM (SELECT model, {sql.ERROR_SUMMARY} FROM errors GROUP BY model)
"""

BIAS_BASELINE_RMSE = f"""
WITH predictions AS ({BIAS_BASELINE_PREDICT}), {sql.CURRENT_CTE}, {sql.SCORED_CTE}
SELECT count(error) AS n, sqrt(avg(error * error)) AS rmse FROM scored
"""

MOVIE_CF_ERROR_HISTOGRAM = f"""
WITH {sql.SPLIT_CTES}, {sql.prediction_ctes("movie_id", "user_id")}, {sql.SCORED_CTE}
SELECT unnest([0, 1, 2, 3, 4]) AS bucket, unnest([n_0, n_1, n_2, n_3, n_4]) AS n
FROM (SELECT {sql.ERROR_SUMMARY} FROM scored)
"""

USER_CF_EVALUATE = f"WITH {_SCORED} SELECT {sql.ERROR_SUMMARY} FROM scored"

PREDICTION_ERRORS = f"""
WITH {_SCORED} SELECT *, abs(error) AS abs_error, error * error AS squared_error FROM scored
"""

USER_CF_WORST_ERRORS = f"""
WITH {_SCORED}
SELECT row_number() OVER (ORDER BY round(abs(error), 9) DESC, user_id, movie_id)::INTEGER AS place,
       *, error * error AS squared_error
FROM scored QUALIFY place <= 100
"""

USER_CF_ERRORS_BY_SUPPORT = f"""
WITH {_SCORED},
counted AS (
    SELECT error,
           (SELECT count(*) FROM train WHERE user_id = s.user_id) AS of_user,
           (SELECT count(*) FROM train WHERE movie_id = s.movie_id) AS of_movie
    FROM scored s
)
SELECT list_max([step FOR step IN [0, 1, 5, 20, 100] IF step <= of_user]) AS user_support,
       list_max([step FOR step IN [0, 1, 5, 20, 100] IF step <= of_movie]) AS movie_support,
       count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM counted GROUP BY user_support, movie_support
"""

USER_CF_ERRORS_BY_GENRE = f"""
WITH {_SCORED},
tagged AS (
    SELECT DISTINCT movie_id,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies)
    WHERE trim(name, ' ') <> ''
)
SELECT coalesce(name, '(none)') AS genre, count(*) AS n, sqrt(avg(error * error)) AS rmse
FROM scored LEFT JOIN tagged USING (movie_id) GROUP BY genre
"""

USER_CF_RANKING_QUALITY = f"""
WITH {_SCORED},
placed AS (
    SELECT user_id, greatest(actual, 0) AS gain,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS predicted,
           row_number() OVER (PARTITION BY user_id ORDER BY actual DESC) AS ideal
    FROM scored
)
SELECT user_id, count(*) AS n,
       sum(gain / log2(predicted + 1)) FILTER (predicted <= 10)
       / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
FROM placed GROUP BY user_id HAVING count(*) >= 2
"""

USER_CF_OVERLAP_TUNING = f"""
WITH {sql.SPLIT_CTES}, {sql.prediction_ctes()},
trials AS (
    SELECT *, unnest([2, 3, 5, 10, 20]) AS min_shared
    FROM pairs JOIN current USING (user_id, movie_id) JOIN means USING (user_id)
),
shifted AS (
    SELECT min_shared, rating - mean_rating AS residual,
           sum(contribution) FILTER (n_shared >= min_shared)
           / sum(abs(weight)) FILTER (n_shared >= min_shared) AS shift
    FROM trials LEFT JOIN votes USING (user_id, movie_id)
    GROUP BY min_shared, user_id, movie_id, residual
)
SELECT min_shared, count(residual) AS n, count(residual) - count(shift) AS n_fallback,
       sqrt(avg((residual - coalesce(shift, 0)) ** 2)) AS rmse
FROM unnest([2, 3, 5, 10, 20]) levels(min_shared) LEFT JOIN shifted USING (min_shared)
GROUP BY min_shared
"""

USER_CF_CROSS_VALIDATION = " UNION ALL ".join(f"""(
WITH {sql.CURRENT_CTE},
pairs AS (SELECT user_id, movie_id FROM current WHERE (rating_id % 5 + 5) % 5 = {fold}),
{sql.TRAIN_CTE}, {sql.prediction_ctes()}, {sql.SCORED_CTE}
SELECT {fold} AS fold, (SELECT count(*) FROM pairs) AS n_held, count(*) AS n,
       sqrt(avg(error * error)) AS rmse
FROM scored
)""" for fold in range(5))
