"""DuckDB SQL reference queries for ``neighbors``."""

from cotaste.plans import inputs_sql as sql

_NEIGHBORS = """
neighbors AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(weight, 9) DESC, neighbor_id)::INTEGER AS place
    FROM weights WHERE weight > 0 AND n_shared >= 5 QUALIFY place <= 20
)"""

USER_PEARSON = f"""
WITH {sql.SPLIT_CTES}, {sql.weights()}
SELECT user_id AS user_a, neighbor_id AS user_b, n_shared, weight,
       own_mean AS mean_a, neighbor_mean AS mean_b
FROM weights WHERE user_id < neighbor_id
"""

USER_TOP_NEIGHBORS = f"""
WITH {sql.SPLIT_CTES}, {sql.weights()}, {_NEIGHBORS}
SELECT user_id, place, neighbor_id, n_shared, weight FROM neighbors
"""

CO_RATINGS = f"""
WITH {sql.SPLIT_CTES}, {sql.weights()}, {_NEIGHBORS},
closest AS (
    SELECT DISTINCT least(user_id, neighbor_id) AS user_a, greatest(user_id, neighbor_id) AS user_b
    FROM neighbors WHERE place = 1
)
SELECT user_a, user_b, a.movie_id, a.rating AS rating_a, b.rating AS rating_b
FROM closest
JOIN train a ON a.user_id = user_a
JOIN train b ON b.user_id = user_b AND b.movie_id = a.movie_id
"""

USER_CF_PREDICT = (
    f"WITH {sql.SPLIT_CTES}, {sql.prediction_ctes()} SELECT * FROM predictions"
)

MOVIE_CF_PREDICT = f"""
WITH {sql.SPLIT_CTES}, {sql.prediction_ctes("movie_id", "user_id")} SELECT * FROM predictions
"""

USER_KNN_PREDICT = f"""
WITH {sql.SPLIT_CTES}, {sql.prediction_ctes()},
nearest AS (
    SELECT * FROM votes WHERE weight > 0
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY round(weight, 9) DESC, n_shared DESC, neighbor_id) <= 20
)
SELECT user_id, movie_id, count(weight) AS n_neighbors,
       mean_rating + coalesce(sum(contribution) / sum(weight), 0) AS prediction
FROM pairs JOIN means USING (user_id) LEFT JOIN nearest USING (user_id, movie_id)
GROUP BY user_id, movie_id, mean_rating
"""

NEIGHBOR_CONTRIBUTIONS = f"""
WITH {sql.SPLIT_CTES}, {sql.prediction_ctes()}
SELECT user_id, movie_id,
       row_number() OVER (
           PARTITION BY user_id, movie_id
           ORDER BY round(abs(contribution), 9) DESC, neighbor_id)::INTEGER AS place,
       neighbor_id, weight, contribution,
       sum(abs(weight)) OVER (PARTITION BY user_id, movie_id) AS total_weight
FROM votes QUALIFY place <= 5
"""

USER_CF_RECOMMEND = f"""
WITH {sql.CURRENT_CTE}, train AS (SELECT * FROM current), {sql.weights()}, {_NEIGHBORS},
means AS (SELECT user_id, avg(rating) AS mean_rating FROM train GROUP BY user_id),
scores AS (
    SELECT n.user_id, t.movie_id, count(*) AS n_neighbors,
           mean_rating + sum(weight * (t.rating - neighbor_mean)) / sum(weight) AS score
    FROM neighbors n JOIN means USING (user_id) JOIN train t ON t.user_id = n.neighbor_id
    GROUP BY n.user_id, t.movie_id, mean_rating
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER
           AS place,
       movie_id, n_neighbors, score
FROM scores ANTI JOIN train USING (user_id, movie_id) QUALIFY place <= 10
"""

_SWEEPS = ",".join(f"""
movies_{iteration} AS MATERIALIZED (
    SELECT movie_id, sum(rating - g - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id
),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(rating - g - bias) / (count(*) + 5) AS bias
    FROM centred JOIN movies_{iteration} USING (movie_id) GROUP BY user_id
)""" for iteration in range(1, 11))

BIAS_BASELINE_PREDICT = f"""
WITH {sql.SPLIT_CTES},
centred AS MATERIALIZED (SELECT *, avg(rating) OVER () AS g FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train), {_SWEEPS}
SELECT user_id, movie_id, coalesce(u.bias, 0) AS user_bias, coalesce(m.bias, 0) AS movie_bias,
       (SELECT avg(rating) FROM train) + user_bias + movie_bias AS prediction
FROM pairs LEFT JOIN users_10 u USING (user_id) LEFT JOIN movies_10 m USING (movie_id)
"""
