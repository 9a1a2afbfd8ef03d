"""Reference SQL for the episode reports, written for DuckDB over the ``episodes`` table."""

SEASON_MEANS = """
SELECT CAST(season AS INTEGER) AS season, avg(imdb_rating) AS mean_rating
FROM episodes GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CHART_SERIES = f"""
WITH means AS ({SEASON_MEANS})
SELECT list(season ORDER BY season NULLS FIRST) AS xs, list(mean_rating ORDER BY season NULLS FIRST) AS ys FROM means
"""

_RATED = "CASE WHEN NOT isnan(imdb_rating) THEN imdb_rating END"

SEASON_STATS = f"""
SELECT season, count(*) AS episodes, count({_RATED}) AS rated, min({_RATED}) AS min_rating,
    max({_RATED}) AS max_rating, avg({_RATED}) AS mean_rating, stddev_samp({_RATED}) AS sd_rating
FROM episodes GROUP BY season ORDER BY season NULLS FIRST
"""

TOP_EPISODES = """
SELECT season, CAST(rank AS INTEGER) AS rank, episode_id, title, imdb_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY imdb_rating DESC, episode_id) AS rank
    FROM episodes WHERE season IS NOT NULL AND imdb_rating IS NOT NULL AND NOT isnan(imdb_rating))
WHERE rank <= 3
"""

RATING_TREND = f"""
WITH points AS (
    SELECT CAST(season AS DOUBLE) AS x, mean_rating AS y FROM ({SEASON_STATS})
    WHERE season IS NOT NULL AND mean_rating IS NOT NULL)
SELECT count(*) AS seasons,
    CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM points
"""
