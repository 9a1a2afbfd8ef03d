"""Reference SQL for the app catalogue reports, written for DuckDB over the raw ``app_catalog`` table."""

_INSTALLS = "TRY_CAST(nullif(regexp_extract(replace(installs, ',', ''), '[0-9]+', 0), '') AS INTEGER)"


def _clean(price: str) -> str:
    return f"""
SELECT app, category, coalesce(rating, 'Unknown') AS rating, reviews, size, {_INSTALLS} AS installs,
    coalesce(type, 'Unknown') AS type, {price} AS price, content_rating, genres, last_updated, current_ver,
    android_ver, coalesce(android_ver = 'Varies with device', false) AS varies_by_device,
    CASE WHEN {_INSTALLS} < 50000 THEN 'Baja' WHEN {_INSTALLS} < 1000000 THEN 'Media'
         WHEN {_INSTALLS} < 50000000 THEN 'Alta' WHEN {_INSTALLS} IS NOT NULL THEN 'Muy Alta'
         ELSE 'Unknown' END AS download_tier
FROM app_catalog
WHERE app <> 'Pixel Frame Touch Wi-Fi Deluxe'
"""


_PRICE = r"""CASE WHEN contains(price, '$')
    THEN TRY_CAST(nullif(regexp_extract(price, '\$(\d+\.\d{2})', 1), '') AS DOUBLE)
    ELSE TRY_CAST(price AS DOUBLE) END"""
_PRICE_OPTIONAL_CENTS = r"""CASE WHEN contains(price, '$')
    THEN TRY_CAST(nullif(regexp_extract(price, '\$(\d+(\.\d{2})?)', 1), '') AS DOUBLE)
    ELSE TRY_CAST(price AS DOUBLE) END"""

# The cleaned catalogue with the price as a number.
CLEAN_CATALOG = _clean(_PRICE)

_WITH_CLEAN = f"WITH clean AS ({CLEAN_CATALOG})\n"

TOP_RATED = _WITH_CLEAN + "SELECT * FROM clean WHERE download_tier = 'Muy Alta' AND TRY_CAST(rating AS DOUBLE) > 4.5"

TOP_FREE = _WITH_CLEAN + "SELECT * FROM clean WHERE download_tier = 'Muy Alta' AND type = 'Free'"

PRICE_BAND = _WITH_CLEAN + "SELECT * FROM clean WHERE price > 0 AND price < 13"

PRICE_BAND_TEXT = (
    f"WITH clean AS ({_clean('price')})\n"
    + f"SELECT * FROM clean WHERE ({_PRICE_OPTIONAL_CENTS}) > 0 AND ({_PRICE_OPTIONAL_CENTS}) < 13"
)

# md5 hex prefix below 0.1 * 2^32 is the same as the prefix text being at most '19999999'.
HASH_SAMPLE = _WITH_CLEAN + "SELECT * FROM clean WHERE substr(md5('123:' || app), 1, 8) <= '19999999'"

_VALID_RATING = (
    "CASE WHEN NOT isnan(TRY_CAST(rating AS DOUBLE)) AND TRY_CAST(rating AS DOUBLE) BETWEEN 1 AND 5 "
    "THEN TRY_CAST(rating AS DOUBLE) END"
)

CATEGORY_SUMMARY = (
    _WITH_CLEAN
    + f"""SELECT category, count(*) AS rows, count(DISTINCT app) AS apps, count({_VALID_RATING}) AS rated,
    avg({_VALID_RATING}) AS mean_rating, count(*) FILTER (WHERE type = 'Free') / count(*) AS free_share,
    CAST(coalesce(sum(installs), 0) AS BIGINT) AS total_installs
FROM clean GROUP BY category"""
)

TIER_COUNTS = (
    _WITH_CLEAN
    + "SELECT download_tier, type, count(*) AS rows, count(DISTINCT app) AS apps FROM clean GROUP BY ALL"
)

PAID_PRICE_STATS = (
    _WITH_CLEAN
    + """SELECT category, count(*) AS paid_rows, avg(price) AS mean_price, max(price) AS max_price
FROM clean WHERE price > 0 GROUP BY category"""
)

CATEGORY_LEADERS = (
    _WITH_CLEAN
    + """, per_app AS (
    SELECT category, app, max({rating}) AS rating,
        max(CASE WHEN regexp_full_match(reviews, '[0-9]+') THEN TRY_CAST(reviews AS BIGINT) END) AS reviews
    FROM clean GROUP BY category, app)
SELECT category, CAST(rank AS INTEGER) AS rank, app, rating, reviews FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY rating DESC, reviews DESC NULLS LAST, app) AS rank
    FROM per_app WHERE rating IS NOT NULL)
WHERE rank <= 5""".format(rating=_VALID_RATING)
)

_WORDS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{Nd}}]+')"

APP_SEARCH = (
    _WITH_CLEAN
    + f""", parts AS (SELECT DISTINCT app, app AS part, true AS name FROM clean UNION SELECT app, genres, false FROM clean WHERE genres IS NOT NULL),
texts AS (SELECT app, flatten(list({_WORDS.format("part")})) AS words FROM parts GROUP BY app),
asked AS (
    SELECT search, unnest(list_distinct({_WORDS.format("search")})) AS word
    FROM (SELECT unnest(['game for kids', 'EDUCATION lite', 'ñandú']) AS search)),
found AS (
    SELECT search, app, word, len(list_filter(words, lambda x: x = word)) AS f, len(words) AS size
    FROM texts CROSS JOIN asked WHERE list_contains(words, word)),
held AS (SELECT word, count(DISTINCT app) AS n FROM found GROUP BY word)
SELECT search, app, sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5)) * 2.2 * f
    / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM texts)))) AS score
FROM found JOIN held USING (word) GROUP BY search, app"""
)
