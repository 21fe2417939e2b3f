"""The results of the warehouse queries, stated in DuckDB SQL. The tests compare the two."""

# Building blocks, also used by the SQL of the other packages.
VISIT_DATE = r"""CASE WHEN regexp_full_match(log_date, '\d\d-\d\d-\d{4}') AND log_date[7:] <> '0000'
    THEN try_strptime(log_date, '%m-%d-%Y')::DATE END"""

BROWSER = """CASE os WHEN 'Google Android' THEN 'Google Chrome' WHEN 'Apple iOS' THEN 'Safari'
    WHEN 'Apple MacOS' THEN 'Safari' WHEN 'Linux' THEN 'Firefox'
    WHEN 'Microsoft Windows' THEN 'Edge' END"""

SEASON = """CASE month(log_date) % 12 // 3
    WHEN 0 THEN 'Winter' WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' ELSE 'Fall' END"""

POSITIVES = "count(*) FILTER (positive_review = 1)"

PAIRS = f"""
latest_reviews AS (
    SELECT * FROM staged_reviews WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id
        ORDER BY ingest_date DESC, user_id DESC NULLS LAST, positive_review DESC NULLS LAST) = 1
), latest_logs AS (
    SELECT * FROM staged_logs WHERE log_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id
        ORDER BY ingest_date DESC, log_date DESC NULLS LAST, device DESC NULLS LAST,
            location DESC NULLS LAST, os DESC NULLS LAST, phone_number DESC NULLS LAST) = 1
), pairs AS (
    SELECT review_id, user_id, positive_review, log_date AS date_text, {VISIT_DATE} AS log_date,
        device, location, os, {BROWSER} AS browser, phone_number, l.ingest_date AS log_ingest_date
    FROM latest_reviews JOIN latest_logs l ON review_id = log_id
), facts AS (
    SELECT review_id, log_date, device, location, os, browser,
        positive_review::BIGINT AS review_score
    FROM pairs
    WHERE log_date IS NOT NULL AND device IS NOT NULL AND location IS NOT NULL
        AND browser IS NOT NULL AND positive_review IS NOT NULL
)"""

TOKENS = r"regexp_extract_all(lower(coalesce(review_str, '')), '[^ \t\n\v\f\r]+')"

ROW_WORDS = f"""
stop_list AS (SELECT coalesce(list(lower(word)), []) AS stopped FROM stop_words),
row_words AS (
    SELECT raw_reviews.*, {TOKENS} AS tokens,
        list_filter(tokens, lambda token: NOT list_contains(stopped, token)) AS words
    FROM raw_reviews, stop_list
)"""

JOINED_BASE = f"""
WITH {PAIRS}
SELECT user_id, log_date, location, device, os, positive_review, review_id, browser FROM pairs
"""

PLAIN_REVIEW_LOG_JOIN = f"""
SELECT user_id, {VISIT_DATE} AS log_date, location, device, os, positive_review, review_id,
    {BROWSER} AS browser
FROM staged_reviews JOIN staged_logs ON review_id = log_id
"""

DIM_DATE = f"""
WITH {PAIRS}
SELECT row_number() OVER (ORDER BY log_date NULLS FIRST) - 1 AS id_date, log_date,
    day(log_date)::VARCHAR AS day, month(log_date)::VARCHAR AS month,
    year(log_date)::VARCHAR AS year, {SEASON} AS season
FROM pairs GROUP BY log_date
"""

DIM_MEMBERS = f"""
WITH {PAIRS}
SELECT dimension, member,
    row_number() OVER (PARTITION BY dimension ORDER BY member NULLS FIRST) - 1 AS member_id
FROM pairs UNPIVOT INCLUDE NULLS (member FOR dimension IN (device, location, os, browser))
GROUP BY dimension, member
"""

FACT_REVIEWS = f"""
WITH {PAIRS}, keyed AS (
    SELECT review_id,
        dense_rank() OVER (ORDER BY log_date NULLS FIRST) - 1 AS id_log_date,
        dense_rank() OVER (ORDER BY device NULLS FIRST) - 1 AS id_device,
        dense_rank() OVER (ORDER BY location NULLS FIRST) - 1 AS id_location,
        dense_rank() OVER (ORDER BY os NULLS FIRST) - 1 AS id_os,
        dense_rank() OVER (ORDER BY browser NULLS FIRST) - 1 AS id_browser
    FROM pairs
)
SELECT row_number() OVER (ORDER BY review_id) - 1 AS id_movie_analytics,
    id_log_date, id_device, id_location, id_os, id_browser, review_score
FROM facts JOIN keyed USING (review_id)
"""

WAREHOUSE_LOAD = f"""
WITH {PAIRS}
SELECT review_id AS id_movie_analytics, log_date, location, os, browser, review_score FROM facts
"""

WAREHOUSE_CHECK = f"""
WITH {PAIRS}, cells AS (
    SELECT 'fact' AS table_name, unnest(range(1, 7)) AS column_no, 'bigint' AS data_type,
        unnest(['id_movie_analytics', 'id_log_date', 'id_location', 'id_os', 'id_browser',
            'review_score']) AS column_name,
        unnest([review_id::VARCHAR, log_date::VARCHAR, location, os, browser,
            review_score::VARCHAR]) AS cell
    FROM facts
    UNION ALL
    SELECT 'dim_date', unnest(range(1, 7)),
        unnest(['bigint', 'date', 'string', 'string', 'string', 'string']),
        unnest(['id_date', 'log_date', 'day', 'month', 'year', 'season']),
        unnest([id_date::VARCHAR, log_date::VARCHAR, day, month, year, season])
    FROM ({DIM_DATE})
    UNION ALL
    SELECT 'dim_' || dimension, unnest([1, 2]), unnest(['bigint', 'string']),
        unnest(['id_' || dimension, dimension]), unnest([member_id::VARCHAR, member])
    FROM ({DIM_MEMBERS})
)
SELECT table_name, column_name, column_no::INT AS column_no, data_type,
    table_name = 'fact' AS required, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN table_name = 'fact' AND column_no BETWEEN 2 AND 5 THEN 0::BIGINT END AS orphans
FROM cells GROUP BY table_name, column_name, column_no, data_type
"""

ARRIVAL_GATE = """
WITH days AS (
    SELECT unnest(generate_series(min(uploaded_at)::DATE, max(uploaded_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS run_date
    FROM uploads
)
SELECT run_date,
    min(uploaded_at) FILTER (object_name = 'reviews.csv') AS reviews_at,
    min(uploaded_at) FILTER (object_name = 'logs.csv') AS logs_at,
    reviews_at IS NOT NULL AND logs_at IS NOT NULL AS ready,
    CASE WHEN ready THEN greatest(reviews_at, logs_at) END AS start_at
FROM days LEFT JOIN uploads ON uploaded_at::DATE = run_date GROUP BY run_date
"""

STAGING_BACKFILL = f"""
WITH {ROW_WORDS}
SELECT ingest_date, count(*) AS row_count,
    count(*) FILTER (list_contains(words, 'good')) AS positives_before,
    count(*) FILTER (list_contains(words, 'good') OR list_contains(words, 'great')
        AND ingest_date BETWEEN '2023-02-01' AND '2023-02-14') AS positives_after
FROM row_words GROUP BY ingest_date
"""

COMPACTED_LOGS = f"""
WITH {PAIRS}
SELECT * FROM latest_logs JOIN (
    SELECT log_id, count(*) AS copies, min(ingest_date) AS first_ingest_date
    FROM staged_logs GROUP BY log_id
) USING (log_id)
"""

FACT_PERIODS = f"""
WITH days AS (
    SELECT review_id, ingest_date AS day FROM staged_reviews
    UNION SELECT log_id, ingest_date FROM staged_logs
), flags AS (
    SELECT review_id, day, positive_review FROM days JOIN staged_reviews USING (review_id)
    WHERE ingest_date <= day
    QUALIFY row_number() OVER (PARTITION BY review_id, day
        ORDER BY ingest_date DESC, user_id DESC NULLS LAST, positive_review DESC NULLS LAST) = 1
), states AS (
    SELECT review_id, day, {VISIT_DATE} AS visit, device, location, os, {BROWSER} AS browser,
        positive_review::BIGINT AS review_score
    FROM flags JOIN staged_logs ON review_id = log_id AND ingest_date <= day
    QUALIFY row_number() OVER (PARTITION BY review_id, day
        ORDER BY ingest_date DESC, log_date DESC NULLS LAST, device DESC NULLS LAST,
            location DESC NULLS LAST, os DESC NULLS LAST) = 1
), changes AS (
    SELECT *, to_json([visit::VARCHAR, device, location, os, review_score::VARCHAR]) AS state
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY review_id ORDER BY day)
)
SELECT review_id, day AS valid_from,
    lead(day) OVER (PARTITION BY review_id ORDER BY day) AS valid_to,
    visit AS log_date, device, location, os, browser, review_score
FROM changes
QUALIFY visit IS NOT NULL AND device IS NOT NULL AND location IS NOT NULL
    AND browser IS NOT NULL AND review_score IS NOT NULL
"""
