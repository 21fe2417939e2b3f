"""The results of the reports, stated in DuckDB SQL. The tests compare the two."""

from reelmart.plans.sql import PAIRS, POSITIVES, SEASON

CALENDAR_ROLLUP = f"""
WITH {PAIRS}
SELECT CASE grouping(year, season, month) WHEN 0 THEN 'month' WHEN 1 THEN 'season'
        WHEN 3 THEN 'year' ELSE 'total' END AS grain,
    year, season, month, count(*) AS reviews, {POSITIVES} AS positives,
    positives / reviews AS positive_share
FROM (
    SELECT *, year(log_date)::INT AS year, {SEASON} AS season, month(log_date)::INT AS month
    FROM pairs WHERE log_date IS NOT NULL
) GROUP BY ROLLUP (year, season, month) HAVING reviews > 0
"""

DAILY_SCORE_TREND = f"""
WITH {PAIRS}, days AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
        AS log_date
    FROM staged_reviews
), counts AS (
    SELECT log_date, count(review_id) AS reviews, {POSITIVES} AS positives
    FROM days LEFT JOIN pairs USING (log_date) GROUP BY log_date
)
SELECT *, sum(positives) OVER week / nullif(sum(reviews) OVER week, 0) AS share_7d,
    sum(reviews) OVER (ORDER BY log_date)::BIGINT AS reviews_to_date
FROM counts WINDOW week AS (ORDER BY log_date RANGE INTERVAL 6 DAY PRECEDING)
"""

PLATFORM_CUBE = f"""
WITH {PAIRS}
SELECT grouping(device, os, browser)::INT AS rolled_up, device, os, browser, count(*) AS reviews,
    count(DISTINCT user_id) AS reviewers, {POSITIVES} AS positives
FROM pairs GROUP BY CUBE (device, os, browser) HAVING reviews > 0
"""

BROWSER_MIX_BY_MONTH = f"""
WITH {PAIRS}
SELECT date_trunc('month', log_date)::DATE AS month_start, device,
    count(*) FILTER (browser = 'Google Chrome') AS chrome,
    count(*) FILTER (browser = 'Safari') AS safari,
    count(*) FILTER (browser = 'Firefox') AS firefox,
    count(*) FILTER (browser = 'Edge') AS edge, count(*) - count(browser) AS no_browser,
    count(*) AS reviews
FROM pairs WHERE log_date IS NOT NULL GROUP BY ALL
"""

LOCATION_RANKING = f"""
WITH {PAIRS}
SELECT location, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
    {POSITIVES} AS positives, positives / reviews AS positive_share,
    reviews / sum(reviews) OVER () AS review_share,
    rank() OVER (ORDER BY reviews DESC)::INT AS volume_rank
FROM pairs WHERE location IS NOT NULL GROUP BY location
"""

TOP_LOCATIONS_BY_MONTH = f"""
WITH {PAIRS}, placed AS (
    SELECT date_trunc('month', log_date)::DATE AS month_start, location,
        {POSITIVES} AS positives, count(*) AS reviews,
        row_number() OVER (PARTITION BY month_start
            ORDER BY positives DESC, reviews DESC, location)::INT AS place
    FROM pairs WHERE log_date IS NOT NULL AND location IS NOT NULL GROUP BY month_start, location
)
SELECT this.month_start, this.place, this.location, this.positives, this.reviews,
    earlier.place AS previous_place
FROM placed this LEFT JOIN placed earlier
    ON earlier.location = this.location
        AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.place <= 5
"""

LEADING_DEVICE_BY_LOCATION = f"""
WITH {PAIRS}, cells AS (
    SELECT location, device, count(*) AS device_reviews,
        sum(count(*)) OVER (PARTITION BY location)::BIGINT AS reviews,
        sum(count(*)) OVER (PARTITION BY device) / sum(count(*)) OVER () AS overall
    FROM pairs WHERE location IS NOT NULL AND device IS NOT NULL GROUP BY location, device
)
SELECT location, device, device_reviews, reviews, device_reviews / reviews AS share,
    share / overall AS lift
FROM cells
QUALIFY row_number() OVER (PARTITION BY location ORDER BY device_reviews DESC, device) = 1
"""

LOCATION_YEAR_OVER_YEAR = f"""
WITH {PAIRS}, seasons AS (
    SELECT location, year(log_date)::INT AS year, {SEASON} AS season, count(*) AS reviews,
        {POSITIVES} AS positives
    FROM pairs WHERE log_date IS NOT NULL AND location IS NOT NULL GROUP BY ALL
)
SELECT this.*, coalesce(earlier.reviews, 0) AS prior_reviews,
    coalesce(earlier.positives, 0) AS prior_positives, this.reviews / earlier.reviews AS growth
FROM seasons this LEFT JOIN seasons earlier ON earlier.location = this.location
    AND earlier.season = this.season AND earlier.year = this.year - 1
"""

LOCATION_VOLUME_SPIKES = f"""
WITH {PAIRS}, days AS (
    SELECT location, log_date, count(*) AS reviews, {POSITIVES} AS positives,
        count(DISTINCT user_id) AS reviewers
    FROM pairs WHERE log_date IS NOT NULL AND location IS NOT NULL GROUP BY ALL HAVING reviews >= 5
)
SELECT * FROM (
    SELECT *, (SELECT count(*) FROM pairs WHERE location = days.location
        AND log_date BETWEEN days.log_date - 28 AND days.log_date - 1) AS prior_reviews
    FROM days
) WHERE 7 * reviews > prior_reviews
"""

REVIEWER_PROFILES = f"""
WITH {PAIRS}
SELECT user_id, count(*) AS reviews, {POSITIVES} AS positives, min(log_date) AS first_day,
    max(log_date) AS last_day, count(DISTINCT log_date) AS active_days,
    count(DISTINCT device) AS devices,
    first(location ORDER BY stays DESC, location) AS usual_location
FROM (SELECT *, count(location) OVER (PARTITION BY user_id, location) AS stays FROM pairs)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

REVIEWER_COHORTS = f"""
WITH {PAIRS}, visits AS (
    SELECT user_id, log_date,
        date_trunc('month', min(log_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM pairs WHERE log_date IS NOT NULL AND user_id IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, log_date)::INT AS months_since,
    count(DISTINCT user_id) AS active, cohort_size, active / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

REVIEWER_LOCATION_HISTORY = f"""
WITH {PAIRS}, steps AS (
    SELECT user_id, location, log_date,
        row_number() OVER (PARTITION BY user_id ORDER BY log_date, review_id) AS step,
        row_number() OVER (PARTITION BY user_id, location ORDER BY log_date, review_id) AS step_here
    FROM pairs WHERE log_date IS NOT NULL AND user_id IS NOT NULL AND location IS NOT NULL
), stays AS (
    SELECT user_id, location, min(step) AS first_step, min(log_date) AS valid_from,
        count(*) AS reviews
    FROM steps GROUP BY user_id, location, step - step_here
)
SELECT user_id, row_number() OVER account::INT AS period_no, location, valid_from,
    lead(valid_from) OVER account AS valid_to, reviews
FROM stays WINDOW account AS (PARTITION BY user_id ORDER BY first_step)
"""

OS_SWITCHES = f"""
WITH {PAIRS}, steps AS (
    SELECT user_id, os AS to_os,
        lag(os) OVER (PARTITION BY user_id ORDER BY log_date, review_id) AS from_os
    FROM pairs WHERE log_date IS NOT NULL AND user_id IS NOT NULL AND os IS NOT NULL
)
SELECT from_os, to_os, count(*) AS moves, count(DISTINCT user_id) AS reviewers,
    moves / sum(moves) OVER (PARTITION BY from_os) AS share
FROM steps WHERE from_os IS NOT NULL GROUP BY from_os, to_os
"""
