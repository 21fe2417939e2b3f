"""The results of the closed-form models, stated in DuckDB SQL. The tests compare the two."""

from reelmart.plans.sql import PAIRS
from reelmart.text.sql import REVIEWS

SENTIMENT_WORD_WEIGHTS = f"""
WITH {REVIEWS}, training AS (
    SELECT id_review, liked = 1 AS is_liked, count(*) FILTER (liked = 1) OVER () AS all_liked,
        count(*) FILTER (liked <> 1) OVER () AS all_other
    FROM reviews JOIN review_labels USING (id_review) WHERE NOT held_out
)
SELECT word, count(*) FILTER (is_liked) AS liked_reviews,
    count(*) FILTER (NOT is_liked) AS other_reviews,
    ((liked_reviews + 1) / (all_liked + 2)) / ((other_reviews + 1) / (all_other + 2)) AS weight
FROM terms JOIN training USING (id_review) GROUP BY word, all_liked, all_other HAVING count(*) >= 5
"""

ADJUSTED_LOCATION_SCORES = f"""
WITH RECURSIVE {PAIRS}, rated AS MATERIALIZED (
    SELECT user_id, location, if(positive_review = 1, 1, 0) AS y, avg(y) OVER () AS m
    FROM pairs WHERE user_id IS NOT NULL AND location IS NOT NULL
), effects AS (
    SELECT DISTINCT 0 AS step, location, 0::DOUBLE AS effect FROM rated
    UNION ALL
    SELECT step + 1, location, sum(y - m - leniency) / (count(*) + 5)
    FROM rated JOIN (
        SELECT step, user_id, sum(y - m - effect) / (count(*) + 5) AS leniency
        FROM rated JOIN effects USING (location) WHERE step < 10 GROUP BY step, user_id
    ) USING (user_id) GROUP BY step, location
)
SELECT location, count(*) AS reviews, avg(y) AS raw_share, min(m + effect) AS adjusted_share
FROM rated JOIN effects USING (location) WHERE step = 10 GROUP BY location
"""
