"""The results of the text queries, stated in DuckDB SQL. The tests compare the two."""

from reelmart.plans.sql import ROW_WORDS, TOKENS

REVIEWS = f"""{ROW_WORDS}, reviews AS (
    SELECT * FROM row_words WHERE id_review IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_review
        ORDER BY ingest_date DESC, cid DESC NULLS LAST, review_str DESC NULLS LAST) = 1
), terms AS (
    SELECT id_review, ingest_date, word, count(*)::INT AS uses
    FROM (SELECT id_review, ingest_date, unnest(words) AS word FROM reviews) GROUP BY ALL
)"""

REVIEW_TOKENS = r"""
SELECT id_review, ingest_date,
    CASE WHEN regexp_full_match(review_str, '[ \t\n\v\f\r]+') THEN []
        ELSE string_split(
            rtrim(regexp_replace(lower(review_str), '[\t\n\v\f\r]', ' ', 'g'), ' '), ' ')
    END AS tokens,
    list_filter(tokens, lambda token: NOT list_contains(stopped, token)) AS words
FROM raw_reviews, (SELECT coalesce(list(lower(word)), []) AS stopped FROM stop_words)
"""

KEYWORD_FLAGS = f"""
WITH {REVIEWS}, found AS (
    SELECT id_review, list(word ORDER BY word) AS matched, sum(uses) AS hits FROM terms
    WHERE word IN ('good', 'great', 'superb', 'loved', 'well') GROUP BY id_review
)
SELECT id_review, coalesce(matched, []) AS matched, coalesce(hits, 0)::INT AS hits,
    (found.hits IS NOT NULL)::INT AS flag
FROM reviews LEFT JOIN found USING (id_review)
"""

KEYWORD_RULE_ACCURACY = f"""
WITH {REVIEWS},
keywords AS (SELECT unnest(['good', 'great', 'fine', 'loved', 'enjoyed']) AS keyword),
verdicts AS (
    SELECT keyword, list_contains(tokens, keyword) AS said, liked = 1 AS truth
    FROM reviews JOIN review_labels USING (id_review), keywords
)
SELECT keyword, count(*) FILTER (said AND truth) AS true_pos,
    count(*) FILTER (said AND NOT truth) AS false_pos,
    count(*) FILTER (NOT said AND truth) AS false_neg,
    count(*) FILTER (NOT said AND NOT truth) AS true_neg,
    avg(truth::INT) FILTER (said) AS rule_precision, avg(said::INT) FILTER (truth) AS rule_recall,
    avg((said = truth)::INT) AS accuracy
FROM keywords LEFT JOIN verdicts USING (keyword) GROUP BY keyword
"""

KEYWORD_BLIND_SPOTS = rf"""
WITH {REVIEWS}, hits AS (
    SELECT id_review, len(list_filter(tokens, lambda token: token = 'good'))::INT AS token_hits,
        len(list_filter(tokens, lambda token, place: token = 'good'
            AND tokens[place - 1] IN ('not', 'no', 'never')))::INT AS negated_hits,
        len(list_filter(regexp_extract_all(lower(review_str), '\p{{L}}+'),
            lambda letters: letters = 'good'))::INT AS word_hits
    FROM reviews
)
SELECT id_review, if(token_hits = 0, 'hidden', 'negated') AS kind,
    token_hits, negated_hits, word_hits
FROM hits WHERE word_hits > 0 AND token_hits = negated_hits
"""

REVIEW_EDITS = f"""
WITH versions AS (
    SELECT DISTINCT id_review, ingest_date, review_str,
        list_contains({TOKENS}, 'good')::INT AS flag_after
    FROM raw_reviews WHERE id_review IS NOT NULL
), edits AS (
    SELECT *, lag(flag_after) OVER history AS flag_before, row_number() OVER history AS version_no
    FROM versions
    WINDOW history AS (PARTITION BY id_review ORDER BY ingest_date, review_str NULLS FIRST)
    QUALIFY version_no > 1 AND review_str IS DISTINCT FROM lag(review_str) OVER history
)
SELECT id_review, row_number() OVER (PARTITION BY id_review ORDER BY version_no)::INT AS edit_no,
    ingest_date, flag_before, flag_after
FROM edits
"""

REVIEW_KEY_TERMS = f"""
WITH {REVIEWS}, weighted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS reviews_with_word,
        uses * ln((SELECT count(*) + 1 FROM reviews) / (reviews_with_word + 1)) AS weight
    FROM terms
)
SELECT id_review,
    row_number() OVER (PARTITION BY id_review ORDER BY weight DESC, word)::INT AS place,
    word, uses, reviews_with_word, weight
FROM weighted QUALIFY place <= 3
"""

TRENDING_WORDS = f"""
WITH {REVIEWS}, weeks AS (
    SELECT date_trunc('week', ingest_date)::DATE AS week_start, word, count(*) AS reviews
    FROM terms GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.reviews, 0) AS prior_reviews
    FROM weeks this LEFT JOIN weeks earlier
        ON earlier.word = this.word AND earlier.week_start = this.week_start - 7
    WHERE this.week_start - 7 IN (SELECT date_trunc('week', ingest_date)::DATE FROM reviews)
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY prior_reviews - reviews, word)::INT
        AS place,
    word, reviews, prior_reviews
FROM compared WHERE reviews > prior_reviews QUALIFY place <= 10
"""

CENTRAL_WORDS = f"""
WITH RECURSIVE {REVIEWS}, follows AS (
    SELECT unnest(words[:-2]) AS a, unnest(words[2:]) AS b FROM reviews
), links AS MATERIALIZED (
    SELECT a, b, count(*) AS weight
    FROM (SELECT a, b FROM follows UNION ALL SELECT b, a FROM follows)
    WHERE a <> b GROUP BY a, b
), nodes AS MATERIALIZED (
    SELECT a AS word, count(*) AS neighbors, sum(weight)::BIGINT AS strength,
        1 / count(*) OVER () AS even_share
    FROM links GROUP BY a
), scores AS (
    SELECT 0 AS step, word, even_share AS score FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15 * min(even_share) + 0.85 * sum(score * weight / strength)
    FROM scores JOIN nodes USING (word) JOIN links ON a = word WHERE step < 10 GROUP BY step, b
)
SELECT word, neighbors, strength, score FROM nodes JOIN scores USING (word) WHERE step = 10
"""

FREQUENT_WORD_SETS = f"""
WITH {REVIEWS}, common AS (
    SELECT id_review, word, total, count(*) OVER (PARTITION BY word) / total AS share
    FROM terms, (SELECT count(*) AS total FROM reviews)
    QUALIFY count(*) OVER (PARTITION BY word) * 20 >= total
), twos AS (
    SELECT id_review, [a.word, b.word] AS words, a.share * b.share AS by_chance, a.total
    FROM common a JOIN common b USING (id_review) WHERE a.word < b.word
), threes AS (
    SELECT id_review, words || [word] AS words, by_chance * share AS by_chance, twos.total
    FROM twos JOIN common USING (id_review) WHERE words[2] < word
)
SELECT words, count(*) AS reviews, count(*) / total AS support, support / min(by_chance) AS lift
FROM (FROM twos UNION ALL FROM threes) GROUP BY words, total HAVING count(*) * 20 >= total
"""
