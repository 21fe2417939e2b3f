"""The results of the quality queries, stated in DuckDB SQL. The tests compare the two."""

from reelmart.plans.sql import BROWSER, PAIRS, PLAIN_REVIEW_LOG_JOIN, VISIT_DATE

_FIELD = '("([^"]|"")*"|[^",]*)'

# The unquoted values of a record in the column "line", or null if its quoting is broken.
_FIELDS = f"""CASE WHEN regexp_full_match(line || ',', '({_FIELD},)+') THEN list_transform(
    regexp_extract_all(line || ',', '{_FIELD},', 1),
    lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END"""

# Records after the first of their file, with that one's fields as "header".
_BODY_CTES = f"""
split AS (SELECT *, {_FIELDS} AS fields FROM records),
headers AS (
    SELECT file_id, line_no AS header_line, fields AS header FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
), body AS (
    SELECT * FROM split JOIN headers USING (file_id) WHERE line_no > header_line AND line <> ''
)"""


def _header_contains_once(name: str) -> str:
    return (
        f"coalesce(len(list_filter(header, lambda name: name = '{name}')) = 1, false)"
    )


def _field_value(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _is_castable(value: str, kind: str = "BIGINT") -> str:
    integer = f"regexp_full_match({value}, '-?[0-9]+') AND try_cast({value} AS {kind}) IS NOT NULL"
    return f"({value} IS NULL OR {integer})"


REVIEW_LINES = f"""
WITH records AS (SELECT * FROM csv_lines WHERE feed = 'reviews'), {_BODY_CTES}
SELECT file_id, line_no,
    CASE WHEN NOT ({_header_contains_once("cid")} AND {_header_contains_once("review_str")}
            AND {_header_contains_once("id_review")}) THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) <> len(header) THEN 'bad_width'
        WHEN NOT ({_is_castable(_field_value("cid"))} AND {_is_castable(_field_value("id_review"))}) THEN 'bad_number'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN {_field_value("cid")} END::BIGINT AS cid,
    CASE WHEN status = 'ok' THEN {_field_value("review_str")} END AS review_str,
    CASE WHEN status = 'ok' THEN {_field_value("id_review")} END::BIGINT AS id_review
FROM body
"""

LOG_RECORDS = f"""
WITH counted AS (
    SELECT *, coalesce(sum(len(line) - len(replace(line, '"', ''))) OVER (PARTITION BY file_id
        ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
    FROM csv_lines WHERE feed = 'logs'
), started AS (
    SELECT *, max(line_no) FILTER (quotes_before % 2 = 0)
        OVER (PARTITION BY file_id ORDER BY line_no) AS first_line
    FROM counted
), records AS (
    SELECT file_id, first_line AS line_no, count(*)::INT AS line_count,
        string_agg(line, chr(10) ORDER BY started.line_no) AS line
    FROM started GROUP BY file_id, first_line
), {_BODY_CTES}
SELECT file_id, line_no, line_count,
    coalesce({_header_contains_once("id_review")} AND {_header_contains_once("log")} AND len(fields) = len(header)
        AND {_is_castable(_field_value("id_review"))}, false) AS valid,
    CASE WHEN valid THEN {_field_value("id_review")} END::BIGINT AS id_review,
    CASE WHEN valid THEN {_field_value("log")} END AS log
FROM body
"""

STAGED_REVIEW_LINES = f"""
SELECT file_id, line_no,
    CASE WHEN cells IS NULL THEN 'bad_quotes'
        WHEN len(cells) <> 3 THEN 'bad_width'
        WHEN NOT ({_is_castable("cells[1]")} AND {_is_castable("cells[2]", "INT")} AND {_is_castable("cells[3]")})
            THEN 'bad_number'
        WHEN cells[2]::INT NOT IN (0, 1) THEN 'bad_flag'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN cells[1] END::BIGINT AS user_id,
    CASE WHEN status = 'ok' THEN cells[2] END::INT AS positive_review,
    CASE WHEN status = 'ok' THEN cells[3] END::BIGINT AS review_id,
    CASE WHEN status <> 'ok' THEN line END AS text
FROM (
    SELECT *, list_transform({_FIELDS}, lambda cell: nullif(cell, '')) AS cells
    FROM staged_review_lines WHERE line <> ''
)
"""

STAGED_LOG_LINES = f"""
SELECT file_id, line_no, cells[1]::BIGINT AS log_id, cells[2] AS log_date, cells[3] AS device,
    cells[4] AS location, cells[5] AS os, if(len(cells) = 7, cells[6], NULL) AS ip_address,
    cells[-1] AS phone_number
FROM (
    SELECT *, list_transform({_FIELDS}, lambda cell: nullif(cell, '')) AS cells
    FROM csv_lines WHERE feed = 'staged_logs'
) WHERE len(cells) IN (6, 7) AND {_is_castable("cells[1]")}
"""

CSV_COLUMN_TYPES = rf"""
WITH records AS (SELECT * FROM csv_lines WHERE feed IN ('reviews', 'logs')), {_BODY_CTES},
names AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM headers
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS cell
    FROM body WHERE len(fields) = len(header)
)
SELECT file_id, names.column_no, column_name, count(cell) AS filled,
    CASE WHEN filled = 0 THEN 'string'
        WHEN bool_and({_is_castable("cell", "INT")}) THEN 'int'
        WHEN bool_and({_is_castable("cell")}) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS data_type
FROM names LEFT JOIN cells USING (file_id, column_no) GROUP BY 1, 2, 3
"""

FACT_REJECTS = f"""
WITH {PAIRS}
SELECT review_id,
    list_filter([
        CASE WHEN date_text IS NULL THEN 'no_date' WHEN log_date IS NULL THEN 'bad_date' END,
        CASE WHEN device IS NULL THEN 'no_device' END,
        CASE WHEN location IS NULL THEN 'no_location' END,
        CASE WHEN os IS NULL THEN 'no_os' WHEN browser IS NULL THEN 'unknown_os' END,
        CASE WHEN positive_review IS NULL THEN 'no_score' END
    ], lambda reason: reason IS NOT NULL) AS reasons,
    date_text AS log_date, device, location, os
FROM pairs ANTI JOIN facts USING (review_id)
"""

REVIEW_LOG_RECONCILIATION = """
WITH r AS (SELECT review_id, count(*) AS n, min(ingest_date) AS day FROM staged_reviews GROUP BY 1),
l AS (
    SELECT log_id AS review_id, count(*) AS n, min(ingest_date) AS day FROM staged_logs GROUP BY 1
)
SELECT review_id,
    CASE WHEN l.n IS NULL THEN 'no_log' WHEN r.n IS NULL THEN 'no_review' ELSE 'multiplied' END
        AS status,
    coalesce(r.n, 0) AS review_rows, coalesce(l.n, 0) AS log_rows,
    review_rows * log_rows AS joined_rows, least(r.day, l.day) AS first_ingest_date
FROM r FULL JOIN l USING (review_id) WHERE review_id IS NOT NULL AND joined_rows <> 1
"""

LOAD_FUNNEL = f"""
WITH {PAIRS}, fates AS (
    SELECT ingest_date,
        CASE WHEN review_id IS NULL THEN 'no_id'
            WHEN row_number() OVER (PARTITION BY review_id ORDER BY ingest_date DESC) > 1
                THEN 'superseded'
            WHEN review_id NOT IN (SELECT log_id FROM latest_logs) THEN 'no_log'
            WHEN review_id NOT IN (SELECT review_id FROM facts) THEN 'rejected'
            ELSE 'loaded' END AS fate
    FROM staged_reviews
)
SELECT ingest_date, count(*) AS staged, count(*) FILTER (fate = 'no_id') AS no_id,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'no_log') AS no_log,
    count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'loaded') AS loaded
FROM fates GROUP BY ingest_date
"""

NEWEST_PAIRS = f"""
WITH {PAIRS}
SELECT row_number() OVER (ORDER BY log_date DESC NULLS LAST, review_id DESC)::INT AS row_no,
    review_id, log_date, user_id, device, location, os, positive_review
FROM pairs QUALIFY row_no <= 20
"""

STAGED_COLUMN_PROFILE = """
WITH cells AS (
    SELECT 'staged_reviews' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staged_logs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_logs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS uses FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, first(cell ORDER BY uses DESC, cell) AS top_value,
    max(uses) AS top_count
FROM counted GROUP BY table_name, column_name
"""

LOG_DELAY_PERCENTILES = f"""
WITH visits AS (
    SELECT date_trunc('month', min(ingest_date))::DATE AS arrival_month,
        (min(ingest_date) - day)::INT AS delay
    FROM (SELECT *, {VISIT_DATE} AS day FROM staged_logs)
    WHERE log_id IS NOT NULL AND day IS NOT NULL GROUP BY log_id, day
), months AS (
    SELECT arrival_month, count(*) AS visits, count(*) FILTER (delay < 0) AS future,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM visits GROUP BY arrival_month
)
SELECT arrival_month, visits, future, delays[ceil(0.5 * len(delays))::BIGINT] AS p50,
    delays[ceil(0.9 * len(delays))::BIGINT] AS p90, delays[ceil(0.99 * len(delays))::BIGINT] AS p99,
    delays[-1] AS max_delay
FROM months
"""

MEMBER_SPELLINGS = r"""
SELECT dimension, spelling, first(spelling) OVER alike AS usual_spelling, row_count,
    first(row_count) OVER alike AS usual_count
FROM (
    SELECT dimension, spelling, count(*) AS row_count
    FROM staged_logs UNPIVOT (spelling FOR dimension IN (device, location, os)) GROUP BY ALL
)
WINDOW alike AS (
    PARTITION BY dimension, regexp_extract_all(lower(spelling), '[^ \t\n\v\f\r]+')
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
"""

RECOVERABLE_PAIRS = rf"""
WITH {PAIRS}, guessed AS (
    SELECT *, regexp_replace(date_text, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS written,
        CASE WHEN regexp_full_match(written, '\d\d?[-/]\d\d?[-/]\d\d\d\d( [\d:]+)?')
            THEN try_strptime(replace(split(written, ' ')[1], '/', '-'), ['%m-%d-%Y', '%d-%m-%Y'])
            WHEN regexp_full_match(written, '\d\d\d\d-\d\d-\d\d')
            THEN try_strptime(written, '%Y-%m-%d') END::DATE AS guess,
        trim(regexp_replace(lower(os), '[ \t-\r]+', ' ', 'g')) AS folded
    FROM pairs ANTI JOIN facts USING (review_id)
), repaired AS (
    SELECT review_id,
        if(log_date IS NULL, ['date_layout'], []) || if(browser IS NULL, ['os_spelling'], [])
            AS repairs,
        coalesce(log_date, if(guess BETWEEN '0001-01-01' AND log_ingest_date, guess, NULL))
            AS log_date,
        device, location, known AS os, positive_review
    FROM guessed JOIN unnest(
        ['Google Android', 'Apple iOS', 'Apple MacOS', 'Linux', 'Microsoft Windows']
    ) AS systems(known) ON folded = lower(known)
)
SELECT review_id, repairs, log_date, device, location, os, {BROWSER} AS browser, positive_review
FROM repaired WHERE COLUMNS(*) IS NOT NULL
"""

LOAD_INFLATION = f"""
WITH {PAIRS}, loaded AS (
    SELECT log_date, review_score, true AS is_true FROM facts
    UNION ALL
    SELECT log_date, positive_review, false FROM ({PLAIN_REVIEW_LOG_JOIN})
    WHERE COLUMNS(* EXCLUDE user_id) IS NOT NULL
)
SELECT date_trunc('month', log_date)::DATE AS month_start,
    count(*) FILTER (is_true) AS facts,
    count(*) FILTER (is_true AND review_score = 1) AS positives,
    count(*) FILTER (NOT is_true) AS plain_facts,
    count(*) FILTER (NOT is_true AND review_score = 1) AS plain_positives,
    plain_facts / nullif(facts, 0) AS inflation
FROM loaded GROUP BY month_start
"""

RESENT_DELIVERIES = """
WITH delivered AS (
    SELECT 'reviews' AS feed, id_review, cid, review_str AS body, ingest_date FROM raw_reviews
    UNION ALL
    SELECT 'logs', id_review, NULL, log, ingest_date FROM raw_logs
), traced AS (
    SELECT *, min(ingest_date) OVER (PARTITION BY feed, id_review, cid, body) AS first_day
    FROM (SELECT *, count(*) AS times FROM delivered GROUP BY ALL)
), sources AS (
    SELECT DISTINCT ON (feed, ingest_date) feed, ingest_date, first_day AS source_day,
        count(*) AS source_rows
    FROM traced WHERE first_day < ingest_date
    GROUP BY feed, ingest_date, first_day ORDER BY source_rows DESC, source_day
)
SELECT feed, ingest_date, sum(times)::BIGINT AS row_count,
    count(*) FILTER (first_day = ingest_date) AS new_rows,
    count(*) FILTER (first_day < ingest_date) AS resent_rows, sum(times - 1)::BIGINT AS copies,
    any_value(source_day) AS source_day, coalesce(any_value(source_rows), 0) AS source_rows
FROM traced LEFT JOIN sources USING (feed, ingest_date) GROUP BY feed, ingest_date
"""
